"""Product catalog pricing, price changes and sales performance."""
