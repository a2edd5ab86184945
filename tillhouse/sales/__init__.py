"""Reports on orders, revenue, demand and baskets."""
