"""Models trained on order history to estimate what the shop's fixed business rules assume."""
