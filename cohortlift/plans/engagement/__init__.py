"""Message engagement and reward fulfillment."""
