"""Business logic as DataFrame transformations that write no output."""
