"""Business logic as DataFrame transformations. Operators do not publish output."""
