"""Structured Streaming versions of the jobs. They accept out-of-order and arbitrarily late data."""
