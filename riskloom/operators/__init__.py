"""Reusable DataFrame transformations that are independent of the source table."""
