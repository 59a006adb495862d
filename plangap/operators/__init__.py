"""Reusable DataFrame transformations that depend on column names, not on tables or paths."""
