"""Warehouse table definitions as DataFrame transformations. Nothing in this package writes a table."""
