"""Dimensional model: the trusted table, five dimension tables and the order-item fact table."""
