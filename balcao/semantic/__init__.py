"""Semantic layer: definitions of the mart columns and the metric queries built on them."""
