"""Balcão: a sales warehouse and semantic layer for online retail, on PySpark."""

__version__ = "0.1.0"
