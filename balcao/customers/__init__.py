"""Customer analytics for CRM, keyed by anonymous customer hashes.

The data can be skewed: a placeholder customer may account for a large share of all items. Windows partitioned
by customer therefore run only after aggregating to one row per customer and day or month.
"""
