"""Data marts pre-aggregated by day, month, customer, product, coupon and media channel."""
