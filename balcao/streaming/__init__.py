"""Structured Streaming jobs on the order change feed.

Events can arrive late, out of order or duplicated, and none may be dropped, so no job sets a watermark.
Instead, each job merges events with order-independent, idempotent operations and uses idempotent writes,
so replaying a micro-batch is safe.
"""
