"""Approximate aggregations using mergeable, bounded-size sketches, where exact results need a full shuffle."""
