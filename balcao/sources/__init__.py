"""Data sources and storage: raw tables, text exports, the change feed and the warehouse."""
