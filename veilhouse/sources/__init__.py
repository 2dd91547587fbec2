"""Data sources (folders, databases) and sinks (the warehouse, scratch storage)."""
