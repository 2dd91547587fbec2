"""Reusable DataFrame transformations. They are schema-agnostic and do not publish any output."""
