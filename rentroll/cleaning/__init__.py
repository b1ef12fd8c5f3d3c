"""Normalize, validate and conform raw extracts into dimension and fact tables."""
