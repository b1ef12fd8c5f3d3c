"""Readers for source extracts, and storage for scratch and published tables."""
