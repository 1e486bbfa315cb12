"""Inspect and repair raw objects in the landing buckets."""
