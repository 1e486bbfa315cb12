"""Lazy query plans that define the curated datasets, shared by jobs, streams and reports."""
