"""Readers for buckets, their objects, and the library's input tables."""
