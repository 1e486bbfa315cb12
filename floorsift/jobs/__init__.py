"""Batch jobs that write datasets."""
