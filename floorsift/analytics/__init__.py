"""Analytical queries and pre-release data quality checks for the curated housing datasets."""
