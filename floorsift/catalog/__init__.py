"""Discover tables in output storage and sync them to the Spark catalog."""
