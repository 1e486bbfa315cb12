"""Test helpers: synthetic tables, pure-Python reference implementations and row comparison."""
