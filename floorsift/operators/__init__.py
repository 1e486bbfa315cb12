"""Domain-agnostic DataFrame operators that take columns and keys as parameters."""
