"""Output writers. None of them deletes data: replaced contents are archived."""
