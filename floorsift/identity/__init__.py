"""Entity resolution: link records for the same property and find files with shared properties."""
