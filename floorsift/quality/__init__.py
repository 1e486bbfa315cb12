"""Read-only data quality reports on the loaded records, covering dropped rows and invalid values."""
