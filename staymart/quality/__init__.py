"""Data quality checks for landed files and raw tables."""
