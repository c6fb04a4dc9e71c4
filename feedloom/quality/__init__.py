"""Data quality checks for source data and load outputs."""
