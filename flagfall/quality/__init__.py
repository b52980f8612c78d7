"""Data quality checks for missing, duplicate and invalid data in each layer."""
