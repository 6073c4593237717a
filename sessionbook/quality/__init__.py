"""Read-only data quality checks for the feeds, listings and register."""
