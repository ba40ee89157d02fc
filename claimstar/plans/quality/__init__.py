"""Data quality checks, feed cleaning and post-load validation."""
