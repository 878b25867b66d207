"""Data quality checks for sources, configuration and results."""
