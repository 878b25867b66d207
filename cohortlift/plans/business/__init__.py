"""Business metrics and the reporting table."""
