"""Summary reports for campaign owners."""
