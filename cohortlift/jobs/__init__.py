"""Scheduled jobs. Each takes a study or source tables and writes its results to an output directory."""
