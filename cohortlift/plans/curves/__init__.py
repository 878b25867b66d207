"""Cumulative conversion and engagement curves."""
