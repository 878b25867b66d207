"""Experiment populations and assignments."""
