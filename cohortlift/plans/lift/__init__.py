"""Lift measurement: treatment versus control."""
