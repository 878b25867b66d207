"""Daily offer snapshots."""
