"""End-to-end runs: analysis, export, refresh and comparison."""
