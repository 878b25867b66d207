"""Dashboard views of the curve table."""
