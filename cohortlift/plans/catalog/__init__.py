"""Campaign catalog queries and profiling of the sources' code and text fields."""
