"""Queries grouped by subject. Each takes a Spark session and a source, and returns a DataFrame."""
