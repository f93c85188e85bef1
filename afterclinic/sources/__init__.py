"""Read extracts and store results."""
