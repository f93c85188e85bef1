"""Data quality checks on the extracts and source-to-report reconciliation."""
