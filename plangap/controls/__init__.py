"""Data quality checks: key violations, duplicates, coverage, late changes and reconciliations."""
