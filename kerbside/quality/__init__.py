"""Table-level data quality checks, the quality gate, and reports on check history."""
