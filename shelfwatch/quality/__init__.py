"""Data quality checks: duplicates, referential integrity, column drift and coverage."""
