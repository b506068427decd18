"""Data quality checks and audits for the sources and for street matching."""
