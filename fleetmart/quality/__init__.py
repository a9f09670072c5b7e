"""Data quality checks, freshness monitors and audits."""
