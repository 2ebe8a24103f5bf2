"""Data quality checks and audits for stored and incoming shop data."""
