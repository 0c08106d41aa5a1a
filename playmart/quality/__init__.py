"""Data tests, freshness checks and audits for missing or duplicate records in the load and the marts."""
