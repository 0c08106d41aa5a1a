"""The artist dimension: catalog lookups, enrichment and backfill."""
