"""Ingest landed poll responses into the snapshot log, and load the log into the play table."""
