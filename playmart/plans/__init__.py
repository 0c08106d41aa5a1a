"""Multi-job pipelines intended to be run by a scheduler."""
