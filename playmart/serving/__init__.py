"""Serving layer: filter the marts and format them for the dashboard."""
