"""Listening-history analytics on PySpark: from raw JSON polls to tested marts."""

__version__ = "0.1.0"
