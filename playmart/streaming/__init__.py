"""Structured Streaming jobs that incrementally update stored tables as files arrive.

A play may arrive more than a year late, and a newer record replaces an older one, so these jobs do
not use watermarks. State that grows with the number of plays is kept in stored tables rather than
the state store, so a micro-batch reads only the month partitions it needs. All updates are
idempotent, which makes results independent of arrival order, batch boundaries and restarts.
"""
