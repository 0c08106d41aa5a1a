"""The nine analytic marts: recent plays, listening totals and six leaderboards."""
