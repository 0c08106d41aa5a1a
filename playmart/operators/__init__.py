"""General-purpose DataFrame operators designed to handle heavy key skew."""
