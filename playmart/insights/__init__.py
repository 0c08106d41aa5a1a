"""Reports that supplement the marts: listening habits, chart history and service-wide trends."""
