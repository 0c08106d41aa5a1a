"""Models trained on the plays table, each with its evaluation metric."""
