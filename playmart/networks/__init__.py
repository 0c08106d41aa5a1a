"""Artist and listener networks based on shared credits, fans and tracks."""
