"""Jobs that take paths, update stored tables and report their results."""
