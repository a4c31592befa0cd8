"""Column expressions for parsing and normalizing names, numbers, dates and CSV lines."""
