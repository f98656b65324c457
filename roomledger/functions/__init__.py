"""Column expressions: dates, version keys and XML text."""
