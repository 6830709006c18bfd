"""Column expressions for timestamps, statuses, line ids and report text."""
