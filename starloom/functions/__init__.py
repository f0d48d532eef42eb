"""Column expressions: missing values, calendar parts, time of day."""
