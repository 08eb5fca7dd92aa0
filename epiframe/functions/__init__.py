"""Column expressions: ISO weeks, name trimming, rates and JSON field typing."""
