"""Column expressions: CSV text parsing, typed values, tiers and dates."""
