"""Column expressions for parsing raw values, rounding and aggregation."""
