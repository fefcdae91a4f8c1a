"""Column expressions and business policy constants."""
