"""Column expressions for parsing dirty values, text analysis, scoring and label formatting."""
