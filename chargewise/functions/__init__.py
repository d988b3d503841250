"""Column expressions: payload parsing, strict conversions, times and keys."""
