"""Column expressions: text keys, safe conversions, arithmetic and display labels."""
