"""Column expressions: lenient number parsing, years, genres, text keys and JSON."""
