"""Table operators, grouped by domain; each is a DataFrame -> DataFrame function."""
