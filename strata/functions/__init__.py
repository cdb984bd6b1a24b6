"""Column expressions: text cleaning, integer and date parsing, CSV fields, struct and array helpers."""
