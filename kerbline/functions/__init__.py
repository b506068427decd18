"""Column expressions: parsing, names, numbers, severity and geometry."""
