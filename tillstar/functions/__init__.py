"""Column expressions for type casting, CSV parsing and text normalisation."""
