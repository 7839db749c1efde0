"""Column expressions for the string, numeric and date fields of invoice lines."""
