"""Parsing, validation, repair and loading of delivered CSV files."""
