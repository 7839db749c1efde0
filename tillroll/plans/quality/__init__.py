"""Data quality issues in the typed invoice lines and their impact on the reports."""
