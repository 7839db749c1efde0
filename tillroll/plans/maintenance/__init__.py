"""Incremental maintenance of stored tables and reports as new lines and corrections arrive."""
