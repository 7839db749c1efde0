"""Readers and writers for source tables, CSV deliveries, report files and updatable tables."""
