"""Tillroll: Spark jobs for ingestion, validation, reporting and ML on retail invoice lines."""

__version__ = "0.1.0"
