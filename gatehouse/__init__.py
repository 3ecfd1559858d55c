"""Spark jobs for ingestion, reconciliation and service monitoring of a savings-scheme gateway."""

__version__ = "0.1.0"
