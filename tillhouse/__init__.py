"""Tillhouse: a retail sales data lake on PySpark, from file ingestion to reports and models."""

__version__ = "0.1.0"
