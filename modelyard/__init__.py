"""Spark pipelines for the tabular model lifecycle, from raw data ingestion to champion model monitoring."""

__version__ = "0.1.0"
