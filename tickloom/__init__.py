"""Batch and streaming market tick ingestion and analytics on Apache Spark."""

__version__ = "0.1.0"
