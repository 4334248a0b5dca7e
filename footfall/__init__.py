"""Clickstream collection, storage, enrichment and analytics on Spark."""

__version__ = "0.1.0"
