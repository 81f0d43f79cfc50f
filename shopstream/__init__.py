"""Fraud filtering and shop analytics over view and review events, on Apache Spark."""

__version__ = "0.1.0"
