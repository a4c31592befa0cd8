"""Watchlist ingestion, list history and name screening on Apache Spark."""

__version__ = "0.1.0"
