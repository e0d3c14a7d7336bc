"""Product review analytics on Apache Spark, from CSV ingestion to reporting, search and streaming."""

__version__ = "0.1.0"
