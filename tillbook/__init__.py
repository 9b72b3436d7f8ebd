"""Customer and order analytics on Spark, from CSV and XML ingestion to business reports."""

__version__ = "0.1.0"
