"""Load raw JSON application logs into a curated hourly table with Spark, and monitor it."""

__version__ = "0.1.0"
