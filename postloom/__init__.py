"""Forum post ingestion, classification, topic modeling and recommendation on Spark."""

__version__ = "0.1.0"
