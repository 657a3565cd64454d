"""A PySpark data lake for taxi trips: monthly ingestion, data quality checks, reports, streaming and models."""

__version__ = "0.1.0"
