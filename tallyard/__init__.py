"""Calendar-partitioned tables and device-message ingestion on PySpark."""

__version__ = "0.1.0"
