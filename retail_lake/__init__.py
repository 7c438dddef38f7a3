"""retail_lake: ingestion, profiling and analytics of retail sales data on Spark."""

__version__ = "0.1.0"
