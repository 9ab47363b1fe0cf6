"""Data sources and sinks: Parquet, CSV, databases and the web."""
