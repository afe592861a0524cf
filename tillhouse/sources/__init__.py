"""Data sources and sinks: Parquet exports, databases, data lake layers and scratch storage."""
