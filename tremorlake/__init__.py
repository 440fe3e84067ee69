"""Ingest data from a seismic event API into an hour-partitioned Parquet lake and maintain its tables."""
