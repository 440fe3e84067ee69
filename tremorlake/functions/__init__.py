"""Shared column expressions for timestamps, null handling, JSON, XML and geospatial data."""
