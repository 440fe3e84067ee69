"""Ingestion health reports: requests, runs, cursors, lookups and arrival times."""
