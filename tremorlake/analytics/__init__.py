"""Curated tables and analytical reports for seismic events."""
