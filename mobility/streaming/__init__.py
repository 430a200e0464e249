"""Incremental cleaning and aggregation of trips that arrive as files."""
