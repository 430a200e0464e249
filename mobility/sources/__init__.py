"""Reads and writes: Parquet folders, the single-file CSV hand-off and catalog tables."""
