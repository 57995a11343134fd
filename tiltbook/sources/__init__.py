"""Readers for the catalog, the CSV exports and the Parquet tables."""
