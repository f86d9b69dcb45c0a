"""Readers for the input tables and the Parquet table store."""
