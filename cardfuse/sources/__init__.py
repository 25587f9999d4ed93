"""Readers for the bank exports: Parquet tables, CSV folders and raw JSON files."""
