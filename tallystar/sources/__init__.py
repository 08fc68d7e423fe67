"""Readers for the raw exports: Parquet tables, large CSV files and CSV payloads in deliveries."""
