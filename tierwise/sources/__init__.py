"""Readers for Parquet tables and CSV files with varying schemas."""
