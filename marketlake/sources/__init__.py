"""Readers and writers for each storage layer: responses, raw CSV files and the Parquet lake."""
