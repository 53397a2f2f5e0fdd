"""Readers, writers and generators for Parquet tables, CSV files and relational databases."""
