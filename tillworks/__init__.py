"""Retail sales ETL, data marts, reports and streaming metrics on Apache Spark."""

__version__ = "0.1.0"
