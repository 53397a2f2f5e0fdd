"""Readers that load sales from a data directory as input to the predefined queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.dates import nightly_run_time
from tillworks.sales.enrich import enrich
from tillworks.sales.staging import stage_sales
from tillworks.sources.tables import read_table

# Date of the nightly run that loads a data directory's full extract. Incremental deliveries follow it.
EXTRACT_DATE = date(2025, 1, 1)
EXTRACT_RUN_TIME = nightly_run_time(EXTRACT_DATE)


def read_enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full extract and add the derived fact columns."""
    return enrich(read_table(spark, data_dir, "raw_transactions"), EXTRACT_RUN_TIME)


def read_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staged sales directly from the extract, without casting to storage types."""
    return stage_sales(read_enriched_sales(spark, data_dir))
