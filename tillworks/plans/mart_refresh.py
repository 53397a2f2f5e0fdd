"""The job that rebuilds the marts from the stored fact table, and the data quality tests for staging."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillworks.functions.money import exact_total, sum_subtotals, sum_or_zero
from tillworks.operators.reshape import union_with_source
from tillworks.plans.warehouse import STAGING_VIEW, Schemas, Warehouse
from tillworks.quality.rules import run_staging_checks
from tillworks.sales.marts import MARTS, NET_REVENUE
from tillworks.schemas import create_literal_df
from tillworks.session import run_concurrently


class StagingTestResult(NamedTuple):
    """The result of the staging model's tests: an overall pass flag and one row per test."""

    all_passed: bool
    findings: DataFrame


def rebuild_marts(warehouse: Warehouse) -> None:
    """Rebuild the four marts, reading only the columns each one needs. A failed rebuild leaves that mart unchanged."""
    staged = warehouse.table(STAGING_VIEW)

    def rebuild_mart(name: str) -> None:
        warehouse.replace_mart(name, MARTS[name](staged))

    run_concurrently(warehouse.spark, [partial(rebuild_mart, name) for name in MARTS])


def get_published_totals(
    spark: SparkSession, schemas: Schemas, model_names: Iterable[str]
) -> DataFrame:
    """Look up each model in the catalog and return its materialization, row count, transactions and net revenue."""

    def compute_totals(name: str) -> DataFrame:
        qualified_name = schemas.qualified(name)
        is_mart = name in MARTS
        materialization = (
            "view"
            if spark.catalog.getTable(qualified_name).tableType == "VIEW"
            else "table"
        )
        return spark.table(qualified_name).agg(
            lit(materialization).alias("materialized_as"),
            count("*").alias("row_count"),
            (sum_or_zero("total_transactions") if is_mart else count("*")).alias(
                "total_transactions"
            ),
            (
                sum_subtotals(NET_REVENUE)
                if is_mart
                else exact_total("net_revenue_ghs")
            ).alias(NET_REVENUE),
        )

    # Collect this small result eagerly, because the catalog names may later point to newer data.
    totals = union_with_source(
        {name: compute_totals(name) for name in model_names}, "model_name"
    )
    return create_literal_df(spark, dict(totals.dtypes), totals.collect())


def refresh_and_publish(
    warehouse: Warehouse, schemas: Schemas | None = None
) -> DataFrame:
    """Rebuild the marts, publish all models, and return the staging and mart totals, which must reconcile.

    If `schemas` is omitted, use the last published schemas, falling back to the defaults.
    """
    schemas = schemas or warehouse.published_in() or Schemas()
    rebuild_marts(warehouse)
    warehouse.publish(schemas)
    return get_published_totals(warehouse.spark, schemas, [STAGING_VIEW, *MARTS])


def validate_staging(staged: DataFrame) -> StagingTestResult:
    """Run the staging model's four tests. A failing test does not stop the others."""
    findings = run_staging_checks(staged)
    results = findings.collect()
    return StagingTestResult(
        all(result.passed for result in results),
        create_literal_df(staged.sparkSession, dict(findings.dtypes), results),
    )
