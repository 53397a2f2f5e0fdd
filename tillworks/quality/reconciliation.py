"""Reconciliation of row counts and revenue across pipeline stages and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from tillworks.functions.money import exact_total, sum_subtotals, sum_or_zero
from tillworks.operators.reshape import union_all
from tillworks.orders.facts import completed
from tillworks.orders.reports import REPORT_LABELS
from tillworks.sales.marts import NET_REVENUE


def reconcile_stages(
    extract_df: DataFrame,
    enriched_df: DataFrame,
    staged_df: DataFrame,
    mart_df: DataFrame,
) -> DataFrame:
    """Return input and output sale counts and output net revenue for the enrichment, staging and mart stages.

    Each table is aggregated once, serving as both the output of one stage and the input of the next.
    """

    def compute_metrics(
        df: DataFrame,
        producer_stage: str | None,
        consumer_stage: str | None,
        sale_count: Column,
        net_total: Column,
    ) -> DataFrame:
        stage_roles = posexplode(lit([consumer_stage, producer_stage])).alias(
            "is_output", "stage_name"
        )
        return df.agg(sale_count.alias("sales"), net_total.alias("net")).select(
            stage_roles, "sales", "net"
        )

    row_count = count("*")
    net_revenue = exact_total("net_revenue_ghs")
    stage_metrics = [
        compute_metrics(extract_df, None, "enrich", row_count, lit(None)),
        compute_metrics(enriched_df, "enrich", "staging", row_count, net_revenue),
        compute_metrics(staged_df, "staging", "mart", row_count, net_revenue),
        compute_metrics(
            mart_df,
            "mart",
            None,
            sum_or_zero("total_transactions"),
            sum_subtotals(NET_REVENUE),
        ),
    ]
    return (
        union_all(stage_metrics)
        .filter(col("stage_name").isNotNull())
        .groupBy("stage_name")
        .agg(
            min_by("sales", "is_output").alias("sales_in"),
            max_by("sales", "is_output").alias("sales_out"),
            max_by("net", "is_output").alias("net_out_ghs"),
        )
        .withColumn("rows_preserved", col("sales_in") == col("sales_out"))
        .withColumn("revenue_positive", col("net_out_ghs") > 0)
    )


def reconcile_reports(orders_df: DataFrame) -> DataFrame:
    """Return the count and revenue of completed orders included in and excluded from each aggregated report."""

    def build_coverage_struct(report_name: str, group_column: str) -> Column:
        is_covered = col(group_column).isNotNull()
        return struct(
            lit(report_name).alias("report_name"),
            count_if(is_covered).alias("reported_orders"),
            count_if(~is_covered).alias("missing_orders"),
            exact_total(when(is_covered, col("total_net"))).alias("reported_net"),
            exact_total(when(~is_covered, col("total_net"))).alias("missing_net"),
        )

    report_coverage = array(
        *(
            build_coverage_struct(name, group_column)
            for name, group_column in REPORT_LABELS.items()
        )
    )
    return (
        completed(orders_df)
        .agg(report_coverage.alias("reports"))
        .select(inline("reports"))
    )
