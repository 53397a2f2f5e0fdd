"""Monthly totals maintained incrementally from each load, without re-aggregating the fact table.

Counts and sums can be updated from a load's deltas, but distinct customer counts are not additive. Changes are
therefore first upserted into a ledger of sales per customer and month, whose changelog shows when a customer becomes
active or inactive in a month. Only rows affected by the load are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillworks.functions.money import from_cents, sum_subtotals, to_cents
from tillworks.operators.upsert import ADD, composite_key
from tillworks.plans.warehouse import Warehouse
from tillworks.sales.staging import filter_valid_sales, with_clean_ids, with_month_start
from tillworks.schemas import Schema
from tillworks.session import MAX_CONCURRENT_ACTIONS, materialize, run_concurrently
from tillworks.sources.keyed import KeyedTable

MONTHLY_TOTALS: Schema = {
    "sale_month_start": "date",
    "total_transactions": "bigint",
    "unique_customers": "bigint",
    "total_net_revenue_ghs": "decimal(18,2)",
}
_LEDGER: Schema = {
    "customer_month": "string",
    "sale_month_start": "date",
    "has_customer": "boolean",
    "sales": "bigint",
    "net_cents": "bigint",
}


def _compute_ledger_deltas(fact_changes: DataFrame) -> DataFrame:
    """Compute the change in sales count and revenue per customer and month."""
    sign = col("sign")
    deltas = (
        with_month_start(with_clean_ids(filter_valid_sales(fact_changes)))
        .groupBy("sale_month_start", "customer_id")
        .agg(
            F.sum(sign).alias("sales"),
            F.sum(sign * to_cents("net_revenue_ghs")).alias("net_cents"),
        )
        .filter((col("sales") != 0) | (col("net_cents") != 0))
    )
    key = composite_key("sale_month_start", "customer_id")
    return deltas.withColumns(
        {"customer_month": key, "has_customer": col("customer_id").isNotNull()}
    )


def _compute_monthly_deltas(ledger_changes: DataFrame) -> DataFrame:
    """Aggregate the ledger's changelog into deltas for the monthly totals."""
    sign, sales = col("sign"), col("sales")
    return ledger_changes.groupBy("sale_month_start").agg(
        F.sum(sign * sales).alias("total_transactions"),
        F.sum(when(col("has_customer") & (sales > 0), sign).otherwise(0)).alias(
            "unique_customers"
        ),
        from_cents(F.sum(sign * col("net_cents"))).alias("total_net_revenue_ghs"),
    )


def _compute_load_deltas(
    table: KeyedTable,
    load_ids: Sequence[str],
    compute_deltas: Callable[[DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Compute the deltas of several loads concurrently, keyed by load id."""

    def materialize_deltas(load_id: str) -> DataFrame:
        return materialize(compute_deltas(table.changes(load_id)))

    return dict(
        zip(
            load_ids,
            run_concurrently(
                table.spark,
                [partial(materialize_deltas, load_id) for load_id in load_ids],
            ),
            strict=True,
        )
    )


class MonthlyTotals:
    """Monthly transaction counts, distinct customers and net revenue for a warehouse's staged sales."""

    def __init__(self, warehouse: Warehouse):
        self._fact = warehouse.fact
        self._totals = warehouse.derived("monthly_totals")
        ledger_path = warehouse.path("customer_months")
        rules = {"sales": ADD, "net_cents": ADD}
        self._ledger = KeyedTable(
            warehouse.spark, ledger_path, _LEDGER, "customer_month", rules
        )

    def refresh(self) -> None:
        """Apply pending fact table loads to the totals. Unaffected months are carried over unchanged."""
        if not self._fact.exists():
            raise FileNotFoundError(f"There is no table at {self._fact.path}")
        applied_ids = set(self._totals.load_ids())
        pending_ids = [
            load_id for load_id in self._fact.load_ids() if load_id not in applied_ids
        ]
        for load_ids in batched(pending_ids, MAX_CONCURRENT_ACTIONS):
            for load_id, deltas in _compute_load_deltas(
                self._fact, load_ids, _compute_ledger_deltas
            ).items():
                self._ledger.upsert(deltas, load_id)
            for load_id, deltas in _compute_load_deltas(
                self._ledger, load_ids, _compute_monthly_deltas
            ).items():
                self._totals.replace(self._moved_by(deltas), load_id)

    def read(self, after: str | None = None) -> DataFrame:
        """Read the current totals, or the totals as of the load id given in `after`."""
        return self._totals.read(after, MONTHLY_TOTALS)

    def _moved_by(self, deltas: DataFrame) -> DataFrame:
        return (
            self.read()
            .unionByName(deltas)
            .groupBy("sale_month_start")
            .agg(
                F.sum("total_transactions").alias("total_transactions"),
                F.sum("unique_customers").alias("unique_customers"),
                sum_subtotals("total_net_revenue_ghs").alias("total_net_revenue_ghs"),
            )
            .filter(col("total_transactions") > 0)
        )
