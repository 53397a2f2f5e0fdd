"""The nightly job: read the day's delivery from the inbox, load it, record its metrics and refresh the marts.

Every step is atomic and is skipped if it has already completed, so a scheduler can retry a day, even after
later days have been loaded, without losing or duplicating sales.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from tillworks.functions.dates import nightly_run_time
from tillworks.functions.money import exact_total, sum_or_zero
from tillworks.plans.mart_refresh import rebuild_marts
from tillworks.plans.warehouse import DELIVERY_PREFIX, Warehouse, delivery_load_id
from tillworks.sales.screening import screen_batch
from tillworks.schemas import Schema, to_ddl, create_literal_df
from tillworks.session import MAX_CONCURRENT_ACTIONS, materialize, run_concurrently
from tillworks.sources import files
from tillworks.sources.inbox import delivery_dates, read_delivery

METRICS_TABLE = "load_metrics"

# The four counts after `raw_rows` sum to it. The first two amounts cover accepted rows only.
LOAD_METRICS: Schema = {
    "batch_date": "date",
    "raw_rows": "bigint",
    "repeated_rows": "bigint",
    "rejected_rows": "bigint",
    "inserted_rows": "bigint",
    "updated_rows": "bigint",
    "net_revenue_ghs": "decimal(18,2)",
    "gross_profit_ghs": "decimal(18,2)",
    "stored_net_revenue_ghs": "decimal(18,2)",
}


def _compute_delivery_metrics(screened: DataFrame) -> DataFrame:
    is_accepted = col("reason").isNull()
    return screened.agg(
        sum_or_zero("copies").alias("raw_rows"),
        sum_or_zero(col("copies") - 1).alias("repeated_rows"),
        count("reason").alias("rejected_rows"),
        exact_total(when(is_accepted, col("net_revenue_ghs"))).alias("net_revenue_ghs"),
        exact_total(when(is_accepted, col("gross_profit_ghs"))).alias(
            "gross_profit_ghs"
        ),
    )


def _compute_change_metrics(changes: DataFrame) -> DataFrame:
    """Summarize a changelog. An update emits a -1 row and a +1 row, so the signs sum to the number of inserts."""
    sign = col("sign")
    return changes.agg(
        sum_or_zero(sign).alias("inserted_rows"),
        count_if(sign < 0).alias("updated_rows"),
        exact_total(sign * col("net_revenue_ghs")).alias("net_change"),
    )


def _list_recorded_loads(warehouse: Warehouse) -> set[str]:
    return files.list_completed_folders(warehouse.spark, warehouse.path(METRICS_TABLE))


def _read_metrics(warehouse: Warehouse, load_ids: Iterable[str]) -> DataFrame:
    paths = (f"{warehouse.path(METRICS_TABLE)}/{load_id}" for load_id in load_ids)
    return warehouse.spark.read.schema(to_ddl(LOAD_METRICS)).parquet(*paths)


def _get_net_revenue_before(warehouse: Warehouse, load_id: str) -> Decimal:
    """Return the fact table's net revenue before a load, scanning it only if the previous load has no metrics."""
    load_ids = warehouse.fact.load_ids()
    if load_ids[0] == load_id:
        return Decimal(0)
    previous_load_id = load_ids[load_ids.index(load_id) - 1]
    if previous_load_id in _list_recorded_loads(warehouse):
        return (
            _read_metrics(warehouse, [previous_load_id]).first().stored_net_revenue_ghs
        )
    return (
        warehouse.fact.read(after=previous_load_id)
        .agg(exact_total("net_revenue_ghs"))
        .first()[0]
    )


def _write_metrics(warehouse: Warehouse, day: date, metrics: dict) -> None:
    load_id = delivery_load_id(day)
    stored_net_revenue = (
        _get_net_revenue_before(warehouse, load_id) + metrics["net_change"]
    )
    metrics = metrics | {
        "batch_date": day,
        "stored_net_revenue_ghs": stored_net_revenue,
    }
    metrics_df = create_literal_df(
        warehouse.spark, LOAD_METRICS, [[metrics[name] for name in LOAD_METRICS]]
    )
    files.with_success_marker(metrics_df.write).mode("overwrite").parquet(
        f"{warehouse.path(METRICS_TABLE)}/{load_id}"
    )


def _load_day_batch(warehouse: Warehouse, inbox: str, days: Sequence[date]) -> None:
    """Load several days. Screening and metric computation run concurrently; commits and metric writes run in order."""
    spark = warehouse.spark

    def screen_delivery(day: date) -> tuple[DataFrame, dict]:
        df = materialize(
            screen_batch(read_delivery(spark, inbox, day), nightly_run_time(day))
        )
        warehouse.quarantine(df, delivery_load_id(day))
        return df, _compute_delivery_metrics(df).first().asDict()

    def collect_change_metrics(day: date) -> dict:
        return (
            _compute_change_metrics(warehouse.fact.changes(delivery_load_id(day)))
            .first()
            .asDict()
        )

    screened_dfs, delivery_metrics = zip(
        *run_concurrently(spark, [partial(screen_delivery, day) for day in days]),
        strict=True,
    )
    warehouse.upsert(dict(zip(map(delivery_load_id, days), screened_dfs, strict=True)))
    change_metrics = run_concurrently(
        spark, [partial(collect_change_metrics, day) for day in days]
    )
    for day, day_delivery_metrics, day_change_metrics in zip(
        days, delivery_metrics, change_metrics, strict=True
    ):
        _write_metrics(warehouse, day, day_delivery_metrics | day_change_metrics)


def load_deliveries(warehouse: Warehouse, inbox: str, days: Iterable[date]) -> None:
    """Screen and upsert deliveries in date order. A day's metrics are written last and mark it as complete.

    A new day earlier than one already loaded raises `ValueError`, because it would undo the later day's corrections.
    """
    warehouse.fact.create_if_absent()
    completed_ids = _list_recorded_loads(warehouse)
    pending_days = sorted(
        day for day in days if delivery_load_id(day) not in completed_ids
    )
    loaded = [
        load_id
        for load_id in warehouse.fact.load_ids()
        if load_id.startswith(DELIVERY_PREFIX)
    ]
    for day in pending_days:
        if delivery_load_id(day) not in loaded and delivery_load_id(day) < max(
            loaded, default=""
        ):
            raise ValueError(
                f"The delivery of {day} cannot be loaded after {max(loaded)}"
            )
    for day_batch in batched(pending_days, MAX_CONCURRENT_ACTIONS):
        _load_day_batch(warehouse, inbox, day_batch)


def load_metrics(warehouse: Warehouse) -> DataFrame:
    """Return one row of metrics per loaded delivery."""
    return _read_metrics(warehouse, _list_recorded_loads(warehouse)).orderBy(
        "batch_date"
    )


def _load_days(warehouse: Warehouse, inbox: str, days: Iterable[date]) -> DataFrame:
    load_deliveries(warehouse, inbox, days)
    rebuild_marts(warehouse)
    return load_metrics(warehouse)


def run_day(warehouse: Warehouse, inbox: str, run_date: date) -> DataFrame:
    """Run the job for one date, and return that day's metrics."""
    return _load_days(warehouse, inbox, [run_date]).filter(
        col("batch_date") == run_date
    )


def load_pending_deliveries(warehouse: Warehouse, inbox: str) -> DataFrame:
    """Load all pending deliveries in order, refresh the marts once, and return the metrics for every day."""
    return _load_days(warehouse, inbox, delivery_dates(warehouse.spark, inbox))
