"""Replay job that rebuilds a fact table from the extract and all later deliveries, validating only their keys.

The table uses the enriched schema, so no column limits apply. Analysts use it to inspect sales that the nightly
job quarantines for exceeding those limits, or to try a different upsert rule.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillworks.plans.warehouse import CORRECTED_COLUMNS, Warehouse, delivery_load_id
from tillworks.sales.enrich import enrich
from tillworks.sales.screening import filter_accepted, validate_delivery_keys
from tillworks.schemas import ENRICHED_SALES
from tillworks.session import run_concurrently, new_temp_path
from tillworks.sources.inbox import hand_over


class ReplayResult(NamedTuple):
    """The rebuilt warehouse and the batch dates of its deliveries, in ascending order."""

    warehouse: Warehouse
    days: list[date]


def replay_loads(
    extract_df: DataFrame,
    run_time: datetime,
    deliveries_df: DataFrame,
    warehouse_dir: str,
    update_columns: Collection[str] = CORRECTED_COLUMNS,
) -> ReplayResult:
    """Load an extract with unique IDs as of `run_time`, then upsert the deliveries by ascending `batch_date`.

    Delivery rows with a null or duplicate key are quarantined. Loads already in `warehouse_dir` are skipped.
    """
    spark = extract_df.sparkSession
    enriched_df = enrich(extract_df, run_time)
    warehouse = Warehouse(spark, warehouse_dir, update_columns, ENRICHED_SALES)

    def prepare_daily_batches() -> dict[date, DataFrame]:
        validated_df = validate_delivery_keys(deliveries_df)
        inbox_dir = new_temp_path(spark, "screened")
        batches_by_date = hand_over(validated_df, inbox_dir)
        warehouse.quarantine(
            spark.read.schema(validated_df.schema).parquet(inbox_dir), "deliveries"
        )
        return batches_by_date

    _, batches = run_concurrently(
        spark,
        [partial(warehouse.fact.upsert, enriched_df, "extract"), prepare_daily_batches],
    )
    warehouse.fact.upsert_all(
        {
            delivery_load_id(batch_date): filter_accepted(batch_df)
            for batch_date, batch_df in batches.items()
        }
    )
    return ReplayResult(warehouse, list(batches))
