"""Recovery job that backfills deliveries saved as CSV snapshots while the warehouse was unavailable."""

from __future__ import annotations

from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.upsert import build_replace_if_newer_rules
from tillworks.plans.warehouse import CORRECTED_COLUMNS, Warehouse
from tillworks.sales.screening import validate_keys, validate_column_limits
from tillworks.schemas import ENRICHED_SALES
from tillworks.session import MAX_CONCURRENT_ACTIONS, materialize, run_concurrently
from tillworks.sources import files
from tillworks.sources.csv_files import (
    read_csv,
    format_snapshot_name,
    get_snapshots_by_run_time,
)
from tillworks.sources.fallback import SNAPSHOT_PREFIX


def recover_snapshots(
    spark: SparkSession, snapshot_dir: str, warehouse_dir: str
) -> list[str]:
    """Load the snapshots not yet in the warehouse, oldest first, and return their load IDs.

    Later deliveries may already have been loaded, so a snapshot row updates an existing sale only if it is newer.
    """
    if not files.exists(spark, snapshot_dir):
        raise FileNotFoundError(f"There is no snapshot folder at {snapshot_dir}")
    warehouse = Warehouse(spark, warehouse_dir)
    snapshots = get_snapshots_by_run_time(spark, snapshot_dir, SNAPSHOT_PREFIX)
    paths = {
        format_snapshot_name("recovered", run_time): entry.path
        for run_time, entry in snapshots.items()
    }
    pending_load_ids = sorted(set(paths) - set(warehouse.fact.load_ids()))

    def validate_and_quarantine(load_id: str) -> DataFrame:
        validated_df = materialize(
            validate_column_limits(
                validate_keys(read_csv(spark, paths[load_id], ENRICHED_SALES))
            )
        )
        warehouse.quarantine(validated_df, load_id)
        return validated_df

    # An empty upsert still refreshes the published names, in case a previous run stopped just before that step.
    for load_ids in list(batched(pending_load_ids, MAX_CONCURRENT_ACTIONS)) or [()]:
        validated_dfs = run_concurrently(
            spark, [partial(validate_and_quarantine, load_id) for load_id in load_ids]
        )
        warehouse.upsert(
            dict(zip(load_ids, validated_dfs)),
            build_replace_if_newer_rules(CORRECTED_COLUMNS, "processed_at"),
        )
    return pending_load_ids
