"""The jobs that load a full extract of sales into the warehouse and report what it contained."""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, when

from tillworks.operators.evaluation import add_codegen_barrier
from tillworks.plans.warehouse import Warehouse
from tillworks.sales import summary
from tillworks.sales.enrich import enrich, with_assumed_cost_ratio
from tillworks.sales.screening import rejected, screen_extract
from tillworks.schemas import EXTRACT
from tillworks.session import materialize, run_concurrently
from tillworks.sources import files, landing
from tillworks.sources.csv_files import format_snapshot_name, get_snapshots_by_run_time
from tillworks.sources.fallback import WAREHOUSE, LoadOutcome, load_with_fallback
from tillworks.sources.tables import publish_figures, read_parquet_with_schema


class ExtractLoad(NamedTuple):
    """Where the extract went, and the two reports on all its rows, loaded or not."""

    outcome: LoadOutcome
    summary: DataFrame
    revenue_by_dimension: DataFrame


def _generate_load_id(run_time: datetime) -> str:
    return f"{format_snapshot_name('extract', run_time)}_{uuid.uuid4().hex[:8]}"


def store_extract(
    warehouse: Warehouse, sales: DataFrame, run_time: datetime, name: str = "extract"
) -> None:
    """Upsert the rows that fit the fact table, and quarantine the others under the extract's `name`."""
    screened = screen_extract(sales, run_time)
    load_id = _generate_load_id(run_time)
    writes = [
        partial(warehouse.quarantine, screened, name),
        partial(warehouse.upsert, {load_id: screened}),
    ]
    run_concurrently(warehouse.spark, writes)


def _load_and_report(
    warehouse: Warehouse,
    sales: DataFrame,
    output: str,
    run_time: datetime,
    name: str,
    load_id: str,
) -> ExtractLoad:
    """One pass over the sales loads them. One more yields both reports and the rejected rows, each a group of its own.

    `output` takes the reports, and also the sales if the warehouse is out of reach.
    """
    screened = screen_extract(sales, run_time)

    def digest() -> tuple[DataFrame, list[DataFrame]]:
        if_rejected = when(
            isnotnull("reason"), struct(*rejected(screened).columns)
        ).alias("rejected")
        subtotals = materialize(
            summary.compute_subtotals(
                add_codegen_barrier(screened), col("copies"), if_rejected
            )
        )
        reports = [
            partial(
                publish_figures,
                report(subtotals),
                output,
                format_snapshot_name(report.__name__, run_time),
            )
            for report in (summary.run_summary, summary.revenue_by_dimension)
        ]
        return subtotals.select("rejected.*"), run_concurrently(
            warehouse.spark, reports
        )

    def load() -> LoadOutcome:
        return load_with_fallback(
            partial(warehouse.upsert, {load_id: screened}),
            enrich(sales, run_time),
            output,
            run_time,
        )

    outcome, (rejected_rows, figures) = run_concurrently(
        warehouse.spark, [load, digest]
    )
    if outcome.sink == WAREHOUSE:
        warehouse.quarantine(rejected_rows, name)
    return ExtractLoad(outcome, *figures)


def load_extract(
    spark: SparkSession, extract: str, warehouse: str, output: str, run_time: datetime
) -> ExtractLoad:
    """Load the Parquet extract at `extract`. Loading it again changes only the stored `processed_at`."""
    name = f"extract_{hashlib.sha256(files.qualify_path(spark, extract).encode()).hexdigest()[:16]}"
    sales = read_parquet_with_schema(spark, extract, EXTRACT)
    return _load_and_report(
        Warehouse(spark, warehouse),
        sales,
        output,
        run_time,
        name,
        _generate_load_id(run_time),
    )


def load_landed_extract(
    spark: SparkSession, folder: str, warehouse: str, output: str | None = None
) -> ExtractLoad:
    """Load the newest `sales_raw_<date>_<time>.csv` of a landing folder, as of that time.

    Such a file reports no costs, so each sale's cost is drawn from its id. Loading a file again changes nothing.
    Malformed lines and reports go to `output`, by default the warehouse's folder `reports`.
    """
    extracts = get_snapshots_by_run_time(spark, folder, landing.EXTRACT_PREFIX)
    if not extracts:
        raise FileNotFoundError(
            f"{folder} has no extract named {landing.EXTRACT_PREFIX}_<date>_<time>.csv"
        )
    target, (run_time, newest) = Warehouse(spark, warehouse), max(extracts.items())
    output = output or target.path("reports")
    name = format_snapshot_name(landing.EXTRACT_PREFIX, run_time)
    sales = with_assumed_cost_ratio(
        landing.scan(spark, [newest], quarantine=f"{output}/{name}")
    )
    return _load_and_report(target, sales, output, run_time, name, load_id=name)
