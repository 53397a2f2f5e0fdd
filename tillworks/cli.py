"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.catalogue import discover_queries
from tillworks.plans import daily_load, extract_load, mart_refresh, order_reporting
from tillworks.plans.database_load import load_into_database
from tillworks.plans.monthly_totals import MonthlyTotals
from tillworks.plans.recovery import recover_snapshots
from tillworks.plans.warehouse import STAGING_VIEW, Schemas, Warehouse
from tillworks.sales.enrich import with_assumed_cost_ratio
from tillworks.schemas import EXTRACT, MESSAGE_REPAIRS, SALE_MESSAGES, create_literal_df
from tillworks.session import build_session, releasing_work_folders
from tillworks.sources import generate
from tillworks.sources.database import Database
from tillworks.sources.fallback import WAREHOUSE, LoadOutcome
from tillworks.sources.tables import read_parquet_with_schema, table_path
from tillworks.streaming.inputs import file_stream, kafka_messages
from tillworks.streaming.live import LIVE_REPORT, LiveJob, LiveReport

# Custom exit codes, in addition to 0 (success) and Python's 1 (error) and 2 (invalid arguments).
EXIT_TESTS_FAILED = 3
EXIT_SAVED_AS_SNAPSHOT = 4

_PREVIEW_ROWS = 50


def _show_reports(*report_dfs: DataFrame) -> None:
    """Print small report DataFrames without truncation."""
    for report_df in report_dfs:
        report_df.show(report_df.count(), truncate=False)


def _get_exit_code(load_result: LoadOutcome) -> int:
    return 0 if load_result.sink == WAREHOUSE else EXIT_SAVED_AS_SNAPSHOT


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Generate a seeded sales extract, order tables and streaming data in a new data folder."""
    tables = generate.generate_order_system(spark, args.orders, seed=args.seed)
    tables["raw_transactions"] = with_assumed_cost_ratio(
        generate.generate_sales(spark, args.sales, args.seed)
    )
    tables["sale_events"] = generate.generate_events(spark, args.events, args.seed)
    tables["sale_messages"] = generate.generate_messages(spark, args.events, args.seed)
    for name, df in tables.items():
        df.write.parquet(table_path(args.folder, name))


def _load_extract(spark: SparkSession, args: Namespace) -> int:
    """Load a full Parquet extract, or the latest CSV extract in a landing folder, into the warehouse."""
    if args.landed:
        run = extract_load.load_landed_extract(
            spark, args.extract, args.warehouse, args.output
        )
    else:
        run = extract_load.load_extract(
            spark, args.extract, args.warehouse, args.output, args.run_time
        )
    _show_reports(
        run.summary, run.revenue_by_dimension.orderBy("revenue_rank", "dimension_name")
    )
    return _get_exit_code(run.outcome)


def _load_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Load one day's delivery, or all pending deliveries, and refresh the marts."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.date:
        _show_reports(daily_load.run_day(warehouse, args.inbox, args.date))
    else:
        _show_reports(daily_load.load_pending_deliveries(warehouse, args.inbox))


def _load_database(spark: SparkSession, args: Namespace) -> int:
    """Upsert a Parquet delivery into the fact table of a relational database."""
    sales_df = read_parquet_with_schema(spark, args.delivery, EXTRACT)
    return _get_exit_code(
        load_into_database(
            sales_df, Database.from_file(args.connection), args.output, args.run_time
        )
    )


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Load batches saved as snapshots during an outage, without overwriting newer corrections."""
    recovered_load_ids = recover_snapshots(spark, args.snapshots, args.warehouse)
    _show_reports(
        create_literal_df(spark, {"load_id": "string"}, zip(recovered_load_ids))
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact pending loads into the fact table now, rather than after a week of deliveries."""
    Warehouse(spark, args.warehouse).fact.compact()


def _refresh_marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the four marts and publish them to the catalog, along with the fact table and staging view."""
    schemas = Schemas(*args.schemas) if args.schemas else None
    _show_reports(
        mart_refresh.refresh_and_publish(Warehouse(spark, args.warehouse), schemas)
    )


def _refresh_monthly_totals(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the monthly totals with the loads since the last refresh."""
    totals = MonthlyTotals(Warehouse(spark, args.warehouse))
    totals.refresh()
    _show_reports(totals.read().orderBy("sale_month_start"))


def _test_staging(spark: SparkSession, args: Namespace) -> int:
    """Run the data quality tests for the staging model."""
    validation_result = mart_refresh.validate_staging(
        Warehouse(spark, args.warehouse).table(STAGING_VIEW)
    )
    _show_reports(validation_result.findings)
    return 0 if validation_result.all_passed else EXIT_TESTS_FAILED


def _snapshot_orders(spark: SparkSession, args: Namespace) -> None:
    """Publish the order and item facts as timestamped CSV snapshots."""
    _show_reports(
        order_reporting.publish_snapshots(
            spark, args.source, args.snapshots, args.run_time
        ).foreign_keys
    )


def _report_orders(spark: SparkSession, args: Namespace) -> None:
    """Write the order reports from the latest snapshots."""
    _show_reports(
        *order_reporting.publish_reports(
            spark, args.snapshots, args.reports
        ).figures.values()
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run the streaming job on a folder of Parquet messages or a Kafka topic."""
    if args.kafka:
        messages_df = kafka_messages(spark, args.kafka, args.source)
    else:
        messages_df = file_stream(spark, args.source, SALE_MESSAGES)

    def show_progress(report: LiveReport) -> None:
        _show_reports(create_literal_df(spark, LIVE_REPORT, [report]), job.board.read())

    job = LiveJob(spark, args.output, args.checkpoints, args.interval, show_progress)
    _show_reports(job.run(messages_df))


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Replay a Parquet table of repaired messages through the streaming job."""
    job = LiveJob(spark, args.output, args.checkpoints)
    repairs_df = read_parquet_with_schema(spark, args.repairs, MESSAGE_REPAIRS)
    if args.running:
        job.repairs.accept(repairs_df)
    else:
        _show_reports(job.replay(repairs_df))


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a data folder."""
    result_df = discover_queries()[args.name](spark, args.folder)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(_PREVIEW_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    options = {
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "--save": {
            "metavar": "FOLDER",
            "help": "write the whole result as Parquet instead of showing its start",
        },
        "--sales": {"type": int, "default": 25_000},
        "--orders": {"type": int, "default": 50_000},
        "--events": {"type": int, "default": 600},
        "--seed": {"type": int, "default": generate.DEFAULT_SEED},
        "--run-time": {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "the run's stamp; by default, now",
        },
        "--landed": {
            "action": "store_true",
            "help": "the extract is a landing folder of CSV files",
        },
        "--date": {
            "type": date.fromisoformat,
            "help": "the day to load; by default, all that are waiting",
        },
        "--schemas": {
            "nargs": 3,
            "metavar": ("FACT", "STAGING", "MARTS"),
            "help": f"at first: {' '.join(Schemas())}",
        },
        "--running": {
            "action": "store_true",
            "help": "the live job is running, and will pick the repairs up itself",
        },
        "--kafka": {
            "metavar": "SERVERS",
            "help": "the source is a topic on these servers",
        },
        "--interval": {
            "help": 'such as "10 seconds"; without it, the job stops when it has caught up'
        },
    }
    jobs = {
        "generate": (_generate, "folder --sales --orders --events --seed"),
        "load-extract": (_load_extract, "extract warehouse output --landed --run-time"),
        "load-deliveries": (_load_deliveries, "inbox warehouse --date"),
        "load-database": (_load_database, "delivery connection output --run-time"),
        "recover": (_recover, "snapshots warehouse"),
        "compact": (_compact, "warehouse"),
        "refresh-marts": (_refresh_marts, "warehouse --schemas"),
        "refresh-months": (_refresh_monthly_totals, "warehouse"),
        "test-staging": (_test_staging, "warehouse"),
        "snapshot-orders": (_snapshot_orders, "source snapshots --run-time"),
        "report-orders": (_report_orders, "snapshots reports"),
        "stream": (_stream, "source output checkpoints --kafka --interval"),
        "replay": (_replay, "repairs output checkpoints --running"),
        "query": (_run_query, "name folder --save"),
    }
    for name, (job, arg_names) in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **options.get(arg_name, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected job and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with releasing_work_folders(spark):
        return args.job(spark, args) or 0
