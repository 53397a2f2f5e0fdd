"""Streaming jobs that read tables from a data directory and run until all available input is processed."""

from __future__ import annotations

import logging
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.functions.money import TOTAL_PRECISION
from tillworks.schemas import INPUT_TABLES, create_literal_df
from tillworks.session import new_temp_path
from tillworks.sources.tables import read_table, table_path
from tillworks.streaming import consumers
from tillworks.streaming.deliveries import DeliveredSales
from tillworks.streaming.inputs import file_stream
from tillworks.streaming.live import LIVE_REPORT, LiveJob
from tillworks.streaming.metrics import OVERFLOW_COLUMN
from tillworks.streaming.sinks import Consumer, UnboundedStateConsumer

logger = logging.getLogger(__name__)

SomeConsumer = TypeVar("SomeConsumer", bound=Consumer)


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return file_stream(spark, table_path(data_dir, table), INPUT_TABLES[table])


def _run_consumer(
    consumer_cls: type[SomeConsumer],
    spark: SparkSession,
    data_dir: str,
    table: str = "sale_events",
) -> SomeConsumer:
    """Run a consumer on a table. State is not reused, so its partition count is set to the default parallelism."""
    temp_dir = new_temp_path(spark, "stream")
    partition_args = (
        [spark.sparkContext.defaultParallelism]
        if issubclass(consumer_cls, UnboundedStateConsumer)
        else []
    )
    consumer = consumer_cls(spark, f"{temp_dir}/output", *partition_args)
    consumer.drain(_read_table_stream(spark, data_dir, table), f"{temp_dir}/checkpoint")
    return consumer


def _format_report_totals(totals: DataFrame) -> DataFrame:
    """Cast totals to report precision and drop the overflow count, logging a warning if it is nonzero."""
    if not totals.filter(col(OVERFLOW_COLUMN) > 0).isEmpty():
        logger.warning(
            "Some amounts were too large to be summed; the stored totals count them as %s",
            OVERFLOW_COLUMN,
        )
    decimal_cols = [
        name for name, sql_type in totals.dtypes if sql_type.startswith("decimal")
    ]
    cast_exprs = {
        name: col(name).cast(f"decimal({TOTAL_PRECISION},2)") for name in decimal_cols
    }
    return totals.drop(OVERFLOW_COLUMN).withColumns(cast_exprs)


def _create_live_job(spark: SparkSession, **options) -> LiveJob:
    temp_dir = new_temp_path(spark, "live")
    return LiveJob(spark, f"{temp_dir}/output", f"{temp_dir}/checkpoints", **options)


def sale_stream_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job on the topic's messages, and return its final summary."""
    return _format_report_totals(
        _create_live_job(spark).run(
            _read_table_stream(spark, data_dir, "sale_messages")
        )
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job, replay its repaired dead letters, and return the outcome of every message."""
    job = _create_live_job(spark)
    job.run(_read_table_stream(spark, data_dir, "sale_messages"))
    job.replay(read_table(spark, data_dir, "message_repairs"))
    return job.repairs.outcomes()


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live consumers on the events, and return their reports: one every ten seconds and a final one."""
    reports = []
    _create_live_job(spark, report=reports.append).consume(
        _read_table_stream(spark, data_dir, "sale_events")
    )
    return create_literal_df(spark, LIVE_REPORT, reports)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed events decoded from the topic's valid messages."""
    return _run_consumer(consumers.Ingest, spark, data_dir, "sale_messages").events()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's invalid messages with their quarantine reasons."""
    return _run_consumer(
        consumers.Ingest, spark, data_dir, "sale_messages"
    ).dead_letters()


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts and flags of every delivered event, with missing values filled in."""
    enriched_df = _run_consumer(consumers.EnrichedEvents, spark, data_dir).read()
    return enriched_df.select(
        "event_id",
        "gross_revenue",
        "net_revenue",
        "gross_profit",
        "is_high_value",
        "is_discounted",
    )


def stream_unique_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events deduplicated by event ID."""
    return _run_consumer(consumers.DeduplicatedEvents, spark, data_dir).read()


def stream_high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export high-value events to CSV and read them back."""
    return _run_consumer(consumers.AlertExport, spark, data_dir).read()


def stream_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every delivered event to the audit log and read it back."""
    return _run_consumer(consumers.AuditLog, spark, data_dir).read()


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's final counts, revenue and profit."""
    return _format_report_totals(
        _run_consumer(consumers.RunningTotals, spark, data_dir).read()
    )


def stream_revenue_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final net revenue for each category, channel and region."""
    return _format_report_totals(
        _run_consumer(consumers.RevenuePerLabel, spark, data_dir).read()
    )


def stream_kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final snapshot of the KPI board."""
    return _format_report_totals(
        _run_consumer(consumers.KpiBoard, spark, data_dir).read()
    )


def stream_windowed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's totals over one-hour sliding windows, including all late events."""
    return _format_report_totals(
        _run_consumer(consumers.WindowedRevenue, spark, data_dir).read()
    )


def stream_alert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert bursts per region and channel, each of which can be investigated as a single incident."""
    return _format_report_totals(
        _run_consumer(consumers.AlertBursts, spark, data_dir).read()
    )


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's latest net revenue, first and last batch dates, and delivery count."""
    return _run_consumer(DeliveredSales, spark, data_dir, "transaction_batches").read()
