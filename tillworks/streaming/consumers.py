"""Consumers of the live stream. Each consumer reads every message or event."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillworks.functions.money import WIDE_PRECISION
from tillworks.schemas import (
    EVENT_JSON_NAMES,
    EVENT_JSON_OPTIONS,
    SALE_EVENTS,
    SALE_MESSAGES,
)
from tillworks.sources.csv_files import DEFAULT_CSV_OPTIONS
from tillworks.streaming import metrics
from tillworks.streaming.decode import decode
from tillworks.streaming.inputs import file_stream
from tillworks.streaming.sinks import (
    AppendingConsumer,
    UnboundedStateConsumer,
    ReplacingConsumer,
    UpsertingConsumer,
)

_TOTAL_TYPE = f"decimal({WIDE_PRECISION},2)"
_RUNNING_TOTALS_SCHEMA = {
    "total_events": "bigint",
    "high_value": "bigint",
    "discounted": "bigint",
    "total_revenue": _TOTAL_TYPE,
    "total_profit": _TOTAL_TYPE,
}
_OVERFLOW_SCHEMA = {metrics.OVERFLOW_COLUMN: "bigint"}
_REVENUE_SCHEMA = {"net_revenue": _TOTAL_TYPE} | _OVERFLOW_SCHEMA


class Ingest(AppendingConsumer):
    """Decodes messages once and writes them to the `outcome=event` and `outcome=quarantined` partitions."""

    schema = SALE_MESSAGES | SALE_EVENTS | {"reason": "string", "outcome": "string"}
    partition_by = ("outcome",)

    def transform(self, df: DataFrame) -> DataFrame:
        is_invalid = col("reason").isNotNull()
        outcome = when(is_invalid, "quarantined").otherwise("event")
        return decode(df).withColumns(
            {"payload": when(is_invalid, col("payload")), "outcome": outcome}
        )

    def events(self, as_stream: bool = False) -> DataFrame:
        """Return valid events with their message IDs, as a batch or streaming DataFrame."""
        decoded_df = (
            file_stream(self.spark, self.output, self.schema)
            if as_stream
            else self.read()
        )
        return decoded_df.filter(col("outcome") == "event").select(
            "message_id", *SALE_EVENTS
        )

    def dead_letters(self) -> DataFrame:
        """Return invalid messages with their full payloads and quarantine reasons, for repair and replay."""
        quarantined_df = self.read().filter(col("outcome") == "quarantined")
        return quarantined_df.select("message_id", "received_at", "reason", "payload")


class EnrichedEvents(AppendingConsumer):
    """Writes every event with its missing amounts and flags filled in."""

    schema = SALE_EVENTS

    def transform(self, df: DataFrame) -> DataFrame:
        return metrics.fill_in_amounts(df)


class DeduplicatedEvents(UnboundedStateConsumer, AppendingConsumer):
    """Deduplicates events by ID. Duplicates may arrive arbitrarily late, so every ID is kept in state.

    Spark does not deduplicate a stream before the shuffle, so a heavily duplicated ID would skew a single task.
    Each Arrow batch is therefore deduplicated first, which requires neither a shuffle nor state.
    """

    schema = SALE_EVENTS

    def transform(self, df: DataFrame) -> DataFrame:
        def deduplicate_batches(batches):
            for batch in batches:
                encoded_ids = batch["event_id"].dictionary_encode("encode").indices
                yield batch.take(np.unique(encoded_ids, return_index=True)[1])

        return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(
            ["event_id"]
        )


class OverflowEvents(AppendingConsumer):
    """Writes events whose amounts are too large to sum, so they can be investigated."""

    schema = SALE_EVENTS

    def select(self, stream: DataFrame) -> DataFrame:
        return metrics.outsized_events(stream)


class AlertExport(AppendingConsumer):
    """Writes high-value events as CSV, partitioned by sale date. No file is written if there are no alerts."""

    schema = SALE_EVENTS | {"alert_date": "date"}
    file_format = "csv"
    options = DEFAULT_CSV_OPTIONS | {"multiLine": "true"}
    partition_by = ("alert_date",)

    def select(self, stream: DataFrame) -> DataFrame:
        return metrics.high_value_alerts(stream)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("alert_date", col("event_timestamp").cast("date"))

    def read(self) -> DataFrame:
        return super().read().drop("alert_date")


class AuditLog(AppendingConsumer):
    """Logs every delivery as a JSON line in the topic's format, preserving nulls and microsecond precision."""

    schema = {
        EVENT_JSON_NAMES.get(name, name): sql_type
        for name, sql_type in SALE_EVENTS.items()
    }
    file_format = "json"
    options = EVENT_JSON_OPTIONS

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(EVENT_JSON_NAMES)

    def read(self) -> DataFrame:
        return super().read().toDF(*SALE_EVENTS)


class RunningTotals(ReplacingConsumer):
    """Publishes the overall counts, revenue and profit."""

    schema = _RUNNING_TOTALS_SCHEMA | _OVERFLOW_SCHEMA

    def transform(self, df: DataFrame) -> DataFrame:
        return metrics.running_totals(df)


class RevenuePerLabel(ReplacingConsumer):
    """Publishes net revenue for each category, channel and region."""

    schema = {"dimension_name": "string", "label": "string"} | _REVENUE_SCHEMA

    def transform(self, df: DataFrame) -> DataFrame:
        return metrics.revenue_per_label(df)


class KpiBoard(ReplacingConsumer):
    """Publishes the totals and each dimension's top label. Both come from one aggregate, so they stay consistent."""

    schema = (
        _RUNNING_TOTALS_SCHEMA
        | {"top_category": "string", "top_channel": "string", "top_region": "string"}
        | _OVERFLOW_SCHEMA
    )

    def transform(self, df: DataFrame) -> DataFrame:
        return metrics.totals_per_label(df)

    def present(self, aggregated_df: DataFrame) -> DataFrame:
        return metrics.kpi_snapshot(aggregated_df)


class WindowedRevenue(UpsertingConsumer):
    """Maintains regional totals in one-hour windows sliding every 15 minutes. Late events update their windows."""

    schema = {
        "window_start": "timestamp_ntz",
        "region": "string",
        "total_events": "bigint",
        "high_value": "bigint",
    } | _REVENUE_SCHEMA
    key = ("window_start", "region")

    def transform(self, df: DataFrame) -> DataFrame:
        return metrics.windowed_revenue(df)


class AlertBursts(UpsertingConsumer):
    """Aggregates alerts in five-minute slots and sessionizes them on read, so a late alert can merge two bursts."""

    schema = {
        "region": "string",
        "channel": "string",
        "slot": "timestamp_ntz",
        "first_alert_at": "timestamp_ntz",
        "last_alert_at": "timestamp_ntz",
        "alerts": "bigint",
    } | _REVENUE_SCHEMA
    key = ("slot", "region", "channel")

    def select(self, stream: DataFrame) -> DataFrame:
        return metrics.high_value_alerts(stream)

    def transform(self, df: DataFrame) -> DataFrame:
        return metrics.alert_slots(df)

    def read(self) -> DataFrame:
        return metrics.bursts(super().read())
