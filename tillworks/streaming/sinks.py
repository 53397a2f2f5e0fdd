"""Append, replace and upsert sinks for consumers, each with exactly-once semantics across restarts.

Appended files are committed by Spark's file sink. The replace and upsert sinks overwrite whole results or whole
rows, so retrying a micro-batch after a failure is idempotent.
"""

from __future__ import annotations

import logging
import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillworks.operators.upsert import composite_key, build_replace_rules
from tillworks.schemas import SALE_EVENTS, Schema, to_ddl, create_literal_df
from tillworks.session import get_shuffle_partitions, temporary_settings
from tillworks.sources.keyed import StreamedTable
from tillworks.sources.stored import ReplacedTable
from tillworks.streaming.progress import ProgressLog, observe_row_count

logger = logging.getLogger(__name__)

# Number of previous table versions to retain for readers that may still be using them.
STATES_KEPT = 30

# Each task pre-aggregates by label before the shuffle, so a few state partitions are enough for any input rate.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


class Consumer(ABC):
    """A streaming query that writes its results to the `output` directory."""

    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = str(output)

    def select(self, stream: DataFrame) -> DataFrame:
        """Filter the stream to the rows that this consumer processes."""
        return stream

    def transform(self, df: DataFrame) -> DataFrame:
        """Transform the selected rows into the results to write."""
        return df

    @abstractmethod
    def writer(self, results: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the results."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results written so far. Safe to call while the query is running."""

    def start(
        self, stream: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without an `interval`, it processes the available data and then stops."""
        observed_df = observe_row_count(self.select(stream))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.writer(self.transform(observed_df))
            .option("checkpointLocation", str(checkpoint))
            .trigger(**trigger)
        )
        # A query copies the session config at startup, so the overrides only need to apply while it starts.
        with _QUERY_START_LOCK, temporary_settings(stream.sparkSession, self.settings):
            return writer.start()

    def drain(self, stream: DataFrame, checkpoint: str) -> int:
        """Process all data that has arrived since the last run, and return the number of rows processed."""
        name = type(self).__name__
        with ProgressLog(stream.sparkSession) as progress_log:
            for progress in progress_log.watch({name: self.start(stream, checkpoint)}):
                logger.info("%s has taken %d rows", name, progress.taken[name])
        return progress.taken[name]


class UnboundedStateConsumer(Consumer):
    """A consumer whose state never expires, and is therefore stored on disk in RocksDB."""

    def __init__(
        self, spark: SparkSession, output: str, state_partitions: int | None = None
    ):
        """`state_partitions` defaults to the shuffle partition count and is fixed once a checkpoint exists."""
        super().__init__(spark, output)
        num_partitions = state_partitions or get_shuffle_partitions(spark)
        self.settings = _ROCKSDB_STATE_CONF | {
            "spark.sql.shuffle.partitions": str(num_partitions)
        }


class AppendingConsumer(Consumer):
    """Appends its results to a file sink. Partition columns must come last in `schema`."""

    schema: Schema
    file_format = "parquet"
    options: Mapping[str, str] = {}
    partition_by: tuple[str, ...] = ()

    def writer(self, results: DataFrame) -> DataStreamWriter:
        writer = (
            results.select(*self.schema)
            .writeStream.format(self.file_format)
            .partitionBy(*self.partition_by)
        )
        return writer.options(**self.options, path=self.output)

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.schema)).format(self.file_format)
        return reader.options(**self.options).load(self.output)


class ReplacingConsumer(Consumer):
    """Replaces its output with the complete result of a small event aggregation after every micro-batch."""

    schema: Schema
    settings = _SMALL_STATE_CONF

    def present(self, aggregated_df: DataFrame) -> DataFrame:
        """Convert the aggregate into the output to publish."""
        return aggregated_df

    def writer(self, results: DataFrame) -> DataStreamWriter:
        table = ReplacedTable(self.spark, self.output)

        def publish_batch(aggregated_df: DataFrame, batch_id: int) -> None:
            table.replace(self.present(aggregated_df), f"batch_{batch_id}")
            table.drop_own_history(STATES_KEPT)

        return results.writeStream.outputMode("complete").foreachBatch(publish_batch)

    def read(self) -> DataFrame:
        table = ReplacedTable(self.spark, self.output)
        if table.versions():
            return table.read(schema=self.schema)
        return self.present(self.transform(create_literal_df(self.spark, SALE_EVENTS)))


class UpsertingConsumer(UnboundedStateConsumer):
    """Maintains an unbounded aggregate by upserting the rows that each micro-batch updates."""

    schema: Schema
    key: tuple[str, ...]

    def _table(self) -> StreamedTable:
        schema = {"row_key": "string"} | self.schema
        merge_rules = build_replace_rules(self.schema)
        return StreamedTable(
            self.spark,
            self.output,
            schema,
            "row_key",
            merge_rules,
            max_pending=STATES_KEPT,
        )

    def writer(self, results: DataFrame) -> DataStreamWriter:
        table = self._table()
        table.create_if_absent()

        def upsert_batch(updated_df: DataFrame, batch_id: int) -> None:
            # A retried micro-batch must not be skipped, because evaluating it is what commits the query's state.
            attempt_id = f"batch_{batch_id}_{uuid.uuid4().hex[:8]}"
            table.upsert(
                updated_df.withColumn("row_key", composite_key(*self.key)), attempt_id
            )
            table.drop_own_history(STATES_KEPT)

        return results.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def read(self) -> DataFrame:
        return self._table().read().drop("row_key")
