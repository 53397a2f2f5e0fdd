"""Repaired versions of the messages that the live job could not decode."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, min_by, struct, when

from tillworks.schemas import SALE_EVENTS, to_ddl
from tillworks.sources import files
from tillworks.streaming.consumers import Ingest
from tillworks.streaming.decode import decode
from tillworks.streaming.inputs import DEFAULT_FILE_OPTIONS, file_stream

_REPLAYED_SCHEMA = {"message_id": "bigint", "repair_id": "bigint"} | SALE_EVENTS
_RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}


class RepairStore:
    """Stores accepted repairs in a directory that the live consumers read alongside the decoded messages.

    Each message has at most one row, and each batch is committed atomically. The consumers' checkpoints then ensure
    that every row is processed exactly once. Only one process may accept repairs at a time.
    """

    def __init__(self, ingest: Ingest, path: str):
        self._spark = ingest.spark
        self._ingest = ingest
        self._folder = path

    def events(self, as_stream: bool = False) -> DataFrame:
        """Return replayed events with their message and repair IDs, as a batch or streaming DataFrame."""
        files.make_folder(self._spark, self._folder)
        if as_stream:
            return file_stream(
                self._spark,
                self._folder,
                _REPLAYED_SCHEMA,
                options=DEFAULT_FILE_OPTIONS | _RECURSIVE_LOOKUP_OPTIONS,
            )
        return (
            self._spark.read.schema(to_ddl(_REPLAYED_SCHEMA))
            .options(**_RECURSIVE_LOOKUP_OPTIONS)
            .parquet(self._folder)
        )

    def open_dead_letters(self) -> DataFrame:
        """Return quarantined messages that have no accepted repair yet."""
        return self._ingest.dead_letters().join(
            self.events(), "message_id", "left_anti"
        )

    def accept(self, repairs: DataFrame) -> None:
        """Store the first valid repair, by `repair_id`, for each unresolved dead letter. Ignore all other repairs."""
        matched_df = repairs.join(self.open_dead_letters(), "message_id", "left_semi")
        valid_df = decode(matched_df).filter(col("reason").isNull())
        first_repairs = valid_df.groupBy("message_id").agg(
            min_by(struct(*_REPLAYED_SCHEMA), "repair_id").alias("event")
        )
        batch_id = uuid.uuid4().hex
        first_repairs.select("event.*").write.parquet(
            f"{self._folder}-drafts/{batch_id}"
        )
        files.rename(
            self._spark,
            f"{self._folder}-drafts/{batch_id}",
            f"{self._folder}/{batch_id}",
        )

    def outcomes(self) -> DataFrame:
        """Return every ingested message with its `outcome` (live, replayed or dead) and its accepted event, if any."""
        outcome = (
            when(isnull("repair_id"), "dead").otherwise("replayed").alias("outcome")
        )
        quarantined_df = self._ingest.dead_letters().join(
            self.events(), "message_id", "left"
        )
        live_df = self._ingest.events().withColumn("outcome", lit("live"))
        quarantined_df = quarantined_df.select(
            "message_id", outcome, "repair_id", *SALE_EVENTS
        )
        return quarantined_df.unionByName(live_df, allowMissingColumns=True)
