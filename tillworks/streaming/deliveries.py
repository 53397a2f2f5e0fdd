"""Streaming upserts into a keyed sales table. Deliveries may arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from tillworks.functions.money import ROW_PRECISION, from_cents, to_cents
from tillworks.operators.upsert import ADD, GREATEST, LEAST
from tillworks.sales.enrich import with_amounts
from tillworks.sales.screening import KEY, exceeds_limit
from tillworks.session import cached
from tillworks.sources.keyed import StreamedTable
from tillworks.streaming.sinks import STATES_KEPT, Consumer

_SCHEMA = {
    KEY: "string",
    "latest": "struct<batch_date: date, net_cents: bigint>",
    "first_batch_date": "date",
    "deliveries": "bigint",
}

# These rules are independent of arrival order. Ties on the latest batch date are broken by highest net revenue.
_MERGE_RULES = {"latest": GREATEST, "first_batch_date": LEAST, "deliveries": ADD}


class DeliveredSales(Consumer):
    """Upserts each sale's latest net revenue into `<output>/sales`.

    Rows with a null ID or an out-of-range net revenue are written to `<output>/quarantine`. The table is the only
    state. It tracks micro-batches by query ID and batch ID, and skips any that it has already applied.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._table = StreamedTable(
            spark,
            f"{output}/sales",
            _SCHEMA,
            KEY,
            _MERGE_RULES,
            max_pending=STATES_KEPT,
        )

    def writer(self, results: DataFrame) -> DataStreamWriter:
        self._table.create_if_absent()
        return results.writeStream.foreachBatch(self._merge)

    def read(self) -> DataFrame:
        return self._table.read().select(
            KEY,
            from_cents("latest.net_cents", ROW_PRECISION).alias("net_revenue_ghs"),
            "first_batch_date",
            col("latest.batch_date").alias("last_batch_date"),
            "deliveries",
        )

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows, each with the `load_id` of its micro-batch."""
        return self.spark.read.parquet(f"{self.output}/quarantine")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}_{batch_id}"
        is_invalid = isnull(KEY) | coalesce(
            exceeds_limit("net_revenue_ghs"), lit(False)
        )
        with cached(batch_df):
            enriched_df = with_amounts(batch_df)
            invalid_df = enriched_df.filter(is_invalid).select(*batch_df.columns)
            invalid_df.write.mode("overwrite").parquet(
                f"{self.output}/quarantine/load_id={load_id}"
            )
            sales = (
                enriched_df.filter(~is_invalid)
                .groupBy(KEY)
                .agg(
                    F.max(
                        struct(
                            "batch_date", to_cents("net_revenue_ghs").alias("net_cents")
                        )
                    ).alias("latest"),
                    F.min("batch_date").alias("first_batch_date"),
                    count("*").alias("deliveries"),
                )
            )
            self._table.upsert(sales, load_id)
        self._table.drop_own_history(STATES_KEPT)
