"""File and Kafka streaming sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit, shiftleft

from tillworks.schemas import Schema, to_ddl
from tillworks.sources import files

# Cap the micro-batch size when processing a backlog, to limit the work repeated after a failure.
DEFAULT_FILE_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30)}
DEFAULT_KAFKA_OPTIONS = {
    "startingOffsets": "earliest",
    "maxOffsetsPerTrigger": "100000000",
}

# A message ID stores the Kafka partition in this many low bits, and the record's offset in the remaining bits.
_SHARD_BITS = 16


def file_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    file_format: str = "parquet",
    options: Mapping[str, str] = DEFAULT_FILE_OPTIONS,
) -> DataFrame:
    """Read a directory or a single file as a stream with the given schema."""
    pattern = files.literal_path(path)
    if files.is_file(spark, path):
        # Spark's file source only accepts directories and globs, so wrap the file name in a single-alternative glob.
        parent_dir, separator, file_name = pattern.rpartition("/")
        pattern = f"{parent_dir}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(to_ddl(schema))
        .format(file_format)
        .options(**options)
        .load(pattern)
    )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the sale message schema."""
    return records.select(
        (shiftleft("offset", _SHARD_BITS) + col("partition")).alias("message_id"),
        col("partition").alias("topic_shard"),
        convert_timezone(
            None, lit("UTC"), col("timestamp").cast("timestamp_ntz")
        ).alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    options: Mapping[str, str] = DEFAULT_KAFKA_OPTIONS,
) -> DataFrame:
    """Stream sale messages from a Kafka topic. Requires Spark's Kafka connector on the classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
    )
    return kafka_records_to_messages(reader.options(**options).load())
