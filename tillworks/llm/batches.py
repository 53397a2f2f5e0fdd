"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

import tillworks
from tillworks.session import new_temp_path
from tillworks.sources import files

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 2 << 20

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@lru_cache(maxsize=1)
def _ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip file so executors can import it without installing it."""
    package_dir = Path(tillworks.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for source_file in package_dir.rglob("*.py"):
            zip_file.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    path = files.qualify_path(spark, new_temp_path(spark, "library") + ".zip")
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap Arrow batches at a few megabytes, unless a limit is already set."""
    _ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, str(2 * SLICE_BYTES))


def _map_partitions(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    prepare_workers(df.sparkSession)
    return df.mapInArrow(transform, schema)


def _find_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end index of each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def map_slices(
    df: DataFrame,
    payload_col: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
) -> DataFrame:
    """Transform slices of about `SLICE_BYTES` string bytes or array elements of `payload_col`, without a shuffle."""

    def transform_slices(batches: Batches) -> Batches:
        for batch in batches:
            values = batch[payload_col]
            sizes = (
                pc.list_value_length(values)
                if pa.types.is_list(values.type)
                else pc.binary_length(values)
            )
            for start, end in _find_run_bounds(
                np.cumsum(sizes.fill_null(0).to_numpy()) // SLICE_BYTES
            ):
                yield transform(batch[start:end])

    return _map_partitions(df, transform_slices, schema)


def map_groups(
    df: DataFrame,
    key: Column,
    transform: Callable[[Batches], Batches],
    schema: str,
    order: Sequence = (),
) -> DataFrame:
    """Repartition by a non-null integer `key` and stream each group, sorted by `order`, through `transform`.

    The key is added as the `group` column. Unlike `applyInArrow`, this sends many small groups in one batch.
    """

    def transform_groups(batches: Batches) -> Batches:
        keyed = ((batch, batch["group"].to_numpy()) for batch in batches)
        slices = (
            (keys[start], batch[start:end])
            for batch, keys in keyed
            for start, end in _find_run_bounds(keys)
        )
        buffer, buffered_bytes = [], 0
        for _, group in groupby(slices, itemgetter(0)):
            for result in transform(map(itemgetter(1), group)):
                buffer.append(result)
                buffered_bytes += result.get_total_buffer_size() + 1024
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    partitioned_df = (
        df.withColumn("group", key)
        .repartition("group")
        .sortWithinPartitions("group", *order)
    )
    return _map_partitions(partitioned_df, transform_groups, schema)


def concat_group_batches(group: Batches) -> pa.RecordBatch:
    """Concatenate a group's batches into one. Use only for groups of bounded size."""
    batches = list(group)
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
