"""Optimiser and codegen barriers that keep long expression chains fast. Neither changes results or shuffles rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

_PARTITION_COUNT_UPPER_BOUND = 2**30


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Predicate pushdown through a projection inlines the expression into the filter once per reference. Spark does
    not push a filter below the generator that produces the column.
    """
    return df.withColumn(name, explode(array(expr)))


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Split whole-stage codegen so that upstream and downstream operators are compiled separately.

    Spark fuses consecutive operators into one method, and the JVM does not JIT-compile methods over 8,000 bytes,
    making them several times slower. A `coalesce` that merges no partitions ends the codegen stage.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)
