"""Upsert logic for numbered loads. The merge key must be non-null and unique within each load.

A row with a new key is inserted as is. For an existing key, each column follows its merge rule, or keeps its first
value if it has no rule. Rows are merged in a window partitioned by key, so each partition has at most one row per load.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    first,
    lag,
    last,
    length,
    lit,
    max_by,
    row_number,
    struct,
)

LOAD_NUMBER = "load_number"


class MergeRule(NamedTuple):
    """An aggregate that merges a column's values for one key, in load order."""

    name: str
    aggregate: Callable[[str], Column]


REPLACE = MergeRule("replace", last)
ADD = MergeRule("add", F.sum)
LEAST = MergeRule("least", F.min)
GREATEST = MergeRule("greatest", F.max)

MergeRules = Mapping[str, MergeRule]


def build_replace_rules(columns: Iterable[str]) -> MergeRules:
    """Build rules that overwrite `columns` with the latest value, even if it is null."""
    return dict.fromkeys(columns, REPLACE)


def build_replace_if_newer_rules(
    columns: Iterable[str], timestamp_col: str
) -> MergeRules:
    """Build rules that overwrite `columns` only when a row's `timestamp_col` is newer than in all earlier loads."""
    return dict.fromkeys(
        columns,
        MergeRule(
            "later", lambda name: max_by(name, struct(timestamp_col, -col(LOAD_NUMBER)))
        ),
    )


def composite_key(*columns: str) -> Column:
    """Build a non-null key from nullable columns. Each part is length-prefixed to prevent collisions."""
    parts = (col(name).cast("string") for name in columns)
    return concat(
        *(coalesce(concat(length(part), lit(":"), part), lit("-")) for part in parts)
    )


def build_changelog(loads: DataFrame, key: str, rules: MergeRules) -> DataFrame:
    """Return the row-level changes of each load, with `sign` -1 for a before image and 1 for an after image."""
    columns = loads.drop(LOAD_NUMBER).columns
    key_window = Window.partitionBy(key).orderBy(LOAD_NUMBER)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    first_values = first(struct(*(name for name in columns if name not in rules))).over(
        running_window
    )
    merge_exprs = (
        rule.aggregate(name).over(running_window).alias(name)
        for name, rule in rules.items()
    )
    merged = loads.select(
        key, LOAD_NUMBER, first_values.alias("first_values"), *merge_exprs
    )
    fields = ", ".join(
        f"`{name}`" if name in rules else f"first_values.`{name}`" for name in columns
    )
    return (
        merged.selectExpr(key, LOAD_NUMBER, f"struct({fields}) AS entering")
        .withColumn("leaving", lag("entering").over(key_window))
        .selectExpr(
            LOAD_NUMBER, "stack(2, -1, leaving, 1, entering) AS (sign, changed)"
        )
        .filter("changed IS NOT NULL")
        .select("changed.*", "sign", LOAD_NUMBER)
    )


def merge_loads(loads: DataFrame, key: str, rules: MergeRules) -> DataFrame:
    """Merge all loads into one row per key and drop the load number."""
    key_window = Window.partitionBy(key).orderBy(LOAD_NUMBER)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merge_exprs = {
        name: rule.aggregate(name).over(full_window)
        for name, rule in rules.items()
        if name != key
    }
    numbered = loads.withColumns(
        merge_exprs | {"_position": row_number().over(key_window)}
    )
    return numbered.filter(col("_position") == 1).drop("_position", LOAD_NUMBER)
