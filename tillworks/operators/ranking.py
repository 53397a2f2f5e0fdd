"""Sorting, ranking and share-of-total helpers for data already aggregated to one row per label.

Ties are always broken by ascending key, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, min_by, row_number, struct, when

from tillworks.functions.money import percentage
from tillworks.functions.reuse import built_once


def sort_descending(totals: DataFrame, measure: str, key: str) -> DataFrame:
    """Sort by descending `measure`."""
    return totals.orderBy(desc(measure), key)


def position(measure: str, key: str, within: Sequence[str] = ()) -> Column:
    """Return a window expression for the 1-based row number by descending `measure`."""
    return row_number().over(Window.partitionBy(*within).orderBy(desc(measure), key))


def rank_top_n(
    totals: DataFrame, measure: str, key: str, size: int, rank: str
) -> DataFrame:
    """Return the top `size` rows with their rank as the first column. Each task emits only its local top rows."""
    return (
        sort_descending(totals, measure, key)
        .limit(size)
        .select(position(measure, key).alias(rank), "*")
    )


@built_once
def share_of_total(measure: str, scale: int) -> Column:
    """Return a window expression for each row's `measure` as a percentage of the grand total."""
    return percentage(measure, F.sum(measure).over(Window.partitionBy()), scale)


def argmax_label(label: Column, measure: str) -> Column:
    """Return an aggregate expression for the non-null label with the largest `measure`, or null if there is none."""
    return min_by(label, when(label.isNotNull(), struct(-col(measure), label)))
