"""Column helpers that prevent name collisions between a caller's columns and an operator's internal columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the id as a long `id` column and the text as a non-null `text` column."""
    return docs.select(
        column(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )


def pack_row() -> Column:
    """Pack all columns into a struct named `row`. Use `unpack_row` to restore them."""
    return struct("*").alias("row")


def unpack_row(
    df: DataFrame, extra_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the `row` struct and append `extra_cols`, which replace any fields of the same name."""
    extra_cols = extra_cols or {}
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in fields),
        *(col.alias(name) for name, col in extra_cols.items()),
    )
