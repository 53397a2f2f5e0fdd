"""Union and unpivot helpers that let one scan serve several aggregations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillworks.vocabulary import DIMENSIONS


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(
    dfs_by_source: Mapping[object, DataFrame], source_col: str
) -> DataFrame:
    """Union the DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(lit(source).alias(source_col), "*")
        for source, df in dfs_by_source.items()
    )


def unpivot_dimensions(
    df: DataFrame, measures: list[str], dimensions: Iterable[str] = DIMENSIONS
) -> DataFrame:
    """Unpivot `dimensions` into `dimension_name` and `label`, repeating each row's `measures` once per dimension."""
    return df.unpivot(measures, list(dimensions), "dimension_name", "label")
