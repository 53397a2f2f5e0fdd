"""Generic data quality checks that count violations instead of failing on the first one.

Parquet does not enforce constraints, so these checks replace a database's key and domain constraints.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tillworks.functions.money import sum_or_zero
from tillworks.schemas import create_literal_df


def count_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row counting duplicate keys and the rows beyond the first for each key. Null keys are ignored."""
    duplicates_df = (
        df.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(count("*").alias("rows"))
        .filter("rows > 1")
    )
    return duplicates_df.agg(
        count("*").alias("violations"),
        sum_or_zero(col("rows") - 1).alias("surplus_rows"),
    )


def _count_violations(
    df: DataFrame, conditions: Mapping[str, Column], name_column: str
) -> DataFrame:
    """Return one row per named condition with its matching row count, computed in a single scan."""
    count_exprs = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    counts_df = df.agg(count("*").alias("checked_rows"), *count_exprs)
    return counts_df.unpivot(
        "checked_rows", list(conditions), name_column, "violations"
    )


def count_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return one row per column with its null count. Empty strings do not count as null."""
    counts_df = _count_violations(
        df, {name: isnull(name) for name in columns}, "column_name"
    )
    return counts_df.select("column_name", "checked_rows", "violations")


def count_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per named rule with the number of rows where it evaluates to false or null."""
    violation_conditions = {
        name: ~rule.eqNullSafe(True) for name, rule in rules.items()
    }
    return _count_violations(df, violation_conditions, "rule_name").select(
        "rule_name", "violations"
    )


def conditional_rule(condition: Column, rule: Column) -> Column:
    """Apply `rule` only where `condition` is true. All other rows pass."""
    return when(condition, rule).otherwise(True)


def count_unaccepted_values(
    df: DataFrame, accepted_values: Mapping[str, Collection[str]]
) -> DataFrame:
    """Count rows by column and value for values outside the column's accepted set, including null."""
    violation_exprs = [
        when(
            ~col(name).isin(list(values)).eqNullSafe(True),
            struct(lit(name).alias("column_name"), col(name).alias("bad_value")),
        )
        for name, values in accepted_values.items()
    ]
    violations_df = df.select(inline(array(*violation_exprs))).filter(
        col("column_name").isNotNull()
    )
    return violations_df.groupBy("column_name", "bad_value").agg(
        count("*").alias("violations")
    )


def check_missing_columns(df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Return one row per required column, with one violation if it is missing. Names must match exactly."""
    existing_columns = set(df.columns)
    results = [(name, int(name not in existing_columns)) for name in required_columns]
    return create_literal_df(
        df.sparkSession, {"column_name": "string", "violations": "bigint"}, results
    )


def count_orphans(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Return one row counting orphan rows, distinct orphan keys and null keys. Null keys are not violations.

    The child table is aggregated to one row per key before the join to avoid skew from hot keys.
    """
    unmatched_df = (
        child_df.groupBy(join_key)
        .agg(count("*").alias("rows"))
        .join(parent_df.select(join_key), join_key, "left_anti")
    )
    return unmatched_df.agg(
        lit(join_key).alias("column_name"),
        sum_or_zero(when(col(join_key).isNotNull(), col("rows"))).alias("violations"),
        count(join_key).alias("orphan_keys"),
        sum_or_zero(when(col(join_key).isNull(), col("rows"))).alias("null_keys"),
    )
