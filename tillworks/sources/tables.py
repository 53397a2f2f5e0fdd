"""Read Parquet input tables and write job metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.schemas import INPUT_TABLES, Schema, to_spark_type


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required by its schema."""


def conform_to_schema(
    df: DataFrame, schema: Schema, source: str = "The input"
) -> DataFrame:
    """Select the schema's columns in order and cast them to its types. Raise if any column is missing."""
    input_columns = set(df.columns)
    missing = [name for name in schema if name not in input_columns]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {to_spark_type(schema[name])}) AS `{name}`"
            for name in schema
        )
    )


def read_parquet_with_schema(
    spark: SparkSession, path: str, schema: Schema
) -> DataFrame:
    """Read the schema's columns from a Parquet file or folder.

    Columns are validated against the stored schema, because a reader given a schema fills missing columns with nulls.
    """
    return conform_to_schema(spark.read.parquet(str(path)), schema, source=str(path))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a data directory."""
    return read_parquet_with_schema(
        spark, table_path(data_dir, name), INPUT_TABLES[name]
    )


def publish_figures(figures: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite `<folder>/<name>.json` with a job's metrics as JSON Lines, and read them back."""
    path = f"{folder}/{name}.json"
    figures.write.mode("overwrite").json(path, ignoreNullFields=False)
    return figures.sparkSession.read.schema(figures.schema).json(path)
