"""Spark catalog helpers. Tables and views are repointed atomically, and dropping them does not delete data files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillworks.sources.files import to_sql_location


def quote_identifier(*parts: str) -> str:
    """Return a backtick-quoted, optionally qualified SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_schema(spark: SparkSession, schema: str) -> None:
    """Create a schema if it does not exist."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)}")


def create_or_replace_view(spark: SparkSession, view_name: str, query: str) -> None:
    """Create a view or replace its query. `view_name` must already be quoted."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view_name) else 'CREATE'} VIEW {view_name} AS {query}"
    )


def register_parquet_table(spark: SparkSession, table_name: str, location: str) -> None:
    """Create an external Parquet table or update its location. `table_name` must already be quoted."""
    if spark.catalog.tableExists(table_name):
        spark.sql(
            f"ALTER TABLE {table_name} SET LOCATION {to_sql_location(spark, location)}"
        )
    else:
        spark.sql(
            f"CREATE TABLE {table_name} USING parquet LOCATION {to_sql_location(spark, location)}"
        )


def list_table_names(spark: SparkSession, schema: str, prefix: str) -> list[str]:
    """List the tables in `schema` starting with `prefix`, which must contain only letters, digits and underscores."""
    return [
        row.tableName
        for row in spark.sql(
            f"SHOW TABLES IN {quote_identifier(schema)} LIKE '{prefix}*'"
        ).collect()
    ]
