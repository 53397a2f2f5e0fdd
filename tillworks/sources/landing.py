"""Read point-of-sale CSV extracts from a landing folder.

Each file has one sale per line. Files are read as text so that they can be split across tasks and a malformed
line cannot corrupt adjacent records or fail the job.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    from_csv,
    isnotnull,
    left,
    length,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)

from tillworks.functions.dates import parse_timestamp
from tillworks.functions.money import finite_or_null
from tillworks.operators.evaluation import with_column_evaluated_once
from tillworks.operators.reshape import union_all
from tillworks.schemas import SALE, to_ddl, create_literal_df
from tillworks.session import materialize
from tillworks.sources import files
from tillworks.sources.csv_files import get_latest_snapshot, list_snapshots

EXTRACT_PREFIX = "sales_raw"

_LINES_SCHEMA = {"file_name": "string", "line_text": "string"}
_HEADER = ",".join(SALE)
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(SALE) - 1}}}\z"
_DOUBLE_PATTERN = (
    r"(?i)\A\s*[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan|inf|infinity)\s*\z"
)
_CSV_OPTIONS = {"escape": '"', "emptyValue": ""}


def read_lines(spark: SparkSession, extracts: Sequence[files.FileEntry]) -> DataFrame:
    """Read each line as `file_name` and `line_text`. Extracts may be single files or folders of part files."""
    # Split on line feeds only. By default, Spark would also split on a carriage return inside a field.
    line = when(
        col("value").endswith("\r"), left("value", length("value") - 1)
    ).otherwise(col("value"))
    dfs = []
    for is_folder, name_position in ((False, -1), (True, -2)):
        paths = [
            files.literal_path(entry.path)
            for entry in extracts
            if entry.is_folder == is_folder
        ]
        if paths:
            encoded_name = substring_index(
                substring_index("_metadata.file_path", "/", name_position), "/", 1
            )
            file_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
            dfs.append(
                spark.read.text(paths, lineSep="\n")
                .select(file_name, line)
                .toDF(*_LINES_SCHEMA)
            )
    return union_all(dfs) if dfs else create_literal_df(spark, _LINES_SCHEMA)


def _cast_field(text: Column, sql_type: str) -> Column:
    if sql_type == "timestamp_ntz":
        return parse_timestamp(text)
    if sql_type == "double":
        return when(text.rlike(_DOUBLE_PATTERN), text.try_cast("double"))
    return text.try_cast(sql_type)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop header and empty lines, and parse the rest into typed columns with a `well_formed` flag.

    A line is well formed if it has exactly the schema's fields, each either empty or valid for its type.
    """
    text = col("line_text")
    # Validate with the regex first, because the CSV parser tolerates stray quotes and raises on too many fields.
    raw = when(
        text.rlike(_RECORD_PATTERN),
        from_csv(text, to_ddl(dict.fromkeys(SALE, "string")), _CSV_OPTIONS),
    )
    casts = {
        name: _cast_field(col(name), sql_type)
        for name, sql_type in SALE.items()
        if sql_type != "string"
    }
    cast_checks = (
        col(name).isNull() | value.isNotNull() for name, value in casts.items()
    )
    records = with_column_evaluated_once(
        lines.filter(~text.isin("", _HEADER)), "fields", raw
    )
    fields = records.select(
        "file_name", text, isnotnull("fields").alias("well_formed"), "fields.*"
    )
    validated = fields.withColumns(
        casts | {"well_formed": reduce(and_, cast_checks, col("well_formed"))}
    )
    return validated.withColumns(
        {name: finite_or_null(name) for name in SALE if SALE[name] == "double"}
    )


def well_formed(parsed: DataFrame) -> DataFrame:
    """Return the file name and sale columns of the well-formed lines."""
    return parsed.filter("well_formed").selectExpr("file_name", *SALE)


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the file name and raw text of the malformed lines."""
    return parsed.filter(~col("well_formed")).select("file_name", "line_text")


def scan(
    spark: SparkSession, extracts: Sequence[files.FileEntry], quarantine: str | None
) -> DataFrame:
    """Read sales from the extracts. If `quarantine` is set, write malformed lines to `<quarantine>/malformed_lines`."""
    parsed = parse_lines(read_lines(spark, extracts))
    if quarantine is not None:
        # Materialize to avoid reparsing all lines for the quarantine write and for every downstream action.
        parsed = materialize(
            parsed.withColumn("line_text", when(~col("well_formed"), col("line_text")))
        )
        get_malformed_lines(parsed).write.mode("overwrite").parquet(
            f"{quarantine}/malformed_lines"
        )
    return well_formed(parsed)


def scan_extracts(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """Read sales from all extracts in a folder, writing malformed lines to `<quarantine>/malformed_lines`."""
    return scan(spark, list_snapshots(spark, folder, EXTRACT_PREFIX), quarantine)


def scan_latest_extract(
    spark: SparkSession,
    folder: str,
    quarantine: str | None = None,
    required: bool = True,
) -> DataFrame:
    """Read sales from the latest extract by file name. Return no rows if there is none and `required` is false."""
    latest = get_latest_snapshot(spark, folder, EXTRACT_PREFIX, required)
    return scan(spark, [latest] if latest else [], quarantine)


def restore_landing_folder(archived_lines: DataFrame, folder: str) -> None:
    """Restore archived lines to a new landing folder, writing each extract as a folder of part files.

    File names that are invalid in a path stay percent-encoded.
    """
    spark = archived_lines.sparkSession
    staging_path = f"{folder}/_restoring-{uuid.uuid4().hex}"
    archived_lines.select("file_name", "line_text").write.partitionBy("file_name").text(
        staging_path
    )
    for entry in files.list_folder(spark, staging_path):
        if entry.is_folder:
            encoded_name = entry.name.removeprefix("file_name=")
            file_name = (
                encoded_name
                if {"/", ":"} & set(unquote(encoded_name))
                else unquote(encoded_name)
            )
            files.mark_completed(spark, entry.path)
            files.rename(spark, entry.path, f"{folder}/{file_name}")


def diff_latest_extracts(lines: DataFrame) -> DataFrame:
    """Return the sales added, removed or changed between the two latest extracts by file name.

    Each sale is compared by its set of distinct records, so line order and duplicate lines are ignored.
    """
    name = col("file_name")
    extracts = (
        lines.filter(name.startswith(f"{EXTRACT_PREFIX}_") & name.endswith(".csv"))
        .select(name)
        .distinct()
    )
    latest_names = [row.file_name for row in extracts.orderBy(name.desc()).take(2)]
    is_new = name.isin(latest_names[:1])
    records = (
        well_formed(parse_lines(lines.filter(name.isin(latest_names))))
        .filter(col("transaction_id").isNotNull())
        .groupBy(*SALE)
        .agg(bool_or(~is_new).alias("in_old"), bool_or(is_new).alias("in_new"))
    )
    sales = records.groupBy("transaction_id").agg(
        count_if("in_old").alias("old_records"),
        count_if("in_new").alias("new_records"),
        bool_or(col("in_old") != col("in_new")).alias("differs"),
    )
    change_type = when(col("old_records") == 0, "added").when(
        col("new_records") == 0, "removed"
    )
    return sales.filter("differs").select(
        "transaction_id",
        change_type.otherwise("changed").alias("change_type"),
        "old_records",
        "new_records",
    )
