"""Read and write round-trippable CSV exports and timestamped snapshots.

Leading and trailing whitespace, quotes and line breaks are preserved. Each export is a folder of part files, each
with a header, so its size is not limited by a single task.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from contextlib import suppress
from datetime import datetime
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tillworks.schemas import Schema, to_ddl
from tillworks.sources import files
from tillworks.sources.tables import MissingColumnsError

# With these options, empty strings and nulls are both written as empty fields and read back as null.
DEFAULT_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Writer overrides for the default options. Both are compatible with `read_csv`.
SECOND_PRECISION_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
QUOTE_EMPTY_STRING_OPTIONS = {"emptyValue": '""'}

# The reader maps empty fields to this sentinel and then to null. The default, "", would also read quoted `""` as null.
_NULL_SENTINEL = "\0null\0"

# Part files may contain multiline fields, so they are not splittable and each is read by a single task.
_ROWS_PER_PART_FILE = 1_000_000


def draft_csv(
    rows: DataFrame, folder: str, options: Mapping[str, str] | None = None
) -> str:
    """Write an export to a staging path under `folder` that readers ignore, and return that path."""
    path = f"{folder}/_draft-{uuid.uuid4().hex}"
    writer = files.with_success_marker(rows.write).option(
        "maxRecordsPerFile", _ROWS_PER_PART_FILE
    )
    writer.options(**DEFAULT_CSV_OPTIONS | dict(options or {})).csv(path)
    return path


def commit_staged_exports(
    spark: SparkSession, folder: str, staged_paths: Mapping[str, str]
) -> list[str]:
    """Rename completed staged exports, in order, to `<folder>/<name>.csv` and return the target paths.

    Existing exports with those names are first moved to `<folder>/_replaced` for a retention job to clean up. An
    interrupted write therefore changes nothing, and readers never see a mix of old and new versions of an export.
    """
    target_paths = {name: f"{folder}/{name}.csv" for name in staged_paths}
    for name, path in reversed(target_paths.items()):
        if files.exists(spark, path):
            files.make_folder(spark, f"{folder}/_replaced")
            files.rename(
                spark, path, f"{folder}/_replaced/{name}-{uuid.uuid4().hex}.csv"
            )
    for name, path in target_paths.items():
        files.rename(spark, staged_paths[name], path)
    return list(target_paths.values())


def export_csv(
    rows: DataFrame, folder: str, name: str, options: Mapping[str, str] | None = None
) -> str:
    """Write `<folder>/<name>.csv` and return its path. Any existing export is replaced once the write completes."""
    return commit_staged_exports(
        rows.sparkSession, folder, {name: draft_csv(rows, folder, options)}
    )[0]


def _build_csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        **DEFAULT_CSV_OPTIONS,
        nullValue=_NULL_SENTINEL,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a CSV export, failing on any header or value that does not match `schema`."""
    return _build_csv_reader(spark).csv(files.literal_path(path), to_ddl(schema))


def read_csv_by_name(
    spark: SparkSession, path: str, schema: Schema, required: Collection[str]
) -> DataFrame:
    """Read a CSV, resolving column types from `schema` by name. Unknown columns are read as strings."""
    *columns, last_column = _build_csv_reader(spark).csv(
        files.literal_path(path)
    ).columns or [""]
    line_sep = "\r\n" if last_column.endswith("\r") else "\n"
    columns.append(last_column.removesuffix("\r"))
    if missing_columns := [name for name in required if name not in columns]:
        raise MissingColumnsError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
    read_schema = {name: schema.get(name, "string") for name in columns}
    return _build_csv_reader(spark).csv(
        files.literal_path(path), to_ddl(read_schema), lineSep=line_sep
    )


def format_snapshot_name(prefix: str, run_time: datetime) -> str:
    """Return a timestamped snapshot name that sorts chronologically."""
    return f"{prefix}_{run_time:%Y%m%d_%H%M%S}"


def is_snapshot(file_name: str, prefix: str) -> bool:
    """Return whether a file name matches `<prefix>_*.csv` (case-sensitive)."""
    return fnmatchcase(file_name, f"{prefix}_*.csv")


def list_snapshots(
    spark: SparkSession, folder: str, prefix: str
) -> list[files.FileEntry]:
    """List snapshot files and completed snapshot folders, sorted by name, without reading their contents."""
    completed_folders = files.list_completed_folders(spark, folder)
    entries = (
        entry
        for entry in files.list_folder(spark, folder)
        if is_snapshot(entry.name, prefix)
    )
    return [
        entry
        for entry in entries
        if not entry.is_folder or entry.name in completed_folders
    ]


def get_snapshots_by_run_time(
    spark: SparkSession, folder: str, prefix: str
) -> dict[datetime, files.FileEntry]:
    """Return snapshots whose names exactly match `format_snapshot_name`, keyed by run time in ascending order."""
    snapshots = {}
    for entry in list_snapshots(spark, folder, prefix):
        with suppress(ValueError):
            run_time = datetime.strptime(
                entry.name.removeprefix(prefix), "_%Y%m%d_%H%M%S.csv"
            )
            if entry.name == f"{format_snapshot_name(prefix, run_time)}.csv":
                snapshots[run_time] = entry
    return snapshots


def get_latest_snapshot(
    spark: SparkSession, folder: str, prefix: str, required: bool = True
) -> files.FileEntry | None:
    """Return the latest snapshot by name. If there is none, raise when `required` and return None otherwise.

    Modification times are unreliable because old snapshots may be copied or touched.
    """
    snapshots = list_snapshots(spark, folder, prefix)
    if required and not snapshots:
        raise FileNotFoundError(f"{folder} has no snapshot named {prefix}_*.csv")
    return snapshots[-1] if snapshots else None
