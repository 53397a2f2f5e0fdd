"""Fall back to saving a batch as a CSV snapshot when the warehouse is unreachable."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from datetime import datetime
from typing import NamedTuple

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.csv_files import export_csv, format_snapshot_name

logger = logging.getLogger(__name__)

WAREHOUSE = "warehouse"
SNAPSHOT = "snapshot"
SNAPSHOT_PREFIX = "sales"

_NETWORK_ERRORS = (
    "java.net.SocketException",
    "java.net.SocketTimeoutException",
    "java.net.UnknownHostException",
)

# SQLSTATE prefixes for connection exceptions, PostgreSQL shutdown or startup, and an unavailable Derby database.
_CONNECTION_FAILURE_SQL_STATES = ("08", "57P01", "57P02", "57P03", "XJ004", "XJ040")


class LoadOutcome(NamedTuple):
    """The sink a batch was written to, and the snapshot path if the fallback was used."""

    sink: str
    snapshot_path: str | None = None


def _iter_java_causes(error: BaseException) -> Iterator:
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        yield cause
        cause = cause.getCause()


def _is_database_connection_failure(cause) -> bool:
    sql_state = cause.getSQLState() or ""
    # Authentication failures and missing JDBC drivers share a SQLSTATE class with outages, so exclude them.
    is_config_error = sql_state == "08004" or (cause.getMessage() or "").startswith(
        "No suitable"
    )
    return sql_state.startswith(_CONNECTION_FAILURE_SQL_STATES) and not is_config_error


def is_connection_failure(spark: SparkSession, error: BaseException) -> bool:
    """Return whether `error` is a file system or database connection failure rather than a data or code error."""
    gateway = spark.sparkContext._gateway
    return any(
        any(
            is_instance_of(gateway, cause, class_name) for class_name in _NETWORK_ERRORS
        )
        or (
            is_instance_of(gateway, cause, "java.sql.SQLException")
            and _is_database_connection_failure(cause)
        )
        for cause in _iter_java_causes(error)
    )


def save_snapshot(batch_df: DataFrame, folder: str, run_time: datetime) -> str:
    """Save a batch as a timestamped snapshot for the recovery job to load later, and return its path."""
    return export_csv(batch_df, folder, format_snapshot_name(SNAPSHOT_PREFIX, run_time))


def load_with_fallback(
    load_fn: Callable[[], object], batch_df: DataFrame, folder: str, run_time: datetime
) -> LoadOutcome:
    """Call `load_fn`. If the warehouse is unreachable, save all of `batch_df` as a timestamped snapshot in `folder`.

    All other errors are re-raised so the fallback does not mask them.
    """
    try:
        load_fn()
    except Exception as error:
        if not is_connection_failure(batch_df.sparkSession, error):
            raise
        path = save_snapshot(batch_df, folder, run_time)
        logger.warning("The warehouse is out of reach; the batch is saved as %s", path)
        return LoadOutcome(SNAPSHOT, path)
    return LoadOutcome(WAREHOUSE)
