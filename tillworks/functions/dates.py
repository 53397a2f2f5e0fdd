"""Date and time expressions. Timestamps are timezone-naive, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    get,
    lit,
    make_date,
    make_dt_interval,
    split,
    trunc,
    weekday,
    when,
    year,
)

# The time of day at which the nightly jobs run.
NIGHTLY_RUN_TIME = time(3, 0)

# Accepted timestamp formats: `yyyy-MM-dd HH:mm:ss`, and ISO 8601 with up to six fractional digits.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
PLAIN_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d"
ISO_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d{1,6})?"


def nightly_run_time(run_date: date) -> datetime:
    """Return the nightly job's run timestamp for `run_date`."""
    return datetime.combine(run_date, NIGHTLY_RUN_TIME)


def nightly_run_time_col(date_col: str) -> Column:
    """Return the nightly job's run timestamp for each date in `date_col`."""
    since_midnight = make_dt_interval(
        hours=lit(NIGHTLY_RUN_TIME.hour), mins=lit(NIGHTLY_RUN_TIME.minute)
    )
    return col(date_col).cast("timestamp_ntz") + since_midnight


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal, preserving its wall-clock time."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column, pattern: str = PLAIN_TIMESTAMP_PATTERN) -> Column:
    """Parse `text` as a timestamp, returning null if it is invalid or does not match the regex `pattern`."""
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp_ntz"))


def day_name(date_col: Column | str) -> Column:
    """Return the full English weekday name for a date."""
    names = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
    return get(split(lit(names), " "), weekday(date_col))


def month_name(month: Column) -> Column:
    """Return the full English name for a month number."""
    names = "January February March April May June July August September October November December"
    return get(split(lit(names), " "), month - 1)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(date_col) * 12 + F.month(date_col)


def month_from_index(index_col: str) -> Column:
    """Convert a `month_index` value to the first day of that month."""
    return add_months(make_date(lit(0), lit(1), lit(1)), col(index_col) - 1)
