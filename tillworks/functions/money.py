"""Money arithmetic.

Totals are summed as cents in 64-bit integers. This is exact, independent of partitioning, and several
times faster than summing high-precision decimals. Only the results are converted to decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    nullif,
    rint,
    shiftright,
    when,
)

ROW_PRECISION = 14
TOTAL_PRECISION = 18
WIDE_PRECISION = 28

# At or above this magnitude, a double loses cent precision.
MAX_SUMMABLE_AMOUNT = 2**53 / 100

_LOW_BITS = 26


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite doubles with null, treating them as missing values."""
    return when(F.abs(value) < float("inf"), _to_column(value))


def summable_or_null(amount: Column | str) -> Column:
    """Return the amount, or null if it is missing or too large to sum as integer cents."""
    return when(F.abs(amount) < MAX_SUMMABLE_AMOUNT, _to_column(amount))


def round_cents(amount: Column) -> Column:
    """Apply point-of-sale rounding to a double: scale to cents, round half to even, and scale back."""
    return rint(amount * 100) / 100


def round_two_decimals(value: Column | str) -> Column:
    """Round an input double to two decimal places, half away from zero.

    Nearly all inputs already have two decimal places and skip Spark's slow decimal rounding.
    """
    value = _to_column(value)
    return when(round_cents(value) == value, value).otherwise(F.round(value, 2))


def to_cents(amount: Column | str) -> Column:
    """Convert a double or decimal amount with two decimal places to integer cents."""
    return rint(_to_column(amount).cast("double") * 100).cast("bigint")


def raw_amount_to_cents(value: Column | str) -> Column:
    """Convert a raw double, which may be missing or have extra decimal places, to integer cents."""
    return to_cents(round_two_decimals(finite_or_null(value)))


def from_cents(cents: Column | str, precision: int = TOTAL_PRECISION) -> Column:
    """Convert integer cents to a decimal amount."""
    return (_to_column(cents) * lit(Decimal("0.01"))).cast(f"decimal({precision},2)")


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def exact_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group exactly, returning null if there are none."""
    return from_cents(F.sum(to_cents(amount)))


def exact_total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group exactly, returning 0 if there are none."""
    return from_cents(sum_or_zero(to_cents(amount)))


def sum_cents_wide(cents: Column) -> Column:
    """Sum the non-null cents in a group to an exact decimal amount, returning 0 if there are none.

    High and low bits are summed separately, avoiding 64-bit overflow for up to 2^36 of the largest summable amounts.
    """
    high_sum = sum_or_zero(shiftright(cents, _LOW_BITS)).cast("decimal(19,0)")
    low_sum = sum_or_zero(cents.bitwiseAND(2**_LOW_BITS - 1))
    return from_cents(high_sum * 2**_LOW_BITS + low_sum, WIDE_PRECISION)


def sum_subtotals(subtotal: Column | str, precision: int = TOTAL_PRECISION) -> Column:
    """Sum a group's decimal subtotals, which may exceed the precision of a double."""
    return sum_or_zero(subtotal).cast(f"decimal({precision},2)")


def exact_mean(amount: Column | str, scale: int = 2) -> Column:
    """Average the non-null amounts in a group, returning null if there are none."""
    return exact_ratio(exact_sum(amount), count(amount), scale)


def exact_ratio(
    numerator: Column | str, denominator: Column | str, scale: int = 2
) -> Column:
    """Divide amounts or counts, rounding half away from zero. Return null if the denominator is 0.

    Spark's decimal division and `avg` round an intermediate result first, which can change the last digit.
    Integer division avoids this double rounding.
    """
    dividend = _to_column(numerator).cast("decimal(26,2)") * 10**scale
    divisor = nullif(_to_column(denominator).cast("decimal(22,2)"), lit(0))
    abs_quotient = call_function(
        "div", F.abs(dividend) * 2 + F.abs(divisor), F.abs(divisor) * 2
    )
    signed_quotient = when((dividend < 0) == (divisor < 0), abs_quotient).otherwise(
        -abs_quotient
    )
    return (signed_quotient * lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal({TOTAL_PRECISION},{scale})"
    )


def percentage(part: Column | str, total: Column | str, scale: int) -> Column:
    """Return `part` as a percentage of `total`, with the same rounding as `exact_ratio`."""
    return exact_ratio(_to_column(part) * 100, total, scale)
