"""Integer sets as bitmaps of 64-bit words, so `bit_or` can union them without collecting the values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, shiftright

WORD_BITS = 64


def word_index(col_name: str) -> Column:
    """Return the index of the bitmap word that contains an integer's bit."""
    return shiftright(col_name, 6)


def bit_mask(col_name: str) -> Column:
    """Return the single-bit mask for an integer within its bitmap word."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(col_name, lit(WORD_BITS)).cast("int")
    )
