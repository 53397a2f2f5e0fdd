"""Gap detection in integer sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
)

from tillworks.functions.bits import WORD_BITS, bit_mask, word_index
from tillworks.operators.running import MAX_SMALL_GROUP_ROWS, running
from tillworks.session import materialize


def find_sequence_gaps(
    numbers: DataFrame, small_group_rows: int = MAX_SMALL_GROUP_ROWS
) -> DataFrame:
    """Return the maximal ranges of missing integers between the minimum and maximum non-null `number`.

    Numbers are packed into 64-bit words before the shuffle, which also deduplicates them. Only the boundaries of
    consecutive runs within each word are then sorted.
    """
    bits, position = col("bits"), col("position")
    bitmaps = numbers.groupBy(word_index("number").alias("word")).agg(
        bit_or(bit_mask("number")).alias("bits")
    )
    is_run_start = getbit(shiftleft(bits, 1), position) == 0
    is_run_end = getbit(shiftrightunsigned(bits, 1), position) == 0
    boundaries = (
        bitmaps.withColumn("position", explode(sequence(lit(0), lit(WORD_BITS - 1))))
        .filter((getbit(bits, position) == 1) & (is_run_start | is_run_end))
        .select(
            lit(0).alias("sequence"),
            (col("word") * WORD_BITS + position).alias("number"),
            is_run_start.alias("starts"),
        )
    )
    with_previous = running(
        materialize(boundaries),
        "sequence",
        ["number"],
        previous={"before": "number"},
        small_group_rows=small_group_rows,
    )
    gap_start = col("before") + 1
    gap_end = col("number") - 1
    gaps = with_previous.filter(col("starts") & (gap_start <= gap_end))
    return gaps.select(gap_start.alias("first_missing"), gap_end.alias("last_missing"))
