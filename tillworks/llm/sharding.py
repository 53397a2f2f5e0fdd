"""Sharding along a Hilbert curve, so that a filter on any of several columns can skip most files.

Each dimension is quantised by rank, the cells are sorted along the curve, and that order is split into contiguous
ranges. A cell with many rows is split across several ranges. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    getbit,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import NumericType

from tillworks.llm.columns import column, unpack_row, pack_row
from tillworks.operators.running import running
from tillworks.session import materialize

# Up to this many rows are ranked in one task; larger inputs are split into ranges.
_ROWS_PER_RANGE = 2_000


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of a point whose integer coordinates have `bits` bits each.

    Implements Skilling's transform ("Programming the Hilbert curve", 2004) as a fold from the most significant bit.
    """
    if len(coords) * bits > 63:
        raise ValueError("The curve index must fit 63 bits")
    axes = [f"axis{i}" for i in range(len(coords))]

    def process_bit(state: Column, step: Column) -> Column:
        """Append one bit of one axis to the index, then invert or swap the lower bits depending on its value."""
        axis = step % len(axes)
        level = bits - 1 - floor(step / len(axes)).cast("int")
        current = get(array(*(state[name] for name in axes)), axis)
        bit = getbit(current, level).cast("long")
        low_mask = call_function("shiftleft", lit(1).cast("long"), level) - 1
        swap_mask = state[axes[0]].bitwiseXOR(current).bitwiseAND(low_mask) * (1 - bit)
        masks = [
            swap_mask + low_mask * bit,
            *(when(axis == i, swap_mask).otherwise(0) for i in range(1, len(axes))),
        ]
        # The extracted bits form a Gray code, which is decoded incrementally.
        index = state["index"] * 2 + bit.bitwiseXOR(state["index"] % 2)
        transformed = (
            state[name].bitwiseXOR(mask).alias(name) for name, mask in zip(axes, masks)
        )
        return struct(index.alias("index"), *transformed)

    initial = struct(
        *(
            value.cast("long").alias(name)
            for name, value in zip(["index", *axes], [lit(0), *coords])
        )
    )
    return aggregate(sequence(lit(0), lit(len(axes) * bits - 1)), initial, process_bit)[
        "index"
    ]


def _to_sortable_column(df: DataFrame, name: str) -> Column:
    """Convert a dimension to a common struct type that sorts numbers numerically and everything else as strings."""
    is_numeric = isinstance(df.select(column(name)).schema[0].dataType, NumericType)
    number, label = (
        (column(name), lit(None)) if is_numeric else (lit(None), column(name))
    )
    return struct(
        number.cast("double").alias("number"), label.cast("string").alias("label")
    )


def _build_quantile_grid(points: DataFrame, row_count: int, bits: int) -> Column:
    """Return the non-empty cells of each dimension (at most 2 ** bits) with their lower bounds.

    A value's cell is determined by the exact fraction of rows with a smaller value.
    """
    values = points.select(posexplode("point").alias("dimension", "value"))
    counts = materialize(values.groupBy("dimension", "value").count())
    ranked = running(
        counts,
        "dimension",
        ["value"],
        {"up_to": "count"},
        small_group_rows=_ROWS_PER_RANGE,
    )
    cell = floor((col("up_to") - col("count")) / row_count * (1 << bits))
    cells = ranked.groupBy("dimension", cell.alias("cell")).agg(
        F.min("value").alias("lowest")
    )
    axes = cells.groupBy("dimension").agg(
        sort_array(collect_list(struct("cell", "lowest"))).alias("cells")
    )
    return axes.agg(
        sort_array(collect_list(struct("dimension", "cells")))["cells"]
    ).scalar()


def _find_cell(value: Column, cells: Column, bits: int) -> Column:
    def bisect(index: Column, step: Column) -> Column:
        return when(
            get(cells, index + step)["lowest"] <= value, index + step
        ).otherwise(index)

    return get(
        cells,
        aggregate(lit([1 << bit for bit in reversed(range(bits))]), lit(0), bisect),
    )["cell"]


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tie_breakers: Sequence[str],
    size_col: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot` (gapless position in the shard), replacing columns with those names.

    Shards differ by at most one row. With `size_col`, each deviates from the mean size by less than the largest row;
    a null or negative size counts as 0. Nulls sort first in each dimension. Rows in the same cell are ordered by
    `tie_breakers`, and duplicate rows get distinct slots. Empty input gives empty output. All columns are carried
    through the sort, so pass only those that are needed.
    """
    point = array(*(_to_sortable_column(df, name) for name in dimensions))
    size = greatest(column(size_col).cast("long"), lit(0)) if size_col else lit(1)
    tie_key = struct(
        *(column(name).alias(f"tie{i}") for i, name in enumerate(tie_breakers))
    )
    points = df.select(
        pack_row(), point.alias("point"), size.alias("size"), tie_key.alias("ties")
    )
    row_count, total_size = (
        value or 1 for value in points.agg(count("*"), F.sum("size")).first()
    )

    # Reference the grid only once, so that Spark inlines it rather than copying it into every row.
    cells = zip_with("point", "grid", lambda value, axis: _find_cell(value, axis, bits))
    with_cells = points.withColumn(
        "grid", _build_quantile_grid(points, row_count, bits)
    ).withColumn("cells", cells)
    curve_index = hilbert_index(
        [col("cells")[axis] for axis in range(len(dimensions))], bits
    )
    indexed = materialize(
        with_cells.select("row", "size", "ties", curve_index.alias("curve_index"))
    )
    totals = {"rank": "one", "up_to": "size"}
    ranked = running(
        indexed.withColumn("one", lit(1)),
        "one",
        ["curve_index", "ties"],
        totals,
        small_group_rows=_ROWS_PER_RANGE,
    )
    shard = least(
        expr(f"(up_to - size) * {num_shards:d}BD DIV {total_size:d}"),
        lit(num_shards - 1),
    )
    sharded = ranked.withColumn("shard", shard.cast("int"))
    # Safe to broadcast: there is only one row per shard.
    first_ranks = broadcast(
        sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    new_cols = {
        "curve_index": col("curve_index"),
        "shard": col("shard"),
        "slot": col("rank") - col("first_rank"),
    }
    return unpack_row(sharded.join(first_ranks, "shard"), new_cols)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write `assign_hilbert_shards` output to a new directory as Parquet, each file a contiguous range of one shard."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
