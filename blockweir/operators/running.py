"""Running aggregates and row numbers over groups too large for one task.

A window partitioned by chain, job or endpoint sorts that whole group in one task. To avoid this, each group is
split into ordered segments. One window runs within each segment, a second runs over the per-segment
aggregates, and the two partial results are combined for each row.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from blockweir.functions.quantities import div
from blockweir.workspace import materialize

SEGMENT_SIZE = 4096

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


class RunningAggregate(NamedTuple):
    """An input column, its aggregate function, and a function that combines two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Define a running sum, which is 0 for an empty window."""
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    )


def row_count() -> RunningAggregate:
    """Define a running row count."""
    return total(lit(1))


def highest(value: Column | str) -> RunningAggregate:
    """Define a running maximum. In `over_earlier`, it acts as `lag` on a struct that starts with the order column."""
    return RunningAggregate(value, F.max, greatest)


def lowest(value: Column | str) -> RunningAggregate:
    """Define a running minimum. In `over_later`, it acts as `lead` on a struct that starts with the order column."""
    return RunningAggregate(value, F.min, least)


def over_earlier(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stretch: Column | None = None,
    **results: RunningAggregate,
) -> DataFrame:
    """Add a column for each aggregate in `results`, computed per key over the strictly preceding rows in `order`.

    Keys must not be null and `order` must be unique within a key. `stretch` is the segment id and must be non-decreasing
    in `order`. By default it buckets `SEGMENT_SIZE` consecutive values of the first order column, which suits block
    numbers and sequence ids. Use wider segments for sparse values, so that each key has far fewer segments than rows.
    """
    return _scan(rows, keys, order, stretch, results, asc)


def over_later(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stretch: Column | None = None,
    **results: RunningAggregate,
) -> DataFrame:
    """Like `over_earlier`, but aggregate over the strictly following rows."""
    return _scan(rows, keys, order, stretch, results, desc)


def with_run_id(rows: DataFrame, keys: Sequence[str], number_col: str) -> DataFrame:
    """Add a `run` id for each run of consecutive `number_col` values within a key (gaps and islands)."""
    ranked = over_earlier(rows, keys, [number_col], run=row_count())
    return ranked.withColumn("run", col(number_col) - col("run"))


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stretch: Column | None,
    results: dict[str, RunningAggregate],
    sort_direction: Callable[[str], Column],
) -> DataFrame:
    def preceding_window(partition_cols: Sequence[str], order_cols: Sequence[str]):
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(sort_direction, order_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    segment_keys = [*keys, "_stretch"]
    segmented = rows.withColumn(
        "_stretch", div(order[0], SEGMENT_SIZE) if stretch is None else stretch
    )
    segment_prefixes = (
        segmented.groupBy(*segment_keys)
        .agg(
            *(spec.aggregate(spec.value).alias(name) for name, spec in results.items())
        )
        .select(
            *segment_keys,
            *(
                spec.aggregate(name)
                .over(preceding_window(keys, ["_stretch"]))
                .alias(f"_carried_{name}")
                for name, spec in results.items()
            ),
        )
    )
    # Without the explicit shuffle, Spark would reuse an upstream partitioning on `keys` alone.
    within_segment = segmented.repartition(*segment_keys).withColumns(
        {
            name: spec.aggregate(spec.value).over(preceding_window(segment_keys, order))
            for name, spec in results.items()
        }
    )
    combined_cols = (
        spec.combine(col(name), col(f"_carried_{name}")).alias(name)
        for name, spec in results.items()
    )
    return within_segment.join(segment_prefixes, segment_keys, "left").select(
        *rows.columns, *combined_cols
    )


def with_row_numbers(
    rows: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Materialize the rows and add a zero-based row number by `order`, which must be unique.

    The sort is range-partitioned; only one count per partition is collected to compute the partition offsets.
    """
    sorted_rows = materialize(
        rows.orderBy(*order).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offset = expr(f"array({', '.join(f'{rows_before}L' for rows_before in offsets)})")[
        partition_id
    ]
    return sorted_rows.withColumn(
        output_col, offset + col("_place") % (1 << _ROW_BITS)
    ).drop("_place")
