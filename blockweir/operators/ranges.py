"""Range joins and range aggregations over integer points, implemented as equi-joins.

Integers are bucketed into hierarchical cells: a level-k cell holds the values that share all but their last
k hex digits. A point belongs to one cell per digit, and any range is exactly covered by at most 31 cells per
level, regardless of its width. Joins therefore need no post-filter, and a range is aggregated from a few
pre-aggregated cells instead of individual points. Points must be non-negative; bounds are inclusive.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    when,
)

from blockweir.operators.keyed import join_lookup
from blockweir.operators.running import highest, over_earlier

NO_UPPER_BOUND = (1 << 63) - 1

CELL_KEY = ["_cell", "_shift"]


def join_points(
    ranges: DataFrame,
    low: Column,
    high: Column,
    points: DataFrame,
    point_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Inner-join ranges to points on `keys` where `low <= point_col <= high`."""
    # Force a sort-merge join: size estimates ignore the explode and could wrongly trigger a broadcast.
    range_cells = (
        explode_range_cells(ranges, low, high)
        .filter(col("_cell").isNotNull())
        .hint("merge")
    )
    return range_cells.join(
        explode_point_cells(points, point_col), [*keys, *CELL_KEY]
    ).drop(*CELL_KEY)


def make_spans_disjoint(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-overlapping [`low`, `high`] spans with the same coverage per key as the input."""
    widest_spans = (
        spans.filter("low <= high")
        .groupBy(*keys, "low")
        .agg(F.max("high").alias("high"))
    )
    maximal_spans = over_earlier(
        widest_spans, keys, ["low"], reach=highest("high")
    ).filter("reach IS NULL OR reach < high")
    return maximal_spans.select(
        *keys, greatest("low", col("reach") + 1, lit(0)).alias("low"), "high"
    )


def overlaps(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join `left` spans to overlapping `right` spans on `keys`, clipping `low` and `high` to each intersection."""
    right = right.selectExpr(*keys, "low AS _other_low", "high AS _other_high")
    # Two spans overlap if and only if one of them starts inside the other.
    left_inside = join_points(
        right, col("_other_low"), col("_other_high"), left, "low", keys
    )
    right_inside = join_points(
        left, col("low"), col("high"), right, "_other_low", keys
    ).filter("_other_low > low")
    clipped_bounds = {
        "low": greatest("low", "_other_low"),
        "high": least("high", "_other_high"),
    }
    return (
        left_inside.unionByName(right_inside)
        .withColumns(clipped_bounds)
        .select(left.columns)
    )


def aggregate_points(
    ranges: DataFrame,
    low: Column,
    high: Column,
    points: DataFrame,
    point_col: str,
    keys: Sequence[str],
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Aggregate the points within each distinct range. Ranges without points get null aggregates.

    `aggregates` maps each output column to a pair of `F.sum`, `F.min` or `F.max` and the point value to aggregate.
    """
    cell_aggregates = (
        explode_point_cells(points, point_col)
        .groupBy(*keys, *CELL_KEY)
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
    )
    return (
        join_lookup(
            explode_range_cells(ranges, low, high), cell_aggregates, [*keys, *CELL_KEY]
        )
        .groupBy(*ranges.columns)
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
        )
    )


def explode_point_cells(points: DataFrame, point_col: str) -> DataFrame:
    """Explode each point into one row per cell that contains it."""
    shifts = expr(f"sequence(0, 4 * (length(hex({point_col})) - 1), 4)")
    return points.withColumn("_shift", explode(shifts)).withColumn(
        "_cell", expr(f"shiftright({point_col}, _shift)")
    )


def explode_range_cells(ranges: DataFrame, low: Column, high: Column) -> DataFrame:
    """Explode each range into its covering cells. A reversed or null-bounded range yields one row with a null cell.

    A covering cell is fully contained in the range while its parent is not. Such cells are always among
    the 16 at either end of a level. Cell 0 is never a parent, since numbers have no leading zeros.
    """
    contained_cells_sql = """transform(
        sequence(0, least(4 * length(hex(_high - _low)), 60), 4),
        shift -> struct(
            shift,
            shiftright(_low - 1, shift) + 1 AS lowest,
            shiftright(_high - (shiftleft(1L, shift) - 1), shift) AS highest))"""
    covering_cells_sql = f"""flatten(transform(
        filter({contained_cells_sql}, level -> level.lowest <= level.highest),
        level -> transform(
            filter(
                array_union(
                    sequence(level.lowest, level.lowest + least(level.highest - level.lowest, 15)),
                    sequence(level.highest - least(level.highest - level.lowest, 15), level.highest)),
                cell -> cell < 16 OR (cell & -16) < level.lowest OR (cell | 15) > level.highest),
            cell -> struct(level.shift AS _shift, cell AS _cell))))"""
    bounded_ranges = ranges.withColumns(
        {"_low": when(low < 0, 0).otherwise(low), "_high": high}
    )
    return bounded_ranges.select(
        *ranges.columns,
        inline_outer(expr(f"if(_low <= _high, {covering_cells_sql}, NULL)")),
    )
