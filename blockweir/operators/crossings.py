"""Find the next threshold crossing in a series for all rows at once, without a sequential scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from blockweir.operators.ranges import (
    CELL_KEY,
    explode_point_cells,
    explode_range_cells,
)
from blockweir.operators.running import highest, lowest, over_earlier, over_later
from blockweir.workspace import materialize


def find_next_crossing(
    df: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    threshold: Column,
    rising: bool,
) -> DataFrame:
    """Add `reached_at`: the `order_col` of the key's first later `series` row whose `value_col` reaches `threshold`.

    The threshold is reached by a value at or above it if `rising`, and at or below it otherwise. The series must not
    already be past the threshold at the row's own position. Values must be non-negative and `order_col` unique per key.

    Each pair of consecutive values spans a range. The next crossing is the first later range that contains the
    threshold, computed as a running minimum within each of the few cells that contain the threshold.
    """
    steps = over_earlier(
        series.select(*keys, order_col, value_col),
        keys,
        [order_col],
        _before=highest(struct(order_col, value_col)),
    )
    bounds = [col("_before")[value_col], col(value_col)]
    range_cells = explode_range_cells(
        steps, *(bounds if rising else reversed(bounds))
    ).dropna(subset=CELL_KEY)
    candidates = materialize(
        range_cells.select(*keys, *CELL_KEY, order_col, lit(False).alias("_asks"))
    )

    probes = df.select(
        *keys, order_col, threshold.alias("_level"), lit(True).alias("_asks")
    )
    combined = (
        explode_point_cells(probes, "_level").drop("_level").unionByName(candidates)
    )
    candidate_order = when(~col("_asks"), col(order_col))
    crossings = (
        over_later(
            combined,
            [*CELL_KEY, *keys],
            [order_col, "_asks"],
            reached_at=lowest(candidate_order),
        )
        .filter("_asks AND reached_at IS NOT NULL")
        .groupBy(*keys, order_col)
        .agg(F.min("reached_at").alias("reached_at"))
    )
    return df.join(crossings, [*keys, order_col], "left")
