"""Exact quantiles of groups too large to sort in one task."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, signum, when

from blockweir.functions.quantities import div
from blockweir.operators.keyed import join_lookup

_BINS_PER_DOUBLING = 1024


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Compute nearest-rank percentiles per key: the value at rank ceil(n * percent / 100) of n ascending values.

    `counts` has one row per key and value, with its frequency in `count`; null values are ignored.
    A histogram with logarithmic bins locates the bin that contains each rank, and only those bins are sorted.
    """
    magnitude = log2(F.abs(col(value_col).cast("double")) + 1)
    binned = counts.filter(col(value_col).isNotNull()).withColumn(
        "_bin", floor(signum(value_col) * magnitude * _BINS_PER_DOUBLING)
    )
    ranks = {
        name: div(col("_all") * percent + 99, 100)
        for name, percent in percentiles.items()
    }

    key_window = Window.partitionBy(*keys)
    histogram = (
        binned.groupBy(*keys, "_bin")
        .agg(F.sum("count").alias("_inside"))
        .withColumn("_all", F.sum("_inside").over(key_window))
        .withColumn(
            "_below", F.sum("_inside").over(key_window.orderBy("_bin")) - col("_inside")
        )
    )
    contains_rank = (
        (rank - col("_below")).between(1, col("_inside")) for rank in ranks.values()
    )
    target_bins = histogram.filter(reduce(or_, contains_rank))

    bin_window = Window.partitionBy(*keys, "_bin").orderBy(value_col)
    return (
        join_lookup(binned, target_bins, [*keys, "_bin"], "inner")
        .withColumn("_reached", col("_below") + F.sum("count").over(bin_window))
        .groupBy(*keys)
        .agg(
            *(
                F.min(when(col("_reached") >= rank, col(value_col))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )
