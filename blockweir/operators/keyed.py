"""Skew-tolerant deduplication and joins by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from blockweir.workspace import materialize


def latest(rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return one row per key, the one with the highest `order_col`.

    Spark also applies the per-key limit before the shuffle, so each input task shuffles at most one row per key.
    Rows are sorted by the keys, which is fastest with the most selective key first.
    """
    window = Window.partitionBy(*keys).orderBy(desc(order_col))
    return (
        rows.withColumn("_age", row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def drop_superseded(rows: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Keep the row with the highest unique ID per key. Like `latest`, but for rows that are expensive to shuffle.

    Superseded IDs are computed from the key and ID columns alone. If their measured size allows a broadcast, the wide
    rows are not shuffled; otherwise they are shuffled once, evenly, by ID.
    """
    latest_ids = rows.groupBy(*keys).agg(F.max(id_col).alias(id_col)).select(id_col)
    superseded_ids = materialize(
        rows.select(id_col).join(latest_ids, id_col, "left_anti")
    )
    return rows.join(superseded_ids, id_col, "left_anti")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join rows with a possibly skewed join key to a lookup table with one row per key.

    Adaptive query execution (AQE) can only split a skewed partition when both join sides come directly from a
    shuffle, which a freshly aggregated lookup does not. Giving the lookup its own shuffle lets AQE measure it and
    either broadcast it, if it is small, or split the skewed key across many tasks.
    """
    return rows.join(spread(lookup), on, how)


def spread(rows: DataFrame) -> DataFrame:
    """Rebalance rows evenly across partitions, regardless of key.

    Use it between a join and an aggregation on the same keys: Spark skips skew join optimization when the next
    operator relies on the join's output partitioning.
    """
    return rows.hint("rebalance")
