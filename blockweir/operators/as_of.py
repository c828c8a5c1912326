"""Skew-tolerant as-of (point-in-time) join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from blockweir.operators.keyed import join_lookup
from blockweir.operators.running import highest, over_earlier
from blockweir.workspace import materialize


def join_as_of(
    df: DataFrame, history: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add the other columns of the `history` row with the same keys and the highest `order` up to the row's own.

    They are null if there is none. `history` has one row per keys and order, which is an integer. Both sides are laid
    on one line and each value is carried forward, so no pairs are formed. `rows` are read more than once.
    """
    join_keys = [*keys, order_col]
    value_cols = history.drop(*keys, order_col).columns
    matched = join_lookup(history, df.select(*keys).distinct(), list(keys), "left_semi")
    combined = matched.select(
        *join_keys, struct(order_col, *value_cols).alias("_own")
    ).unionByName(df.select(join_keys), True)
    timeline = materialize(combined.groupBy(join_keys).agg(F.max("_own").alias("_own")))
    filled = over_earlier(timeline, keys, [order_col], _earlier=highest("_own"))
    current = coalesce("_own", "_earlier")
    return join_lookup(
        df,
        filled.select(*join_keys, *(current[name].alias(name) for name in value_cols)),
        join_keys,
    )
