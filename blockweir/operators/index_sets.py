"""Per-key sets of small non-negative integers, stored as bitmaps of 64-bit words.

Log indexes are dense, so one word represents up to 64 rows. Partial aggregation removes duplicates before the shuffle,
so exact counts and gap detection on the largest table shuffle only a small fraction of its data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    bit_count,
    bit_or,
    col,
    expr,
    inline,
    lag,
    length,
    shiftright,
)


def build_index_bitmaps(
    df: DataFrame, keys: Sequence[str], index_col: str, *aggregates: Column
) -> DataFrame:
    """Build a `bits` bitmap and any `aggregates` per key and `word_no`. Bit i represents index 64 * word_no + i."""
    return df.groupBy(*keys, shiftright(index_col, 6).alias("word_no")).agg(
        bit_or(expr(f"shiftleft(1L, int({index_col} & 63))")).alias("bits"), *aggregates
    )


def count_indexes(
    bitmaps: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Count distinct indexes per key, first merging any bitmaps built with finer-grained keys."""
    merged = bitmaps.groupBy(*keys, "word_no").agg(bit_or("bits").alias("bits"))
    return merged.groupBy(*keys).agg(F.sum(bit_count("bits")).alias(output_col))


def find_index_gaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the ranges of missing indexes below each key's maximum, from `first_missing` to `last_missing`."""
    indexes = expr(
        "transform(filter(sequence(0, 63), at -> getbit(bits, at) = 1), at -> word_no * 64 + at)"
    )
    max_index = col("word_no") * 64 + (length(F.bin("bits")) - 1)
    prev_max_index = lag(max_index, default=-1).over(
        Window.partitionBy(*keys).orderBy("word_no")
    )
    return (
        bitmaps.withColumn("top_before", prev_max_index)
        .filter(max_index - bit_count("bits") > col("top_before"))
        .withColumn("above", indexes)
        .withColumn("below", array_prepend("above", col("top_before")))
        .select(*keys, inline(arrays_zip("below", "above")))
        .filter(col("above") - 1 > col("below"))
        .select(
            *keys,
            (col("below") + 1).alias("first_missing"),
            (col("above") - 1).alias("last_missing"),
        )
    )
