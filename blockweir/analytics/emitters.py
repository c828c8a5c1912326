"""Find the addresses that emit the most logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    when,
)

from blockweir.analytics.activity import DAY_KEYS
from blockweir.blocks.selection import (
    BLOCK_HASH_KEYS,
    get_dated_blocks,
    deduplicate_logs,
)
from blockweir.functions.common import lowercase_columns
from blockweir.operators.keyed import join_lookup

_SHARDS = 1024

# The frequent-items sketch has an error below 4 / _TRACKED_ADDRESSES of the row count, regardless of row order.
_TRACKED_ADDRESSES = 10_000


def find_top_emitters(
    raw_blocks: DataFrame, raw_logs: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` addresses by log count in current blocks per chain and day, excluding removed logs."""
    blocks = (
        get_dated_blocks(raw_blocks, *lowercase_columns("block_hash"))
        .groupBy(*BLOCK_HASH_KEYS, "block_day")
        .count()
    )
    logs = deduplicate_logs(
        raw_logs, *lowercase_columns("address", "tx_hash"), "removed"
    ).filter("removed IS NOT TRUE")
    address_counts = (
        join_lookup(logs, blocks, BLOCK_HASH_KEYS, "inner")
        .groupBy(*DAY_KEYS, "address")
        .agg(
            F.sum("count").alias("log_count"),
            count_distinct("tx_hash").alias("tx_count"),
        )
    )
    # Rank within shards first, then per day. Each shard's top row holds the shard total for the daily sum.
    rank_order = [desc("log_count"), "address"]
    shard_window = Window.partitionBy(*DAY_KEYS, "shard")
    day_window = Window.partitionBy(*DAY_KEYS)
    candidates = (
        address_counts.withColumn("shard", pmod(F.hash("address"), lit(_SHARDS)))
        .withColumn("place", row_number().over(shard_window.orderBy(*rank_order)))
        .withColumn(
            "carried", when(col("place") == 1, F.sum("log_count").over(shard_window))
        )
        .filter(col("place") <= top_n)
    )
    return candidates.select(
        *DAY_KEYS,
        row_number().over(day_window.orderBy(*rank_order)).alias("place"),
        "address",
        "log_count",
        "tx_count",
        (col("log_count") / F.sum("carried").over(day_window)).alias("log_share"),
    ).filter(col("place") <= top_n)


def find_heavy_emitters(raw_logs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every address with at least `min_share` of its chain's delivered logs, using a fixed-size sketch.

    The threshold is lowered by the sketch's error bound, so addresses just below `min_share` may also be reported.
    """
    threshold = min_share - 4 / _TRACKED_ADDRESSES
    candidates = expr(
        f"approx_top_k(lower(address), {int(2 / threshold)}, {_TRACKED_ADDRESSES})"
    )
    return (
        raw_logs.groupBy("chain_id")
        .agg(count("*").alias("chain_rows"), candidates.alias("candidates"))
        .select(
            "chain_id",
            "chain_rows",
            inline("candidates").alias("address", "estimated_rows"),
        )
        .filter(col("estimated_rows") >= col("chain_rows") * threshold)
        .select("chain_id", "address", "chain_rows", "estimated_rows")
    )
