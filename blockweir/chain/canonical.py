"""Derive the canonical chain from the append-only block table: the latest published row per block number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lower,
    max_by,
    octet_length,
    struct,
    when,
)

from blockweir.blocks.selection import BLOCK_NUMBER_KEYS
from blockweir.functions.common import or_zero
from blockweir.functions.labels import chain_name
from blockweir.operators.keyed import join_lookup
from blockweir.operators.running import (
    highest,
    lowest,
    over_earlier,
    over_later,
    row_count,
)
from blockweir.workspace import materialize

FINALITY_DEPTH = 200


def get_published_heads(published: DataFrame) -> DataFrame:
    """Return each chain's highest published block number as `head_block`."""
    return published.groupBy("chain_id").agg(F.max("block_number").alias("head_block"))


def build_canonical_chain(
    published: DataFrame, finality_depth: int = FINALITY_DEPTH
) -> DataFrame:
    """Return the latest row per chain and block number, with its publish count and finality status."""
    latest_blocks = published.groupBy(*BLOCK_NUMBER_KEYS).agg(
        F.max(struct("publish_seq", "hash", "parent_hash", "created_at")).alias("last"),
        count("*").alias("publishes"),
        count_distinct("hash").alias("versions"),
    )
    confirmations = col("head_block") - col("block_number")
    return join_lookup(
        latest_blocks, get_published_heads(published), "chain_id"
    ).select(
        *BLOCK_NUMBER_KEYS,
        "last.*",
        "publishes",
        "versions",
        confirmations.alias("confirmations"),
        (confirmations >= finality_depth).alias("is_final"),
    )


def build_version_history(published: DataFrame) -> DataFrame:
    """Return one row per chain, block number and lowercase hash, numbered from 1 in order of last publish."""
    versions = materialize(
        published.groupBy(*BLOCK_NUMBER_KEYS, lower("hash").alias("hash")).agg(
            count("*").alias("copies"),
            F.sum(octet_length("block_data")).alias("payload_bytes"),
            F.max("created_at").alias("last_created_at"),
            F.max("publish_seq").alias("last_seq"),
        )
    )
    ranked = over_earlier(versions, BLOCK_NUMBER_KEYS, ["last_seq"], older=row_count())
    return join_lookup(
        ranked, versions.groupBy(BLOCK_NUMBER_KEYS).count(), BLOCK_NUMBER_KEYS
    ).selectExpr(
        *versions.drop("last_seq").columns,
        "older + 1 AS version_no",
        "older + 1 = count AS canonical",
    )


def compute_version_flags(published: DataFrame) -> DataFrame:
    """Flag whether each published row is canonical and whether it is a duplicate, and find the row that replaced it.

    Nearly all block numbers are published once and need no comparison, so only the rest are materialized and sorted.
    """
    rows = published.select("publish_seq", *BLOCK_NUMBER_KEYS, "hash")
    republished_keys = rows.groupBy(*BLOCK_NUMBER_KEYS).count().filter("count > 1")
    republished = materialize(
        join_lookup(rows, republished_keys, BLOCK_NUMBER_KEYS, "left_semi")
    )
    version = struct("publish_seq", "hash")
    with_previous = materialize(
        over_earlier(
            republished, BLOCK_NUMBER_KEYS, ["publish_seq"], previous=highest(version)
        )
    )
    change_seq = when(col("previous.hash") != col("hash"), col("publish_seq"))
    with_next_change = over_later(
        with_previous,
        BLOCK_NUMBER_KEYS,
        ["publish_seq"],
        last=highest(version),
        next_change=lowest(change_seq),
    )
    first_publishes = republished.groupBy(*BLOCK_NUMBER_KEYS, "hash").agg(
        F.min("publish_seq").alias("first_seq")
    )
    flags = join_lookup(
        with_next_change, first_publishes, [*BLOCK_NUMBER_KEYS, "hash"]
    ).selectExpr("publish_seq", "last.hash AS last_hash", "first_seq", "next_change")
    return rows.join(materialize(flags), "publish_seq", "left").selectExpr(
        *rows.columns,
        "coalesce(last_hash, hash) = hash AS on_chain",
        "publish_seq > coalesce(first_seq, publish_seq) AS is_repeat",
        "next_change AS replaced_by_seq",
    )


def build_chain_overview(published: DataFrame, raw_blocks: DataFrame) -> DataFrame:
    """Summarize each chain's name, published block range and lag behind the latest fetched block."""
    canonical_hashes = published.groupBy(*BLOCK_NUMBER_KEYS).agg(
        max_by("hash", "publish_seq").alias("hash")
    )
    published_ranges = canonical_hashes.groupBy("chain_id").agg(
        F.min("block_number").alias("tail_block"),
        F.max("block_number").alias("head_block"),
        max_by("hash", "block_number").alias("head_hash"),
        count("*").alias("published_numbers"),
    )
    partition_counts = published.groupBy("chain_id").agg(
        count_distinct("block_partition").alias("partition_count")
    )
    fetched_heads = raw_blocks.groupBy("chain_id").agg(
        F.max("block_number").alias("latest_fetched")
    )
    publish_lag = col("latest_fetched") - col("head_block")
    return (
        published_ranges.join(partition_counts, "chain_id")
        .join(fetched_heads, "chain_id", "full")
        .select(
            "chain_id",
            chain_name(col("chain_id")).alias("chain_name"),
            "tail_block",
            "head_block",
            "head_hash",
            or_zero("published_numbers"),
            or_zero("partition_count"),
            "latest_fetched",
            when(publish_lag < 0, 0).otherwise(publish_lag).alias("blocks_behind"),
        )
    )
