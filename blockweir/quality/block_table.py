"""Block table audits: chain continuity, payload integrity and reconciliation against fetched data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from blockweir.blocks.payloads import with_payload_counts
from blockweir.blocks.selection import (
    BLOCK_NUMBER_KEYS,
    get_block_counts,
    get_canonical_rows,
)
from blockweir.functions.common import is_true, lowercase_columns
from blockweir.functions.decoding import peek_keys
from blockweir.functions.messages import EVM_BLOCK, field_number
from blockweir.operators.running import highest, over_earlier


def find_chain_breaks(published: DataFrame) -> DataFrame:
    """Find canonical blocks that follow missing block numbers (GAP) or have a parent hash mismatch (BROKEN_LINK)."""
    blocks = get_canonical_rows(published, "hash", "parent_hash")
    with_previous = over_earlier(
        blocks,
        ["chain_id"],
        ["block_number"],
        previous=highest(struct("block_number", "hash")),
    )
    gap_size = col("block_number") - col("previous.block_number") - 1
    break_kind = when(gap_size > 0, "GAP").when(
        col("parent_hash") != col("previous.hash"), "BROKEN_LINK"
    )
    return with_previous.filter(break_kind.isNotNull()).select(
        *BLOCK_NUMBER_KEYS,
        break_kind.alias("kind"),
        "parent_hash",
        col("previous.block_number").alias("previous_number"),
        col("previous.hash").alias("previous_hash"),
        gap_size.alias("missing_blocks"),
    )


def check_payload_keys(
    published: DataFrame,
    hash_field: int = field_number(EVM_BLOCK, "block_hash"),
    number_field: int = field_number(EVM_BLOCK, "block_number"),
) -> DataFrame:
    """Check that each payload's hash and block number match its row. The field numbers depend on the block schema."""
    return published.withColumn(
        "stated", peek_keys("block_data", hash_field, number_field)
    ).select(
        "publish_seq",
        col("stated.hash").alias("payload_hash"),
        col("stated.number").alias("payload_number"),
        is_true(col("stated.hash") == col("hash")).alias("hash_matches"),
        is_true(col("stated.number") == col("block_number")).alias("number_matches"),
    )


def reconcile_counts(
    published: DataFrame, raw_blocks: DataFrame, raw_logs: DataFrame
) -> DataFrame:
    """Reconcile transaction and log counts between canonical payloads and fetched data, per chain and block number."""
    published_counts = get_canonical_rows(
        with_payload_counts(published),
        *lowercase_columns("hash"),
        col("tx_count").alias("published_txs"),
        col("log_count").alias("published_logs"),
    )
    fetched_counts = get_block_counts(raw_blocks, raw_logs).withColumnsRenamed(
        {"tx_count": "fetched_txs", "log_count": "fetched_logs"}
    )
    return published_counts.join(fetched_counts, BLOCK_NUMBER_KEYS, "full").selectExpr(
        *BLOCK_NUMBER_KEYS,
        "published_txs",
        "published_logs",
        "fetched_txs",
        "fetched_logs",
        """CASE WHEN block_hash IS NULL THEN 'ONLY_PUBLISHED'
                WHEN hash IS NULL THEN 'ONLY_FETCHED'
                WHEN hash <> block_hash THEN 'OTHER_VERSION'
                WHEN published_txs IS NULL THEN 'UNREADABLE'
                WHEN published_txs <> fetched_txs OR published_logs <> fetched_logs THEN 'COUNT_MISMATCH'
                ELSE 'MATCH' END AS status""",
    )
