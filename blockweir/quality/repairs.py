"""Detect faults in the block table and derive the block ranges to refetch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, lower, sort_array

from blockweir.blocks.selection import (
    BLOCK_NUMBER_KEYS,
    get_canonical_rows,
    filter_full_blocks,
    tx_count,
    with_log_count,
)
from blockweir.functions.common import is_true, lowercase_columns
from blockweir.functions.decoding import LIST_LENGTHS, decode_message
from blockweir.functions.messages import EVM_BLOCK
from blockweir.operators.keyed import latest
from blockweir.operators.running import with_run_id
from blockweir.workspace import materialize


def with_payload_faults(published: DataFrame) -> DataFrame:
    """Add `tx_count`, `log_count` and the first detected `fault`, which is null for a self-consistent payload.

    UNREADABLE: the payload cannot be decoded.
    OTHER_BLOCK: the payload belongs to a different block.
    FOREIGN_LOGS: a log references another block or a transaction that is not in the block.
    MISSING_LOGS: the log indexes are not consecutive from 0.
    """
    fields = [
        *BLOCK_NUMBER_KEYS,
        "block_hash",
        "transactions.tx_hash",
        "logs.block_hash",
        "logs.tx_hash",
        "logs.log_index",
    ]
    fault_sql = """
        CASE WHEN block IS NULL THEN 'UNREADABLE'
             WHEN NOT (block.chain_id <=> chain_id AND block.block_number <=> block_number)
                  OR lower(block.block_hash) <> lower(hash)
                 THEN 'OTHER_BLOCK'
             WHEN exists(block.logs.block_hash, named -> named <> block.block_hash)
                  OR size(array_except(array_compact(block.logs.tx_hash), block.transactions.tx_hash)) > 0
                 THEN 'FOREIGN_LOGS'
             WHEN size(filter(block.logs.log_index, (index, place) -> index IS DISTINCT FROM place)) > 0
                 THEN 'MISSING_LOGS' END"""
    decoded = published.withColumn(
        "block", decode_message("block_data", EVM_BLOCK, fields, LIST_LENGTHS)
    )
    return decoded.select(
        *published.columns,
        "block.tx_count",
        "block.log_count",
        expr(fault_sql).alias("fault")
    )


def find_canonical_faults(
    published: DataFrame, raw_blocks: DataFrame, raw_logs: DataFrame
) -> DataFrame:
    """Return canonical rows checked by `with_payload_faults` and compared with the raw data for their hash.

    `fetch_id` identifies the most recently fetched full block with the same number and hash, if any. `is_short` is
    true if the payload has fewer transactions than that block or fewer logs than have landed. This comparison is
    the only way to detect a wrongly empty or truncated list.
    """
    version_keys = [*BLOCK_NUMBER_KEYS, "block_hash"]
    hash_columns = lower("hash").alias("block_hash"), *lowercase_columns("parent_hash")
    count_columns = col("tx_count").alias("stored_txs"), col("log_count").alias(
        "stored_logs"
    )
    stored = get_canonical_rows(
        with_payload_faults(published), "job_id", *hash_columns, *count_columns, "fault"
    )
    fetched = filter_full_blocks(raw_blocks).select(
        *BLOCK_NUMBER_KEYS, *lowercase_columns("block_hash"), "fetch_id", tx_count()
    )
    joined = with_log_count(
        stored.join(latest(fetched, version_keys, "fetch_id"), version_keys, "left"),
        raw_logs,
    )
    is_incomplete = is_true(expr("stored_txs < tx_count OR stored_logs < log_count"))
    return joined.withColumn("is_short", is_incomplete).drop("tx_count", "log_count")


def find_ranges_to_repair(
    published: DataFrame, raw_blocks: DataFrame, raw_logs: DataFrame
) -> DataFrame:
    """Return contiguous ranges of faulty or INCOMPLETE canonical blocks, with the `faults` in each range.

    Both blocks of a BROKEN_LINK are flagged because either may be stale. Block numbers that were never published
    are not faults; the download plans cover them.
    """
    blocks = materialize(find_canonical_faults(published, raw_blocks, raw_logs))
    children = blocks.selectExpr(
        "chain_id", "block_number - 1 AS block_number", "parent_hash AS claimed"
    )
    link_faults = (
        blocks.join(children, BLOCK_NUMBER_KEYS)
        .filter("claimed <> block_hash")
        .selectExpr(
            "chain_id",
            "explode(array(block_number, block_number + 1)) AS block_number",
            "'BROKEN_LINK' AS fault",
        )
    )
    payload_faults = blocks.selectExpr(
        *BLOCK_NUMBER_KEYS, "coalesce(fault, if(is_short, 'INCOMPLETE', NULL)) AS fault"
    )
    return merge_fault_ranges(
        payload_faults.filter("fault IS NOT NULL").union(link_faults)
    )


def merge_fault_ranges(faults: DataFrame) -> DataFrame:
    """Merge (`chain_id`, `block_number`, `fault`) rows into contiguous block ranges."""
    faults_by_block = faults.groupBy(*BLOCK_NUMBER_KEYS).agg(
        collect_set("fault").alias("faults")
    )
    return (
        with_run_id(faults_by_block, ["chain_id"], "block_number")
        .withColumn("fault", explode("faults"))
        .groupBy("chain_id", "run")
        .agg(
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
            sort_array(collect_set("fault")).alias("faults"),
        )
        .drop("run")
    )
