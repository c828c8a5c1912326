"""Assemble each block's header, transactions and logs into a nested record, and encode it as a binary payload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    get,
    lower,
    struct,
    transform,
    xxhash64,
)

from blockweir.blocks.normalize import header_fields, log_fields, transaction_fields
from blockweir.blocks.selection import (
    BLOCK_HASH_KEYS,
    BLOCK_NUMBER_KEYS,
    filter_mined_logs,
)
from blockweir.functions.common import lowercase_columns, collect_sorted_list
from blockweir.functions.encoding import with_encoded_message
from blockweir.functions.messages import EVM_BLOCK
from blockweir.functions.quantities import as_decimal_text_in_bulk
from blockweir.operators.keyed import join_lookup, latest

# Maximum number of block hashes (8 bytes each) to broadcast for filtering logs before the shuffle.
# Above this limit, logs of unselected blocks are dropped in the shuffle that groups logs by block.
BROADCAST_HASH_LIMIT = 2_000_000

# When a block has at least this many copies, its join to the logs is spread over several tasks to mitigate skew.
HOT_BLOCK_COPY_THRESHOLD = 1_000

# When a block has at least this many delivered logs, they are deduplicated before a single task aggregates them.
HOT_BLOCK_DELIVERY_THRESHOLD = 20_000


def group_logs_by_block(
    raw_logs: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Collect deduplicated, normalised `logs` per chain and block hash, sorted by log index.

    If given, `only` restricts the result to those blocks. Logs are shuffled once, by block, and the latest
    delivery of each index is selected within the block's array.
    """

    def is_latest_delivery(log: Column, position: Column) -> Column:
        return ~log["log_index"].eqNullSafe(get("delivered", position + 1)["log_index"])

    logs = filter_mined_logs(raw_logs, "log_id", struct(log_fields()).alias("log"))
    if hot_fingerprints := _find_hot_fingerprints(raw_logs):
        is_hot = _block_fingerprint().isin(hot_fingerprints)
        logs = logs.filter(~is_hot).union(
            latest(logs.filter(is_hot), ["log_index", *BLOCK_HASH_KEYS], "log_id")
        )
    # Both branches partition by block, so the scan tasks need not sort all their rows for a partial aggregation.
    logs = (
        logs.repartition(*BLOCK_HASH_KEYS)
        if only is None
        else logs.join(only, BLOCK_HASH_KEYS, "left_semi")
    )
    grouped_logs = logs.groupBy(*BLOCK_HASH_KEYS).agg(
        collect_sorted_list("log", by=["log_index", "log_id"]).alias("delivered")
    )
    return grouped_logs.select(
        *BLOCK_HASH_KEYS, F.filter("delivered", is_latest_delivery).alias("logs")
    )


def _block_fingerprint() -> Column:
    return xxhash64("chain_id", lower("block_hash"))


def _find_hot_fingerprints(raw_logs: DataFrame) -> list[int]:
    """Return hot block fingerprints (at most one per `HOT_BLOCK_DELIVERY_THRESHOLD` rows), reading only key columns."""
    counts = (
        raw_logs.filter("block_hash IS NOT NULL").groupBy(_block_fingerprint()).count()
    )
    return [
        fingerprint
        for fingerprint, _ in counts.filter(
            col("count") >= HOT_BLOCK_DELIVERY_THRESHOLD
        ).collect()
    ]


def full_blocks(
    blocks: DataFrame, block_logs: DataFrame, *columns: str, hot: bool = False
) -> DataFrame:
    """Join raw `blocks` to their log arrays in `block_logs` and build nested records, retaining `columns`.

    The join keys are all columns of `block_logs` except `logs`; unmatched blocks get an empty array. With `hot`,
    copies of a block are spread over tasks to mitigate skew, at the cost of shuffling the logs again.
    """
    join_keys = block_logs.drop("logs").columns
    # Spark's size estimates assume one element per array, so hint a sort-merge join to prevent a broadcast.
    blocks = blocks.withColumn("block_hash", lower("block_hash")).hint("merge")
    blocks_with_logs = (
        join_lookup(blocks, block_logs, join_keys)
        if hot
        else blocks.join(block_logs, join_keys, "left")
    )
    to_decimal = as_decimal_text_in_bulk
    transactions = transform(
        "transactions", lambda tx: struct(transaction_fields(tx.getField, to_decimal))
    )
    return blocks_with_logs.select(
        *columns,
        *BLOCK_NUMBER_KEYS,
        "block_hash",
        *lowercase_columns("parent_hash"),
        struct(header_fields(col, to_decimal)).alias("header"),
        coalesce(transactions, array()).alias("transactions"),
        coalesce("logs", array()).alias("logs"),
    )


def with_payload(blocks: DataFrame) -> DataFrame:
    """Replace the nested columns of full blocks with the binary payload `block_data`."""
    return with_encoded_message(
        blocks, EVM_BLOCK, "block_data", drop=["header", "transactions", "logs"]
    )


def encode_selected_blocks(
    selected_keys: DataFrame,
    raw_blocks: DataFrame,
    raw_logs: DataFrame,
    broadcast_limit: int = BROADCAST_HASH_LIMIT,
) -> DataFrame:
    """Encode the rows of `raw_blocks` that match `selected_keys`, with their logs, for the block table.

    `selected_keys` is a materialised DataFrame of fetch_id, chain_id, lower-cased block_hash and position. Jobs
    select blocks by key alone, so transactions and logs are read once and only converted if they will be published.
    """
    hash_count, max_copies = (
        selected_keys.groupBy(*BLOCK_HASH_KEYS)
        .count()
        .agg(count("*"), F.max("count"))
        .first()
    )
    if hash_count <= broadcast_limit:
        fingerprints = broadcast(
            selected_keys.select(_block_fingerprint().alias("wanted")).distinct()
        )
        logs = group_logs_by_block(
            raw_logs.join(
                fingerprints, _block_fingerprint() == col("wanted"), "left_semi"
            )
        )
    else:
        logs = group_logs_by_block(raw_logs, only=selected_keys)
    blocks = raw_blocks.join(
        selected_keys.selectExpr("fetch_id", "fetch_id AS source_id", "position"),
        "fetch_id",
    )
    has_hot_block = (max_copies or 0) >= HOT_BLOCK_COPY_THRESHOLD
    return with_payload(
        full_blocks(
            blocks,
            logs,
            "position",
            "job_id",
            "source_id",
            "round_no",
            hot=has_hot_block,
        )
    )
