"""Deduplicate blocks and logs, which are fetched repeatedly and republished after reorgs.

Each function takes the extra columns to retain, so that only those are read and shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, lower, posexplode

from blockweir.functions.common import array_size_or_zero, lowercase_columns
from blockweir.functions.quantities import as_bigint, as_epoch_seconds, utc_day
from blockweir.operators.index_sets import count_indexes, build_index_bitmaps
from blockweir.operators.keyed import drop_superseded, join_lookup, latest

BLOCK_NUMBER_KEYS = ["chain_id", "block_number"]
BLOCK_HASH_KEYS = ["chain_id", "block_hash"]


def filter_full_blocks(raw_blocks: DataFrame) -> DataFrame:
    """Filter out light blocks, which contain only a header and are used to trace forks."""
    return raw_blocks.filter(~col("is_light"))


def get_current_blocks(raw_blocks: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest fetched full block per chain and block number."""
    return latest(
        filter_full_blocks(raw_blocks).select(*BLOCK_NUMBER_KEYS, "fetch_id", *columns),
        BLOCK_NUMBER_KEYS,
        "fetch_id",
    )


def get_dated_blocks(raw_blocks: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the current blocks that have a valid timestamp, adding its UTC date as `block_day`."""
    block_day = utc_day(as_epoch_seconds(col("block_timestamp"))).alias("block_day")
    return get_current_blocks(raw_blocks, block_day, *columns).dropna(
        subset="block_day"
    )


def block_versions(raw_blocks: DataFrame) -> DataFrame:
    """Return the latest fetched full block per chain and lower-cased hash, retaining blocks from every fork."""
    return latest(
        filter_full_blocks(raw_blocks).withColumn("block_hash", lower("block_hash")),
        BLOCK_HASH_KEYS,
        "fetch_id",
    )


def get_latest_job_blocks(raw_blocks: DataFrame) -> DataFrame:
    """Return the keys and lower-cased hashes of the latest fetched full block per job and block number."""
    block_keys = filter_full_blocks(raw_blocks).select(
        "job_id",
        *BLOCK_NUMBER_KEYS,
        "fetch_id",
        *lowercase_columns("block_hash", "parent_hash"),
    )
    return latest(block_keys, ["job_id", "block_number"], "fetch_id")


def project_transaction_fields(*fields: str) -> Column:
    """Project `transactions` to the given fields in a form that supports Spark's nested schema pruning."""
    return arrays_zip(
        *(col(f"transactions.{field}").alias(field) for field in fields)
    ).alias("transactions")


def tx_count() -> Column:
    """Return the length of `transactions`, reading only its smallest field."""
    return array_size_or_zero("transactions.tx_type").alias("tx_count")


def explode_transactions(blocks: DataFrame, *columns: str) -> DataFrame:
    """Return one row per transaction with the block's `columns`, a zero-based `tx_position` and the `tx` struct."""
    return blocks.select(
        *columns, posexplode("transactions").alias("tx_position", "tx")
    )


def get_current_transactions(raw_blocks: DataFrame, *fields: str) -> DataFrame:
    """Return the raw `fields` of the current blocks' transactions, with chain, block number and `tx_position`."""
    blocks = get_current_blocks(raw_blocks, project_transaction_fields(*fields))
    return explode_transactions(blocks, *BLOCK_NUMBER_KEYS).select(
        *BLOCK_NUMBER_KEYS, "tx_position", "tx.*"
    )


def filter_mined_logs(raw_logs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the delivered logs that have a `block_hash` and a valid `log_index`, lower-casing the hash."""
    log_index = as_bigint(col("log_index")).alias("log_index")
    logs = raw_logs.filter("block_hash IS NOT NULL").select(
        "chain_id", *lowercase_columns("block_hash"), log_index, *columns
    )
    return logs.filter("log_index IS NOT NULL")


def deduplicate_logs(raw_logs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest delivered log per chain, block hash and log index."""
    return latest(
        filter_mined_logs(raw_logs, "log_id", *columns),
        ["block_hash", "log_index", "chain_id"],
        "log_id",
    )


def with_log_count(blocks: DataFrame, raw_logs: DataFrame) -> DataFrame:
    """Add `log_count`, the number of distinct logs matching the block's chain and lower-cased hash."""
    log_counts = count_indexes(
        build_index_bitmaps(filter_mined_logs(raw_logs), BLOCK_HASH_KEYS, "log_index"),
        BLOCK_HASH_KEYS,
        "log_count",
    )
    return join_lookup(blocks, log_counts, BLOCK_HASH_KEYS).fillna(0, "log_count")


def get_block_counts(raw_blocks: DataFrame, raw_logs: DataFrame) -> DataFrame:
    """Return the current blocks with their lower-cased hash, `tx_count` and `log_count`."""
    return with_log_count(
        get_current_blocks(raw_blocks, *lowercase_columns("block_hash"), tx_count()),
        raw_logs,
    )


def get_canonical_rows(
    published_blocks: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the latest published row per chain and block number."""
    return latest(
        published_blocks.select(*BLOCK_NUMBER_KEYS, "publish_seq", *columns),
        BLOCK_NUMBER_KEYS,
        "publish_seq",
    )


def get_canonical_payloads(published_blocks: DataFrame) -> DataFrame:
    """Return the canonical rows with all their columns, shuffling the payloads as little as possible."""
    return drop_superseded(published_blocks, BLOCK_NUMBER_KEYS, "publish_seq")
