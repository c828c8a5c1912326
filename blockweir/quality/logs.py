"""Completeness and referential integrity checks for logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    lower,
    transform,
    when,
)

from blockweir.blocks.selection import (
    BLOCK_HASH_KEYS,
    BLOCK_NUMBER_KEYS,
    block_versions,
    get_current_blocks,
    deduplicate_logs,
    explode_transactions,
    filter_mined_logs,
    project_transaction_fields,
)
from blockweir.functions.common import is_true, lowercase_columns, or_zero
from blockweir.functions.quantities import as_bigint
from blockweir.operators.index_sets import (
    count_indexes,
    find_index_gaps,
    build_index_bitmaps,
)
from blockweir.operators.keyed import join_lookup, spread
from blockweir.sinks.table import Table
from blockweir.workspace import materialize

_TRANSACTION_KEY = [*BLOCK_HASH_KEYS, "tx_hash"]


def transaction_log_counts(raw_blocks: DataFrame, raw_logs: DataFrame) -> DataFrame:
    """Count the logs and distinct emitting addresses for each current transaction within its own block."""
    log_stats = (
        deduplicate_logs(raw_logs, *lowercase_columns("tx_hash", "address"))
        .groupBy(*_TRANSACTION_KEY)
        .agg(
            count("*").alias("log_count"),
            count_distinct("address").alias("contract_count"),
            F.min("log_index").alias("first_log_index"),
            F.max("log_index").alias("last_log_index"),
        )
    )
    blocks = get_current_blocks(
        raw_blocks,
        *lowercase_columns("block_hash"),
        project_transaction_fields("tx_hash"),
    )
    transactions = explode_transactions(
        blocks, *BLOCK_NUMBER_KEYS, "block_hash"
    ).withColumn("tx_hash", lower("tx.tx_hash"))
    return transactions.join(log_stats, _TRANSACTION_KEY, "left").select(
        *BLOCK_NUMBER_KEYS,
        "tx_position",
        "tx_hash",
        or_zero("log_count"),
        or_zero("contract_count"),
        "first_log_index",
        "last_log_index",
    )


def find_orphan_logs(raw_logs: DataFrame, raw_blocks: DataFrame) -> DataFrame:
    """Return logs that do not match a fetched block and one of its transactions, with the reason in `problem`."""
    tx_hashes = transform("transactions.tx_hash", lambda tx_hash: lower(tx_hash)).alias(
        "tx_hashes"
    )
    blocks = block_versions(
        raw_blocks.select(
            "fetch_id", "is_light", *BLOCK_HASH_KEYS, "block_number", tx_hashes
        )
    )
    stated_number = as_bigint(col("block_number")).alias("stated_number")
    logs = raw_logs.select(
        "log_id", "chain_id", *lowercase_columns("block_hash", "tx_hash"), stated_number
    )
    problem = (
        when(isnull("block_hash"), "NO_BLOCK_HASH")
        .when(isnull("block_number"), "UNKNOWN_BLOCK")
        .when(~col("stated_number").eqNullSafe(col("block_number")), "WRONG_NUMBER")
        .when(isnull("tx_hash"), "NO_TX_HASH")
        .when(
            ~is_true(array_contains("tx_hashes", col("tx_hash"))), "UNKNOWN_TRANSACTION"
        )
    )
    checked_logs = join_lookup(logs, blocks, BLOCK_HASH_KEYS).select(
        "log_id", *_TRANSACTION_KEY, problem.alias("problem")
    )
    # Orphans are rare, so deduplicate after filtering rather than across all logs.
    return spread(checked_logs.dropna(subset="problem")).distinct()


def find_missing_log_indexes(raw_logs: DataFrame) -> DataFrame:
    """Return the ranges of missing log indexes below each block's highest index so they can be refetched."""
    gaps = find_index_gaps(
        build_index_bitmaps(filter_mined_logs(raw_logs), BLOCK_HASH_KEYS, "log_index"),
        BLOCK_HASH_KEYS,
    )
    return gaps.withColumn(
        "missing_logs", col("last_missing") - col("first_missing") + 1
    )


def served_log_counts(
    raw_logs: DataFrame, known_counts: DataFrame | None = None
) -> DataFrame:
    """Return `served_logs` and `expected_logs` for each endpoint and each transaction it served logs for.

    By default, the expected count is the number of distinct logs across all endpoints. If given, `known_counts`
    supplies `expected_logs` instead, keyed by tx_hash and optionally chain_id and block_hash. Transactions
    missing from `known_counts` are excluded.
    """
    logs = filter_mined_logs(
        raw_logs, "endpoint_id", *lowercase_columns("tx_hash")
    ).filter("tx_hash IS NOT NULL")
    bitmaps = materialize(
        build_index_bitmaps(logs, [*_TRANSACTION_KEY, "endpoint_id"], "log_index")
    )
    served_counts = bitmaps.groupBy(*_TRANSACTION_KEY, "endpoint_id").agg(
        F.sum(bit_count("bits")).alias("served_logs")
    )
    if known_counts is None:
        return served_counts.join(
            count_indexes(bitmaps, _TRANSACTION_KEY, "expected_logs"), _TRANSACTION_KEY
        )
    join_keys = known_counts.drop("expected_logs").columns
    return served_counts.join(
        known_counts.withColumns(
            {key: lower(key) for key in join_keys if key != "chain_id"}
        ),
        join_keys,
    )


def audit_log_completeness(
    raw_logs: DataFrame, report_path: str, known_counts: DataFrame | None = None
) -> DataFrame:
    """Count silently dropped logs per endpoint and write the affected transactions to a table at `report_path`."""
    counts = served_log_counts(raw_logs, known_counts)
    missing_count = greatest(col("expected_logs") - col("served_logs"), lit(0))
    Table(raw_logs.sparkSession, report_path).replace(counts.filter(missing_count > 0))
    return counts.groupBy("endpoint_id").agg(
        count("*").alias("tx_count"),
        count_if(missing_count > 0).alias("short_tx_count"),
        F.sum(missing_count).alias("missing_logs"),
        (F.max(missing_count) == 0).alias("trusted"),
    )
