"""Look up published blocks by hash when the block number is unknown.

Hashes are random, so min/max file statistics cannot be used for data skipping. Instead, the block table's files have a
Bloom filter on a fingerprint of chain ID and hash, which lets Parquet skip row groups that cannot contain a match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower, struct

from blockweir.blocks.selection import (
    BLOCK_HASH_KEYS,
    BLOCK_NUMBER_KEYS,
    get_canonical_rows,
)
from blockweir.functions.common import lowercase_columns, or_zero
from blockweir.monitoring.scans import measure_scan_cost
from blockweir.operators.keyed import join_lookup
from blockweir.sinks.block_table import BlockTable, hash_key
from blockweir.workspace import materialize

# Maximum values in a pushed-down predicate. Larger sets would match most row groups anyway, so they use only a join.
MAX_PUSHDOWN_VALUES = 4096


def create_hash_df(spark: SparkSession, chain_id: int, block_hash: str) -> DataFrame:
    """Create a single-row lookup DataFrame from a chain ID and block hash."""
    return spark.sql(
        "SELECT bigint(?) AS chain_id, string(?) AS block_hash", [chain_id, block_hash]
    )


def filter_by_hashes(
    table: BlockTable, hashes: DataFrame, pushdown_limit: int = MAX_PUSHDOWN_VALUES
) -> DataFrame:
    """Return all rows matching a requested `chain_id` and case-insensitive `block_hash`, including `payload_bytes`."""
    requested = hashes.select("chain_id", *lowercase_columns("block_hash")).distinct()
    keys = _collect_distinct_or_none(
        requested.select(hash_key("block_hash")), pushdown_limit
    )
    rows = table.read_by_keys(keys).withColumn("block_hash", lower("hash"))
    return join_lookup(rows, requested, BLOCK_HASH_KEYS, "left_semi")


def look_up_hashes(
    table: BlockTable, hashes: DataFrame, pushdown_limit: int = MAX_PUSHDOWN_VALUES
) -> DataFrame:
    """Return the publish count (`copies`) and latest published row for each distinct chain and lowercase hash.

    `canonical_hash` is the current hash at that row's block number. `status` is CANONICAL if it matches the requested
    hash, REPLACED if it differs, or NOT_FOUND if the requested hash is not in the table. Payloads are not read.
    """
    requested = materialize(
        hashes.select("chain_id", *lowercase_columns("block_hash")).distinct()
    )
    metadata_columns = ["publish_seq", "block_number", "parent_hash", "payload_bytes"]
    matched = materialize(
        filter_by_hashes(table, requested, pushdown_limit)
        .withColumn("parent_hash", lower("parent_hash"))
        .groupBy(BLOCK_HASH_KEYS)
        .agg(count("*").alias("copies"), F.max(struct(metadata_columns)).alias("last"))
        .select(*BLOCK_HASH_KEYS, "copies", "last.*")
    )
    candidates = table.read()
    if (
        block_numbers := _collect_distinct_or_none(
            matched.select("block_number"), pushdown_limit
        )
    ) is not None:
        candidates = candidates.filter(col("block_number").isin(block_numbers))
    candidates = join_lookup(
        candidates,
        matched.select(BLOCK_NUMBER_KEYS).distinct(),
        BLOCK_NUMBER_KEYS,
        "left_semi",
    )
    canonical = get_canonical_rows(
        candidates, lower("hash").alias("canonical_hash")
    ).drop("publish_seq")
    status = expr("""
        CASE WHEN copies IS NULL THEN 'NOT_FOUND'
             WHEN canonical_hash = block_hash THEN 'CANONICAL'
             ELSE 'REPLACED' END""")
    return requested.join(
        join_lookup(matched, canonical, BLOCK_NUMBER_KEYS), BLOCK_HASH_KEYS, "left"
    ).select(
        *BLOCK_HASH_KEYS,
        status.alias("status"),
        or_zero("copies"),
        *metadata_columns,
        "canonical_hash",
    )


def build_data_skipping_report(
    table: BlockTable, hashes: list[tuple[int, str]]
) -> DataFrame:
    """Look up each chain and hash separately and report the number of rows found, read and skipped."""
    total_rows, report = table.read().count(), []
    for chain_id, block_hash in hashes:
        matched = filter_by_hashes(
            table, create_hash_df(table.spark, chain_id, block_hash)
        )
        rows_read = measure_scan_cost(matched).rows
        report.append(
            (chain_id, block_hash, matched.count(), rows_read, total_rows - rows_read)
        )
    schema = "chain_id bigint, block_hash string, rows_found bigint, rows_read bigint, rows_skipped bigint"
    return table.spark.createDataFrame(report, schema)


def _collect_distinct_or_none(df: DataFrame, limit: int) -> list[int] | None:
    """Collect the distinct values of a single-column DataFrame, or return None if there are more than `limit`."""
    values = [value for (value,) in df.distinct().limit(limit + 1).collect()]
    return values if len(values) <= limit else None
