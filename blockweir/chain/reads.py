"""Serve read requests in batches. A request's `kind` is latest, number, list or range."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from blockweir.blocks.selection import (
    BLOCK_NUMBER_KEYS,
    get_block_counts,
    get_canonical_rows,
    deduplicate_logs,
)
from blockweir.functions.common import (
    PARTITION_SIZE,
    is_true,
    array_size_or_zero,
    lowercase_columns,
)
from blockweir.functions.quantities import as_bigint, div
from blockweir.operators.keyed import join_lookup
from blockweir.operators.ranges import aggregate_points, join_points
from blockweir.sinks.table import Table
from blockweir.workspace import materialize


def _requested_block_numbers() -> Column:
    kind = col("kind")
    return when(kind == "number", array("from_block")).when(
        kind == "list", array_distinct("block_numbers")
    )


def get_requested_spans(requests: DataFrame, head: Column | None = None) -> DataFrame:
    """Expand each request into block ranges from `low` to `high`. Without `head`, "latest" requests yield no rows."""
    kind = col("kind")
    block_numbers = (
        _requested_block_numbers()
        if head is None
        else when(kind == "latest", array(head)).otherwise(_requested_block_numbers())
    )
    spans = when(
        kind == "range", expr("array(struct(from_block AS low, to_block AS high))")
    ).otherwise(
        transform(
            block_numbers,
            lambda number: struct(number.alias("low"), number.alias("high")),
        )
    )
    return requests.select("request_id", "chain_id", inline(spans))


def read_blocks(
    requests: DataFrame,
    table: Table,
    heads: DataFrame,
    *columns: str,
    partition_size: int = PARTITION_SIZE
) -> DataFrame:
    """Return `columns` from the canonical rows matching each request, with status OK.

    Missing block numbers are skipped; a request with no matches gets one row with status BAD_RANGE or NOT_FOUND.
    Only partitions of `table` that contain a requested block number are scanned, which is why each chain's
    `head_block` is passed in rather than computed from the table.
    """
    kind = col("kind")
    requests = materialize(join_lookup(requests, heads, "chain_id"))
    spans = get_requested_spans(requests, col("head_block"))

    blocks = get_canonical_rows(scan_spans(table, spans, partition_size), *columns)
    joined = join_points(
        spans, col("low"), col("high"), blocks, "block_number", ["chain_id"]
    )
    matched = materialize(joined.select("request_id", "block_number", *columns))

    is_valid_range = is_true(col("from_block") <= col("to_block")) & ~is_true(
        col("from_block") > col("head_block")
    )
    error_statuses = requests.select(
        "request_id",
        when((kind == "range") & ~is_valid_range, "BAD_RANGE")
        .otherwise("NOT_FOUND")
        .alias("status"),
    )
    unmatched = error_statuses.join(
        matched.select("request_id").distinct(), "request_id", "left_anti"
    )
    responses = matched.select(
        "request_id", "block_number", lit("OK").alias("status"), *columns
    )
    return responses.unionByName(unmatched, allowMissingColumns=True)


def scan_spans(
    table: Table, spans: DataFrame, partition_size: int = PARTITION_SIZE
) -> DataFrame:
    """Read the partitions of `table` that overlap any block range from `low` to `high` in `spans`."""
    if not table.partitions():
        return table.read()
    stored_partitions = table.spark.createDataFrame(
        pa.table({"block_partition": list(map(int, table.partitions()))})
    )
    partition_ranges = spans.filter("low <= high").select(
        *(div(bound, partition_size).alias(bound) for bound in ("low", "high"))
    )
    matched_partitions = join_points(
        partition_ranges.distinct(),
        col("low"),
        col("high"),
        stored_partitions,
        "block_partition",
        [],
    )
    return table.read(table.partitions_of(matched_partitions))


def read_logs(requests: DataFrame, raw_logs: DataFrame) -> DataFrame:
    """Aggregate logs by block hash for "number" and "list" requests, matching on each log's reported block number."""
    block_number = as_bigint(col("block_number")).alias("block_number")
    logs_per_block = (
        deduplicate_logs(raw_logs, block_number, *lowercase_columns("tx_hash"))
        .groupBy(*BLOCK_NUMBER_KEYS, "block_hash")
        .agg(
            count("*").alias("log_count"),
            array_size_or_zero(collect_set("tx_hash")).alias("tx_count"),
            sort_array(collect_list("log_index")).alias("log_indexes"),
        )
    )
    requested = requests.select(
        "request_id",
        "chain_id",
        explode(_requested_block_numbers()).alias("block_number"),
    )
    return join_lookup(requested, logs_per_block, BLOCK_NUMBER_KEYS, "inner").select(
        "request_id",
        "block_number",
        "block_hash",
        "log_count",
        "tx_count",
        "log_indexes",
    )


def range_contents(
    ranges: DataFrame, raw_blocks: DataFrame, raw_logs: DataFrame
) -> DataFrame:
    """Count a chain's current blocks, transactions and logs in each distinct range from `from_block` to `to_block`."""
    totals = aggregate_points(
        ranges,
        col("from_block"),
        col("to_block"),
        get_block_counts(raw_blocks, raw_logs),
        "block_number",
        ["chain_id"],
        block_count=(F.sum, lit(1)),
        first_block=(F.min, "block_number"),
        last_block=(F.max, "block_number"),
        total_txs=(F.sum, "tx_count"),
        total_logs=(F.sum, "log_count"),
    )
    return totals.fillna(0, ["block_count", "total_txs", "total_logs"])
