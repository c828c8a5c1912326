"""Quarantine raw rows that contain malformed quantities."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from blockweir.functions.quantities import is_quantity
from blockweir.sinks.table import Table

CLEAN, QUARANTINE = "clean", "quarantine"

_HEADER_QUANTITIES = [
    "gas_used",
    "gas_limit",
    "block_timestamp",
    "difficulty",
    "total_difficulty",
    "block_size",
    "base_fee_per_gas",
]
_TRANSACTION_QUANTITIES = [
    "nonce",
    "block_number",
    "transaction_index",
    "tx_value",
    "gas_price",
    "gas",
    "v",
    "r",
    "s",
    "tx_type",
    "max_priority_fee_per_gas",
    "max_fee_per_gas",
]
_LOG_QUANTITIES = [
    "block_number",
    "transaction_index",
    "log_index",
    "transaction_log_index",
]


def quarantine_malformed(
    raw_blocks: DataFrame, raw_logs: DataFrame, output_dir: str
) -> DataFrame:
    """Split raw rows into clean and quarantine partitions, and return one row per malformed value.

    The `blocks` and `logs` tables under `output_dir` are partitioned by `verdict`, so a single pass writes each
    row, with its `findings`, to exactly one of the two partitions.
    """
    tx_findings = transform(
        "transactions",
        lambda tx, index: _find_malformed_values(
            "transaction", index, tx.getField, _TRANSACTION_QUANTITIES
        ),
    )
    block_findings = concat(
        _find_malformed_values("header", lit(-1), col, _HEADER_QUANTITIES),
        coalesce(flatten(tx_findings), array()),
    )
    log_findings = _find_malformed_values("log", lit(-1), col, _LOG_QUANTITIES)
    block_report = _quarantine_rows(
        raw_blocks, "fetch_id", block_findings, f"{output_dir}/blocks"
    )
    log_report = _quarantine_rows(
        raw_logs, "log_id", log_findings, f"{output_dir}/logs"
    )
    return block_report.unionByName(log_report.distinct())


def _find_malformed_values(
    source: str,
    tx_position: Column,
    get_field: Callable[[str], Column],
    fields: Sequence[str],
) -> Column:
    def check_field(name: str) -> Column:
        details = {
            "source": lit(source),
            "tx_position": tx_position,
            "field_name": lit(name),
            "raw_text": get_field(name),
        }
        return when(
            ~is_quantity(get_field(name)),
            struct(*(value.alias(key) for key, value in details.items())),
        )

    return array_compact(array(*map(check_field, fields)))


def _quarantine_rows(
    df: DataFrame, id_column: str, findings: Column, path: str
) -> DataFrame:
    table = Table(df.sparkSession, path, partition_by="verdict")
    verdict = when(size("findings") > 0, QUARANTINE).otherwise(CLEAN)
    table.replace(
        df.withColumn("findings", findings).withColumn("verdict", verdict),
        rebalance=False,
    )
    malformed_values = table.read([QUARANTINE]).select(
        col(id_column).alias("row_id"), inline("findings")
    )
    return malformed_values.select(
        "source", "row_id", "tx_position", "field_name", "raw_text"
    )
