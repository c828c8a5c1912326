"""Queries that normalise, assemble and decode blocks from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, sha2

from blockweir.blocks import normalize
from blockweir.blocks.assemble import full_blocks, group_logs_by_block, with_payload
from blockweir.blocks.payloads import decode_payload_headers
from blockweir.blocks.selection import (
    BLOCK_NUMBER_KEYS,
    block_versions,
    filter_full_blocks,
)
from blockweir.functions.common import block_partition
from blockweir.operators.keyed import drop_superseded
from blockweir.sinks.table import Table
from blockweir.sources.tables import read_table, read_tables
from blockweir.workspace import new_folder


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetched block as a light block: its keys and a normalised header."""
    return normalize.to_light_blocks(read_table(spark, data_dir, "raw_blocks"))


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetched transaction as a typed row with exact 256-bit values."""
    return normalize.to_typed_transactions(read_table(spark, data_dir, "raw_blocks"))


def normalize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed row for every delivered log that belongs to a block."""
    return normalize.to_typed_logs(read_table(spark, data_dir, "raw_logs"))


def flatten_access_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses and storage keys in the access lists of current transactions."""
    return normalize.explode_access_list_keys(read_table(spark, data_dir, "raw_blocks"))


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetched record for each chain and transaction hash."""
    return normalize.build_transaction_lookup(read_table(spark, data_dir, "raw_blocks"))


def assemble_full_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one nested record per block version, then read the table back and return a summary of each."""
    raw_blocks, raw_logs = read_tables(spark, data_dir, "raw_blocks", "raw_logs")
    table = Table(
        spark, new_folder(spark, "full-blocks"), "block_partition", ["block_number"]
    )
    blocks = full_blocks(block_versions(raw_blocks), group_logs_by_block(raw_logs))
    table.replace(blocks.select("*", block_partition()))
    return table.read().selectExpr(
        "chain_id",
        "block_hash",
        "block_number",
        "parent_hash",
        "transactions.tx_hash AS tx_hashes",
        "logs.log_index AS log_indexes",
        "logs.address AS log_addresses",
    )


def encode_block_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every current block with its logs, and return the length and digest of each payload."""
    raw_blocks, raw_logs = read_tables(spark, data_dir, "raw_blocks", "raw_logs")
    current_blocks = drop_superseded(
        filter_full_blocks(raw_blocks), BLOCK_NUMBER_KEYS, "fetch_id"
    )
    return with_payload(
        full_blocks(current_blocks, group_logs_by_block(raw_logs))
    ).select(
        *BLOCK_NUMBER_KEYS,
        "block_hash",
        octet_length("block_data").cast("bigint").alias("payload_bytes"),
        sha2("block_data", 256).alias("payload_sha256"),
    )


def decode_published_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the header fields and list lengths of each published payload."""
    return decode_payload_headers(read_table(spark, data_dir, "published_blocks"))
