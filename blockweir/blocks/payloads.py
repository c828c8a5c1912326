"""Decode the payloads stored in the block table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from blockweir.functions.batches import limit_arrow_batch_size
from blockweir.functions.decoding import LIST_LENGTHS, decode_message, list_lengths
from blockweir.functions.messages import EVM_BLOCK

_KEY_ALIASES = {
    "chain_id": "payload_chain_id",
    "block_number": "payload_number",
    "block_hash": "payload_hash",
    "parent_hash": "payload_parent_hash",
}
_HEADER_FIELDS = [
    "author",
    "gas_used",
    "block_timestamp",
    "total_difficulty",
    "base_fee_per_gas",
    "block_size",
]


def decode_payload_headers(published_blocks: DataFrame) -> DataFrame:
    """Decode the block keys, header fields and list lengths of each payload; all are null if it is not `readable`."""
    header_paths = [f"header.{name}" for name in _HEADER_FIELDS]
    block = decode_message(
        "block_data", EVM_BLOCK, [*_KEY_ALIASES, *header_paths], LIST_LENGTHS
    )
    return published_blocks.select("publish_seq", block.alias("block")).select(
        "publish_seq",
        isnotnull("block").alias("readable"),
        *(col(f"block.{field}").alias(name) for field, name in _KEY_ALIASES.items()),
        *(f"block.{path}" for path in [*header_paths, *LIST_LENGTHS]),
    )


def with_payload_counts(published_blocks: DataFrame) -> DataFrame:
    """Add `tx_count` and `log_count` decoded from the payload; both are null if it is unreadable."""
    limit_arrow_batch_size(published_blocks.sparkSession)
    return published_blocks.withColumn("_lengths", list_lengths("block_data")).select(
        *published_blocks.columns, "_lengths.*"
    )
