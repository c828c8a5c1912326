"""Export the canonical chain's transactions and logs from block payloads to flat, partitioned tables."""

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, get, isnull, posexplode, when

from blockweir.blocks.selection import BLOCK_NUMBER_KEYS, get_canonical_payloads
from blockweir.functions.decoding import decode_message
from blockweir.functions.messages import EVM_BLOCK
from blockweir.sinks.table import Table

_TRANSACTION_FIELDS = [
    "tx_hash",
    "nonce",
    "from_address",
    "to_address",
    "tx_value",
    "gas",
    "gas_price",
    "max_fee_per_gas",
    "tx_input",
    "tx_type",
]


def export_transactions(published: DataFrame, folder: str) -> Table:
    """Write one row per canonical transaction. `access_items` is null if the transaction has no access list."""
    access_items = (
        array_size("item.access_list.item").cast("bigint").alias("access_items")
    )
    columns = [*(f"item.{name}" for name in _TRANSACTION_FIELDS), access_items]
    fields = [*_TRANSACTION_FIELDS, "access_list.item.address"]
    return _export_table(
        published, folder, "transactions", "tx_position", fields, columns
    )


def export_logs(published: DataFrame, folder: str) -> Table:
    """Write one row per canonical log, with its first four topics as columns."""
    topics = (get("item.topics", index).alias(f"topic{index}") for index in range(4))
    columns = [
        "item.log_index",
        "item.tx_hash",
        "item.address",
        *topics,
        "item.log_data",
        "item.removed",
    ]
    fields = ["log_index", "tx_hash", "address", "topics", "log_data", "removed"]
    return _export_table(published, folder, "logs", "log_position", fields, columns)


def _export_table(
    published: DataFrame,
    folder: str,
    array_field: str,
    position_col: str,
    fields: Sequence[str],
    columns: Sequence[Column | str],
) -> Table:
    """Overwrite `<folder>/<array_field>` with exploded rows and `<folder>/unreadable_payloads` with decode failures."""
    spark = published.sparkSession
    table = Table(
        spark,
        f"{folder}/{array_field}",
        "block_partition",
        [*BLOCK_NUMBER_KEYS, position_col],
    )
    block = decode_message(
        "block_data", EVM_BLOCK, [f"{array_field}.{name}" for name in fields]
    )
    decoded = (
        get_canonical_payloads(published)
        .withColumn("block", block)
        .withColumn("block_data", when(isnull("block"), col("block_data")))
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        exploded = decoded.select(
            *BLOCK_NUMBER_KEYS,
            "block_partition",
            posexplode(f"block.{array_field}").alias(position_col, "item"),
        )
        table.replace(
            exploded.select(
                *BLOCK_NUMBER_KEYS, position_col, "block_partition", *columns
            )
        )
        Table(spark, f"{folder}/unreadable_payloads").replace(
            decoded.filter("block IS NULL").drop("block")
        )
    finally:
        decoded.unpersist()
    return table
