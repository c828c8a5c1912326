"""Parse the raw strings returned by nodes into typed headers, transactions and logs.

Hex strings are lower-cased, counters become integers, and 256-bit amounts become decimal strings. The `*_fields`
functions take an accessor that returns a raw field by name, so they work on both table columns and nested structs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)

from blockweir.blocks.selection import (
    BLOCK_NUMBER_KEYS,
    get_current_transactions,
    explode_transactions,
    project_transaction_fields,
)
from blockweir.functions.common import lowercase_columns
from blockweir.functions.labels import transaction_type_name
from blockweir.functions.quantities import (
    as_bigint,
    as_decimal_text,
    as_decimal_text_in_batches,
    as_int,
)

ZERO_HASH = "0x" + "0" * 64
ZERO_ADDRESS = "0x" + "0" * 40
ZERO_NONCE = "0x" + "0" * 16

RawField = Callable[[str], Column]
Conversion = Callable[[Column], Column]


def header_fields(
    get_field: RawField = col, to_decimal: Conversion = as_decimal_text
) -> list[Column]:
    """Return the column expressions for a normalised header."""
    return _alias_columns(
        author=lower(get_field("miner")),
        state_root=lower(get_field("state_root")),
        transactions_root=lower(get_field("transactions_root")),
        receipts_root=lower(get_field("receipts_root")),
        gas_used=to_decimal(get_field("gas_used")),
        gas_limit=to_decimal(get_field("gas_limit")),
        extra_data=lower(get_field("extra_data")),
        logs_bloom=lower(get_field("logs_bloom")),
        block_timestamp=to_decimal(get_field("block_timestamp")),
        difficulty=to_decimal(get_field("difficulty")),
        total_difficulty=coalesce(to_decimal(get_field("total_difficulty")), lit("0")),
        seal_fields=_lowercase_array(get_field("seal_fields")),
        block_size=as_bigint(get_field("block_size")),
        base_fee_per_gas=to_decimal(get_field("base_fee_per_gas")),
        nonce=coalesce(lower(get_field("nonce")), lit(ZERO_NONCE)),
    )


def transaction_fields(
    get_field: RawField = col,
    to_decimal: Conversion = as_decimal_text,
    signature: Conversion | None = None,
) -> list[Column]:
    """Return the column expressions for a normalised transaction.

    `signature` optionally overrides `to_decimal` for `r` and `s`, which are always large integers.
    """
    signature = signature or to_decimal
    return _alias_columns(
        tx_hash=lower(get_field("tx_hash")),
        nonce=as_bigint(get_field("nonce")),
        block_hash=lower(get_field("block_hash")),
        block_number=as_bigint(get_field("block_number")),
        transaction_index=as_bigint(get_field("transaction_index")),
        from_address=coalesce(lower(get_field("from_address")), lit(ZERO_ADDRESS)),
        to_address=lower(get_field("to_address")),
        tx_value=to_decimal(get_field("tx_value")),
        gas_price=to_decimal(get_field("gas_price")),
        gas=to_decimal(get_field("gas")),
        tx_input=lower(get_field("tx_input")),
        v=coalesce(as_bigint(get_field("v")), lit(0)),
        r=coalesce(signature(get_field("r")), lit("0")),
        s=coalesce(signature(get_field("s")), lit("0")),
        tx_type=as_int(get_field("tx_type")),
        access_list=_normalize_access_list(get_field("access_list")),
        max_priority_fee_per_gas=to_decimal(get_field("max_priority_fee_per_gas")),
        max_fee_per_gas=to_decimal(get_field("max_fee_per_gas")),
    )


def log_fields(get_field: RawField = col) -> list[Column]:
    """Return the column expressions for a normalised log."""
    return _alias_columns(
        address=lower(get_field("address")),
        topics=_lowercase_array(get_field("topics")),
        log_data=lower(get_field("log_data")),
        block_hash=lower(get_field("block_hash")),
        block_number=as_bigint(get_field("block_number")),
        tx_hash=lower(get_field("tx_hash")),
        transaction_index=as_bigint(get_field("transaction_index")),
        log_index=as_bigint(get_field("log_index")),
        transaction_log_index=as_bigint(get_field("transaction_log_index")),
        log_type=get_field("log_type"),
        removed=get_field("removed"),
    )


def _alias_columns(**columns: Column) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _lowercase_array(values: Column) -> Column:
    return coalesce(transform(values, lambda value: lower(value)), array())


def _normalize_access_list(access_list: Column) -> Column:
    def normalize_item(item: Column) -> Column:
        return struct(
            _alias_columns(
                address=lower(item["address"]),
                storage_keys=_lowercase_array(item["storage_keys"]),
            )
        )

    return when(
        access_list.isNotNull(),
        struct(transform(access_list, normalize_item).alias("item")),
    )


def to_light_blocks(raw_blocks: DataFrame) -> DataFrame:
    """Return the keys and normalised header of every fetched row."""
    return raw_blocks.select(
        "fetch_id",
        *BLOCK_NUMBER_KEYS,
        *lowercase_columns("block_hash", "parent_hash"),
        *header_fields()
    )


def to_typed_transactions(raw_blocks: DataFrame) -> DataFrame:
    """Explode and normalise the transactions of every fetched row, omitting access lists."""
    fields = transaction_fields(
        col("tx").getField, signature=as_decimal_text_in_batches
    )
    return (
        explode_transactions(raw_blocks, "fetch_id")
        .select("fetch_id", "tx_position", *fields)
        .select(
            expr("* EXCEPT (access_list, max_priority_fee_per_gas, max_fee_per_gas)"),
            transaction_type_name(col("tx_type")).alias("type_name"),
            "max_priority_fee_per_gas",
            "max_fee_per_gas",
        )
    )


def to_typed_logs(raw_logs: DataFrame) -> DataFrame:
    """Normalise each distinct log delivery. Pending logs, which have no block yet, are dropped."""
    deliveries = raw_logs.filter("block_hash IS NOT NULL").drop(
        "job_id", "round_no", "endpoint_id", "fetched_at"
    )
    return deliveries.distinct().select("log_id", "chain_id", *log_fields())


def explode_access_list_keys(raw_blocks: DataFrame) -> DataFrame:
    """Return one row per storage key declared by a current transaction. Items without keys get `key_position` -1."""
    item_keys = [*BLOCK_NUMBER_KEYS, "tx_position", "item_position"]
    return (
        get_current_transactions(raw_blocks, "tx_hash", "access_list")
        .select("*", posexplode("access_list").alias("item_position", "item"))
        .select(
            "*",
            "item.address",
            posexplode_outer("item.storage_keys").alias("key_position", "storage_key"),
        )
        .select(
            *item_keys,
            "key_position",
            *lowercase_columns("tx_hash", "address", "storage_key")
        )
        .fillna(-1, "key_position")
    )


def build_transaction_lookup(raw_blocks: DataFrame) -> DataFrame:
    """Return the latest fetched record per chain and transaction hash, with its copy and distinct block counts."""
    fields = project_transaction_fields(
        "tx_hash", "from_address", "to_address", "tx_value"
    )
    blocks = raw_blocks.select(
        "fetch_id", *BLOCK_NUMBER_KEYS, *lowercase_columns("block_hash"), fields
    )
    tx_record = struct("fetch_id", "tx_position", "block_number", "block_hash", "tx")
    return (
        explode_transactions(blocks, "fetch_id", *BLOCK_NUMBER_KEYS, "block_hash")
        .filter("tx.tx_hash IS NOT NULL")
        .groupBy("chain_id", lower("tx.tx_hash").alias("tx_hash"))
        .agg(
            F.max(tx_record).alias("last"),
            count("*").alias("copies"),
            count_distinct("block_hash").alias("blocks"),
        )
        .select(
            "chain_id",
            "tx_hash",
            "last.fetch_id",
            "last.block_number",
            "last.block_hash",
            "last.tx_position",
            lower("last.tx.from_address").alias("from_address"),
            lower("last.tx.to_address").alias("to_address"),
            as_decimal_text(col("last.tx.tx_value")).alias("tx_value"),
            "copies",
            col("blocks").alias("block_versions"),
        )
    )
