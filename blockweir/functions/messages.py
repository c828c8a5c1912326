"""Schemas of the proto3 messages stored as block payloads.

Fields are numbered from 1 in the order listed. Field names are not serialized, so they match the column names.
"""

from typing import NamedTuple

# A plain scalar is omitted when it is empty or zero; an optional one is omitted only when it is null.
PLAIN = "plain"
OPTIONAL = "optional"
REPEATED = "repeated"


class Field(NamedTuple):
    """A message field. `kind` is a protobuf scalar type or the layout of a nested message."""

    name: str
    kind: "str | Layout" = "string"
    rule: str = PLAIN

    @property
    def is_message(self) -> bool:
        return not isinstance(self.kind, str)


Layout = tuple[Field, ...]

HEADER = (
    Field("author"),
    Field("state_root"),
    Field("transactions_root"),
    Field("receipts_root"),
    Field("gas_used"),
    Field("gas_limit"),
    Field("extra_data"),
    Field("logs_bloom", rule=OPTIONAL),
    Field("block_timestamp"),
    Field("difficulty"),
    Field("total_difficulty"),
    Field("seal_fields", rule=REPEATED),
    Field("block_size", "uint64", OPTIONAL),
    Field("base_fee_per_gas", rule=OPTIONAL),
    Field("nonce"),
)

ACCESS_ITEM = (Field("address"), Field("storage_keys", rule=REPEATED))
ACCESS_LIST = (Field("item", ACCESS_ITEM, REPEATED),)

TRANSACTION = (
    Field("tx_hash"),
    Field("nonce", "uint64"),
    Field("block_hash", rule=OPTIONAL),
    Field("block_number", "uint64", OPTIONAL),
    Field("transaction_index", "uint64", OPTIONAL),
    Field("from_address"),
    Field("to_address", rule=OPTIONAL),
    Field("tx_value"),
    Field("gas_price", rule=OPTIONAL),
    Field("gas"),
    Field("tx_input"),
    Field("v", "uint64"),
    Field("r"),
    Field("s"),
    Field("tx_type", "int32", OPTIONAL),
    Field("access_list", ACCESS_LIST, OPTIONAL),
    Field("max_priority_fee_per_gas", rule=OPTIONAL),
    Field("max_fee_per_gas", rule=OPTIONAL),
)

LOG = (
    Field("address"),
    Field("topics", rule=REPEATED),
    Field("log_data"),
    Field("block_hash", rule=OPTIONAL),
    Field("block_number", "uint64", OPTIONAL),
    Field("tx_hash", rule=OPTIONAL),
    Field("transaction_index", "uint64", OPTIONAL),
    Field("log_index", "uint64", OPTIONAL),
    Field("transaction_log_index", "uint64", OPTIONAL),
    Field("log_type", rule=OPTIONAL),
    Field("removed", "bool", OPTIONAL),
)

EVM_BLOCK = (
    Field("chain_id", "uint64"),
    Field("block_hash"),
    Field("parent_hash"),
    Field("block_number", "uint64"),
    Field("header", HEADER),
    Field("transactions", TRANSACTION, REPEATED),
    Field("logs", LOG, REPEATED),
)

DEVNET_TRANSACTION = (
    Field("tx_hash"),
    Field("from_addr"),
    Field("to_addr"),
    Field("amount", "uint64"),
)

DEVNET_BLOCK = (
    Field("block_hash"),
    Field("parent_hash"),
    Field("block_number", "uint64"),
    Field("transactions", DEVNET_TRANSACTION, REPEATED),
)


def field_number(layout: Layout, name: str) -> int:
    """Return the protobuf field number of a top-level field."""
    return [field.name for field in layout].index(name) + 1
