"""Mappings from codes in chain data and request logs to readable labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    regexp_replace,
    try_element_at,
    when,
)

# Names of known EVM chains, keyed by public chain ID.
CHAIN_NAMES = {
    1: "ethereum",
    10: "optimism",
    56: "bsc",
    137: "polygon",
    250: "fantom",
    42161: "arbitrum",
    43114: "avalanche",
}
UNKNOWN_CHAIN = "evm-unknown"

# Transaction envelope types.
TRANSACTION_TYPES = {0: "LEGACY", 1: "ACCESS_LIST", 2: "DYNAMIC_FEE"}

# Error classes for request failures that have no HTTP status or RPC code.
FAILURE_CLASSES = {
    "unreachable": "ServerUnavailable",
    "decoder": "Serialization",
    "invalid_response": "BadData",
    "not_found": "DataNotFound",
    "timeout": "Timeout",
}

# Endpoints with this URL prefix serve logs; all others serve blocks.
ARCHIVE_PREFIX = "archive:"
ARCHIVE, LIGHT = "Archive", "Light"


def _map_lookup(key: Column, mapping: dict) -> Column:
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), key
    )


def chain_name(chain_id: Column) -> Column:
    """Return the common name for a chain ID."""
    return coalesce(
        _map_lookup(chain_id.try_cast("int"), CHAIN_NAMES), lit(UNKNOWN_CHAIN)
    )


def transaction_type_name(tx_type: Column) -> Column:
    """Return the name for a transaction type code, or null if unknown."""
    return _map_lookup(tx_type, TRANSACTION_TYPES)


def transaction_type_code(name: Column) -> Column:
    """Return the code for a transaction type name, or null if unknown."""
    return _map_lookup(name, {label: code for code, label in TRANSACTION_TYPES.items()})


def endpoint_kind(url: Column) -> Column:
    """Return the node type (archive or light) for a configured URL."""
    return when(url.startswith(ARCHIVE_PREFIX), ARCHIVE).otherwise(LIGHT)


def endpoint_address(url: Column) -> Column:
    """Strip the archive prefix from a configured URL."""
    return regexp_replace(url, f"^{ARCHIVE_PREFIX}", "")


def kind_for_method(rpc_method: Column) -> Column:
    """Return the node type required by an RPC method."""
    return when(rpc_method == "get_logs", ARCHIVE).otherwise(LIGHT)


def rpc_error_class(code: Column) -> Column:
    """Map a JSON-RPC error code to its error class."""
    return when(code.between(-32601, -32000), "UnsupportedRequest").otherwise("Unknown")


def error_class(failure: Column, code: Column) -> Column:
    """Classify a failed request by its failure type and its HTTP status or RPC code."""
    http_class = (
        when(code == 429, "RateLimitExceeded")
        .when(code.between(403, 503), "ServerUnavailable")
        .when(code == 400, "UnsupportedRequest")
    )
    class_from_code = when(failure == "http", http_class).when(
        failure == "rpc", rpc_error_class(code)
    )
    return coalesce(
        class_from_code, _map_lookup(failure, FAILURE_CLASSES), lit("Unknown")
    )
