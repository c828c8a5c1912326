"""Decode JSON-RPC batch replies into raw block and log rows. Each reply succeeds or fails as a whole."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    get,
    is_variant_null,
    isnotnull,
    lit,
    parse_json,
    posexplode,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from blockweir.functions.common import is_true
from blockweir.functions.labels import rpc_error_class
from blockweir.session import session_settings
from blockweir.sinks.table import Table
from blockweir.sources.tables import (
    RAW_HEADER_FIELDS,
    RAW_LOG_FIELDS,
    RAW_TRANSACTION,
    SCHEMAS,
)
from blockweir.workspace import materialize

# The JSON keys of the public Ethereum RPC interface, in the same order as the raw columns they are cast to.
_JSON_TRANSACTION = """struct<
    hash string, nonce string, blockHash string, blockNumber string, transactionIndex string,
    `from` string, `to` string, value string, gasPrice string, gas string, input string,
    v string, r string, s string, type string,
    accessList array<struct<address string, storageKeys array<string>>>,
    maxPriorityFeePerGas string, maxFeePerGas string>"""
_JSON_BLOCK = f"""struct<
    number string, hash string, parentHash string,
    miner string, stateRoot string, transactionsRoot string, receiptsRoot string, gasUsed string,
    gasLimit string, extraData string, logsBloom string, timestamp string, difficulty string,
    totalDifficulty string, sealFields array<string>, size string, baseFeePerGas string,
    nonce string, transactions array<{_JSON_TRANSACTION}>>"""
_JSON_LOG = """struct<
    address string, topics array<string>, data string, blockHash string, blockNumber string,
    transactionHash string, transactionIndex string, logIndex string, transactionLogIndex string,
    logType string, removed boolean>"""

_RAW_BLOCK = f"""struct<
    block_number string, block_hash string, parent_hash string,
    {RAW_HEADER_FIELDS}, transactions array<{RAW_TRANSACTION}>>"""
_RAW_LOG = f"struct<{RAW_LOG_FIELDS}>"

# Only a JSON object can be cast to a struct, so this cast detects objects without converting their fields.
_ANY_OBJECT = "struct<no_such_key int>"

REPLY_KEYS = ["reply_id", "job_id", "chain_id", "first_block", "last_block"]

# Keep the last value of a duplicate key, as most JSON parsers do.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_LANDING_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def land_replies(replies: DataFrame, folder: str) -> None:
    """Append replies to a landing directory as JSON Lines, as a fetcher would."""
    replies.write.options(**_LANDING_OPTIONS).json(folder, mode="append")


def read_landed_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Read replies from a landing directory. `reply_text` is not validated, but a malformed line fails the read."""
    return (
        spark.read.schema(SCHEMAS["rpc_replies"])
        .options(**_LANDING_OPTIONS)
        .json(folder, mode="FAILFAST")
    )


def decode_replies(
    replies: DataFrame,
    strict: bool = False,
    accept_missing: bool = False,
    keep: bool = False,
) -> DataFrame:
    """Parse each reply once and materialize it with its `outcome` and, if that is OK, its `blocks` or `logs`.

    The outcome is Serialization if the text is not a single JSON array of objects. Otherwise the first failing
    element determines it: that element's error class, or DataNotFound if its result is not an object or array. With
    `accept_missing`, such results are skipped instead, which is useful for blocks that may not be mined yet.
    Only failed replies keep their text. With `strict`, a failed reply raises ValueError. For `keep`, see `materialize`.
    """

    def is_failure(check: Column) -> Column:
        return (
            check["has_error"]
            if accept_missing
            else check["has_error"] | check["items"].isNull()
        )

    failure = col("failure")
    outcome = (
        when(~is_true(forall("elements", isnotnull)), "Serialization")
        .when(failure.isNull(), "OK")
        .when(failure["has_error"], rpc_error_class(failure["code"]))
        .otherwise("DataNotFound")
    )
    is_ok = col("outcome") == "OK"
    has_logs = col("rpc_method") == "get_logs"
    item_count = aggregate(
        array_compact("checks.items"), lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    with session_settings(replies.sparkSession, JSON_SETTINGS):
        decoded = materialize(
            replies.withColumn("elements", parse_reply_elements(col("reply_text")))
            .withColumn("checks", transform("elements", _check))
            .withColumn("failure", get(F.filter("checks", is_failure), 0))
            .withColumn("outcome", outcome)
            .select(
                *replies.drop("reply_text").columns,
                "outcome",
                when(col("outcome") != "Serialization", failure["code"]).alias(
                    "error_code"
                ),
                when(is_ok, item_count).alias("item_count"),
                when(
                    is_ok & ~has_logs, _extract_result_objects(_JSON_BLOCK, _RAW_BLOCK)
                ).alias("blocks"),
                when(
                    is_ok & has_logs, _extract_result_objects(_JSON_LOG, _RAW_LOG)
                ).alias("logs"),
                when(~is_ok, col("reply_text")).alias("reply_text"),
            ),
            keep=keep,
        )
    if strict and (
        failed_reply := decoded.filter(~is_ok).select("reply_id", "outcome").first()
    ):
        raise ValueError(
            f"reply {failed_reply.reply_id} failed with {failed_reply.outcome}"
        )
    return decoded


def parse_reply_elements(text: Column) -> Column:
    """Parse a reply into its elements, or null if the text is not exactly one array. Non-object elements become null.

    Spark's parser ignores trailing content after the first JSON value. To detect it, the text is wrapped in an array
    and followed by its checksum, which is parsed as the second item only if there is no trailing content.
    """
    checksum = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    )

    def unwrap(parsed: Column) -> Column:
        elements = try_variant_get(
            parsed, "$[0]", "array<struct<id variant, error variant, result variant>>"
        )
        return when(try_variant_get(parsed, "$[1]", "bigint") == checksum, elements)

    return transform(array(wrapped), unwrap)[0]


def _check(element: Column) -> Column:
    error = element["error"]
    result = element["result"]
    code = try_variant_get(error, "$.code", "variant")
    array_size = F.array_size(try_variant_get(result, "$", f"array<{_ANY_OBJECT}>"))
    object_count = when(try_variant_get(result, "$", _ANY_OBJECT).isNotNull(), 1)
    return struct(
        (error.isNotNull() & ~is_variant_null(error)).alias("has_error"),
        when(schema_of_variant(code) == "BIGINT", code.cast("bigint")).alias("code"),
        coalesce(array_size, object_count).alias("items"),
    )


def _extract_result_objects(json_type: str, raw_type: str) -> Column:
    def extract_objects(element: Column) -> Column:
        singleton_array = array(try_variant_get(element["result"], "$", json_type))
        return coalesce(
            try_variant_get(element["result"], "$", f"array<{json_type}>"),
            singleton_array,
        )

    return array_compact(flatten(transform("elements", extract_objects))).cast(
        f"array<{raw_type}>"
    )


def parse_block(text: Column | str) -> Column:
    """Parse one block's JSON into a struct of its raw fields."""
    return try_variant_get(parse_json(text), "$", _JSON_BLOCK).cast(_RAW_BLOCK)


def parse_logs(text: Column | str) -> Column:
    """Parse a JSON array of logs into structs of their raw fields."""
    return try_variant_get(parse_json(text), "$", f"array<{_JSON_LOG}>").cast(
        f"array<{_RAW_LOG}>"
    )


def explode_reply_items(decoded: DataFrame, items_col: str, *columns: str) -> DataFrame:
    """Explode `blocks` or `logs` into one row per item, with the reply's `columns`, `item_no` and the raw fields."""
    return decoded.select(
        *columns, posexplode(items_col).alias("item_no", "item")
    ).select(*columns, "item_no", "item.*")


def get_failed_replies(decoded: DataFrame) -> DataFrame:
    """Return the replies to quarantine, with their failure reason and original text."""
    return decoded.filter("outcome <> 'OK'").drop("item_count", "blocks", "logs")


def write_decoded_replies(decoded: DataFrame, folder: str) -> None:
    """Write the `blocks`, `logs` and `quarantine` tables under `folder`, overwriting any previous output."""
    spark = decoded.sparkSession
    for items_col in ("blocks", "logs"):
        Table(spark, f"{folder}/{items_col}").replace(
            explode_reply_items(decoded, items_col, *REPLY_KEYS)
        )
    Table(spark, f"{folder}/quarantine").replace(get_failed_replies(decoded))
