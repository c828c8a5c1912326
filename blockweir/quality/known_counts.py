"""Completeness checks against external reference counts: transactions per block and logs per transaction.

An empty or truncated list looks valid on its own and can only be detected by comparing it with a known count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    min_by,
)

from blockweir.blocks.selection import BLOCK_NUMBER_KEYS, get_canonical_rows
from blockweir.functions.common import lowercase_columns, or_zero
from blockweir.functions.decoding import LIST_LENGTHS, decode_message
from blockweir.functions.messages import EVM_BLOCK
from blockweir.operators.keyed import join_lookup, latest
from blockweir.operators.ranges import join_points
from blockweir.sinks.table import Table
from blockweir.sources.answers import validate_answers
from blockweir.workspace import materialize

_ENDPOINT_KEY = ["job_id", "endpoint_id"]


def get_latest_known_counts(known_counts: DataFrame) -> DataFrame:
    """Return the latest known count for each block and transaction, with lowercased hashes."""
    entries = known_counts.select(
        "known_id",
        *BLOCK_NUMBER_KEYS,
        *lowercase_columns("block_hash", "tx_hash"),
        "expected_count",
    )
    return latest(entries, [*BLOCK_NUMBER_KEYS, "block_hash", "tx_hash"], "known_id")


def spot_check(published: DataFrame, known_counts: DataFrame) -> DataFrame:
    """Compare each known count with the canonical row for its block number, decoding only those rows' payloads.

    The status is UNPUBLISHED, OTHER_VERSION or UNREADABLE when `found_count` is null, otherwise MISMATCH or MATCH.
    """
    known_counts = materialize(get_latest_known_counts(known_counts))
    candidates = join_lookup(
        published,
        known_counts.select(BLOCK_NUMBER_KEYS).distinct(),
        BLOCK_NUMBER_KEYS,
        "left_semi",
    )
    canonical_seqs = materialize(get_canonical_rows(candidates).select("publish_seq"))
    decoded_block = decode_message(
        "block_data", EVM_BLOCK, ["logs.tx_hash"], LIST_LENGTHS
    )
    blocks = materialize(
        published.join(canonical_seqs, "publish_seq", "left_semi")
        .withColumn("block", decoded_block)
        .selectExpr(
            *BLOCK_NUMBER_KEYS,
            "lower(hash) AS hash",
            "block.tx_count",
            "block.logs.tx_hash AS logged_by",
        )
    )
    logs = blocks.select(*BLOCK_NUMBER_KEYS, explode("logged_by").alias("tx_hash"))
    log_counts = logs.groupBy(*BLOCK_NUMBER_KEYS, *lowercase_columns("tx_hash")).count()
    count_sql = "if(hash = block_hash AND tx_count IS NOT NULL, if(tx_hash IS NULL, tx_count, coalesce(count, 0)), NULL)"
    joined = join_lookup(
        join_lookup(known_counts, blocks.drop("logged_by"), BLOCK_NUMBER_KEYS),
        log_counts,
        [*BLOCK_NUMBER_KEYS, "tx_hash"],
    )
    return joined.withColumn("found_count", expr(count_sql)).selectExpr(
        "known_id",
        *BLOCK_NUMBER_KEYS,
        "expected_count",
        "found_count",
        """CASE WHEN hash IS NULL THEN 'UNPUBLISHED'
                WHEN hash <> block_hash THEN 'OTHER_VERSION'
                WHEN found_count IS NULL THEN 'UNREADABLE'
                WHEN found_count <> expected_count THEN 'MISMATCH'
                ELSE 'MATCH' END AS status""",
    )


def check_answers(responses: DataFrame, known_counts: DataFrame) -> DataFrame:
    """Check each endpoint's first response to a request against the known counts in its range, ignoring retries.

    `answered` is true if the response is valid, and `deviates` if it is valid but `served_count` is not the expected count.
    A transaction count is null if the response has a different block at that number. Only responses with a check are parsed.
    """
    request_keys = [*_ENDPOINT_KEY, "rpc_method", "first_block", "last_block"]
    probes = responses.groupBy(request_keys).agg(
        F.min("answer_id").alias("answer_id"),
        min_by("chain_id", "answer_id").alias("chain_id"),
    )
    # Log counts are keyed by transaction hash, and transaction counts by block number.
    expected = get_latest_known_counts(known_counts).selectExpr(
        "*",
        "if(tx_hash IS NULL, 'get_blocks', 'get_logs') AS rpc_method",
        "coalesce(tx_hash, string(block_number)) AS item",
    )
    bounds = col("first_block"), col("last_block")
    checks = materialize(
        join_points(
            probes, *bounds, expected, "block_number", ["chain_id", "rpc_method"]
        ).drop(*bounds)
    )

    responses_to_check = responses.join(
        checks.select("answer_id").distinct(), "answer_id", "left_semi"
    )
    validated = validate_answers(responses_to_check, "answer_id", "results")
    results = validated.filter("is_good").select("answer_id", inline("results"))
    item_keys = ["answer_id", "block_hash", "item"]
    blocks = results.selectExpr("answer_id", "hash", "string(number)", "tx_count").toDF(
        *item_keys, "served"
    )
    logs = results.select("answer_id", inline("logs"))
    items = blocks.union(
        logs.select(
            "answer_id", *lowercase_columns("blockHash", "transactionHash"), lit(1)
        )
    )
    served_counts = items.groupBy(item_keys).agg(F.sum("served").alias("served"))
    check_results = join_lookup(
        checks, validated.selectExpr("answer_id", "is_good AS answered"), "answer_id"
    )
    return (
        join_lookup(check_results, served_counts, item_keys)
        .withColumn(
            "served_count",
            expr("if(answered AND tx_hash IS NOT NULL, coalesce(served, 0), served)"),
        )
        .withColumn(
            "deviates",
            expr("answered AND served_count IS DISTINCT FROM expected_count"),
        )
        .drop("item", "served")
    )


def admit_endpoints(
    responses: DataFrame, known_counts: DataFrame, output_dir: str
) -> DataFrame:
    """Summarize checks per job and endpoint. An endpoint is `admitted` if it has no unanswered checks or deviations.

    Writes the `deviations` and `admitted` tables under `output_dir`. To filter a job's endpoints, semi-join with `admitted`.
    """
    checks = materialize(check_answers(responses, known_counts))
    totals = checks.groupBy(_ENDPOINT_KEY).agg(
        count("*").alias("checks"),
        count_if(~col("answered")).alias("unanswered"),
        count_if("deviates").alias("deviations"),
    )
    endpoint_stats = (
        responses.select(_ENDPOINT_KEY).distinct().join(totals, _ENDPOINT_KEY, "left")
    )
    endpoint_stats = endpoint_stats.select(
        *_ENDPOINT_KEY, *map(or_zero, ["checks", "unanswered", "deviations"])
    )
    admissions = materialize(
        endpoint_stats.withColumn("admitted", expr("unanswered + deviations = 0"))
    )
    Table(responses.sparkSession, f"{output_dir}/deviations").replace(
        checks.filter("deviates").drop("answered", "deviates")
    )
    Table(responses.sparkSession, f"{output_dir}/admitted").replace(
        admissions.filter("admitted").select(_ENDPOINT_KEY)
    )
    return admissions
