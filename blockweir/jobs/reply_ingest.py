"""Ingest JSON batch replies into the block table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, struct, when

from blockweir.blocks.assemble import full_blocks, with_payload
from blockweir.blocks.normalize import ZERO_HASH, log_fields
from blockweir.functions.common import collect_sorted_list
from blockweir.functions.quantities import as_bigint
from blockweir.operators.keyed import latest
from blockweir.operators.running import with_row_numbers
from blockweir.sinks.block_table import BlockTable
from blockweir.sinks.table import Table
from blockweir.sources.replies import (
    decode_replies,
    get_failed_replies,
    explode_reply_items,
)
from blockweir.workspace import materialize, temporary_steps

_RANGE_KEYS = ["job_id", "first_block", "last_block"]
_ITEM_KEYS = ["reply_id", "item_no"]


@temporary_steps()
def ingest_replies(replies: DataFrame, table: BlockTable, report_folder: str) -> None:
    """Publish every range that has usable replies for both blocks and logs, using the latest of each.

    Replies already in the table are skipped, so reruns are idempotent. Problems are reported in three tables under
    `report_folder`: `quarantine` (unusable replies), `refetch` (ranges missing a usable reply) and
    `broken_links` (blocks whose parent hash does not match the job's previous block).
    """
    decoded = decode_replies(replies)
    ranges = materialize(_get_latest_usable_replies(decoded))
    reply_pairs = ranges.dropna(subset=["reply_id", "logs_reply_id"]).select(
        "reply_id", "logs_reply_id"
    )
    blocks = extract_reply_blocks(
        decoded.join(reply_pairs, "reply_id", "left_semi"),
        "reply_id",
        "job_id",
        "chain_id",
    )

    # source_id is a fetch ID for rows built from landed rounds, and a reply ID when round_no is null.
    ingested_ids = (
        table.read()
        .filter("round_no IS NULL")
        .selectExpr("source_id AS reply_id")
        .distinct()
    )
    new_keys = blocks.select(*_ITEM_KEYS, "block_number").join(
        ingested_ids, "reply_id", "left_anti"
    )
    publish_reply_blocks(
        table,
        decoded,
        reply_pairs,
        with_row_numbers(new_keys, ["reply_id", "block_number", "item_no"], "position"),
    )

    range_status = ranges.selectExpr(
        *_RANGE_KEYS,
        "reply_id IS NULL AS lacks_blocks",
        "logs_reply_id IS NULL AS lacks_logs",
    )
    reports = {
        "quarantine": get_failed_replies(decoded),
        "refetch": range_status.filter("lacks_blocks OR lacks_logs"),
        "broken_links": _find_broken_links(blocks),
    }
    for name, report in reports.items():
        Table(table.spark, f"{report_folder}/{name}").replace(report)


def publish_reply_blocks(
    table: BlockTable,
    decoded: DataFrame,
    reply_pairs: DataFrame,
    selected_blocks: DataFrame,
) -> None:
    """Publish `selected_blocks` in one commit. Each is identified by `reply_id` and `item_no` and has a `position`.

    `reply_pairs` maps each `reply_id` to the `logs_reply_id` that supplies the logs for its blocks.
    """
    if not selected_blocks.isEmpty():
        blocks = extract_reply_blocks(decoded, "reply_id", "job_id", "chain_id").join(
            selected_blocks.select(*_ITEM_KEYS, "position"), _ITEM_KEYS
        )
        logs = extract_reply_logs(
            decoded, reply_pairs.join(selected_blocks, "reply_id", "left_semi")
        )
        assembled_blocks = full_blocks(blocks, logs, "position", "job_id", "reply_id")
        table.publish(
            with_payload(assembled_blocks).withColumnRenamed("reply_id", "source_id")
        )


def extract_reply_blocks(decoded: DataFrame, *columns: str) -> DataFrame:
    """Extract blocks with typed keys from decoded replies. A pending block's missing keys default to zero."""
    hashes = {
        name: coalesce(lower(name), lit(ZERO_HASH))
        for name in ("block_hash", "parent_hash")
    }
    block_number = coalesce(as_bigint(col("block_number")), lit(0))
    return explode_reply_items(decoded, "blocks", *columns).withColumns(
        {"block_number": block_number, **hashes}
    )


def _get_latest_usable_replies(decoded: DataFrame) -> DataFrame:
    def latest_reply_id(method: str) -> Column:
        return F.max(
            when(
                (col("rpc_method") == method) & (col("outcome") == "OK"),
                col("reply_id"),
            )
        )

    return decoded.groupBy(*_RANGE_KEYS).agg(
        latest_reply_id("get_blocks").alias("reply_id"),
        latest_reply_id("get_logs").alias("logs_reply_id"),
    )


def extract_reply_logs(decoded: DataFrame, reply_pairs: DataFrame) -> DataFrame:
    """Collect the logs from each range's logs reply, grouped by blocks reply ID and block hash."""
    log_replies = decoded.selectExpr("reply_id AS logs_reply_id", "logs").join(
        reply_pairs, "logs_reply_id"
    )
    return (
        explode_reply_items(log_replies, "logs", "reply_id")
        .filter("block_hash IS NOT NULL")
        .select(*_ITEM_KEYS, struct(log_fields()).alias("log"))
        .groupBy("reply_id", "log.block_hash")
        .agg(collect_sorted_list("log", by=["log.log_index", "item_no"]).alias("logs"))
    )


def _find_broken_links(blocks: DataFrame) -> DataFrame:
    block_keys = ["job_id", "block_number"]
    versions = blocks.select(
        *block_keys, "block_hash", "parent_hash", struct(_ITEM_KEYS).alias("item")
    )
    latest_blocks = latest(versions, block_keys, "item")
    parents = latest_blocks.selectExpr(
        "job_id",
        "try_add(block_number, 1) AS block_number",
        "block_hash AS previous_hash",
    )
    broken_links = latest_blocks.join(parents, block_keys).filter(
        "parent_hash <> previous_hash"
    )
    return broken_links.select(
        *block_keys, "item.reply_id", "parent_hash", "previous_hash"
    )
