"""Batch jobs that run on a directory of input tables. Each writes new tables, then reads back and returns its result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from blockweir.blocks.payloads import with_payload_counts
from blockweir.blocks.selection import BLOCK_NUMBER_KEYS
from blockweir.chain.reads import get_requested_spans
from blockweir.jobs.backfill import backfill
from blockweir.jobs.download import Downloader
from blockweir.jobs.exports import export_logs, export_transactions
from blockweir.jobs.node_ingest import NodeIngest
from blockweir.jobs.node_table import NodeTable, summarize_blocks, calls_made
from blockweir.jobs.refresh import CanonicalTable, append_changed_blocks
from blockweir.jobs.repair import repair_payloads
from blockweir.jobs.reply_ingest import ingest_replies
from blockweir.operators.keyed import join_lookup
from blockweir.operators.running import over_earlier, row_count
from blockweir.sinks.block_table import BlockTable
from blockweir.sinks.table import Table
from blockweir.sources.answers import (
    FirstAnswerReplay,
    RoundRobinReplay,
    CooldownReplay,
)
from blockweir.sources.replies import (
    decode_replies,
    land_replies,
    read_landed_replies,
    write_decoded_replies,
)
from blockweir.sources.tables import read_table, read_tables
from blockweir.workspace import materialize, new_folder

_CONTENT_COLUMNS = ["block_partition", "hash", "parent_hash", "tx_count", "log_count"]


def backfill_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each bounded job's range into a new block table, stopping at the job's first chain break."""
    output_dir = new_folder(spark, "backfill")
    inputs = read_tables(spark, data_dir, "ingest_jobs", "raw_blocks", "raw_logs")
    backfill(*inputs, table_path=f"{output_dir}/blocks", state_folder=output_dir)
    written_blocks = with_payload_counts(
        BlockTable(spark, f"{output_dir}/blocks").read()
    )
    return written_blocks.select(
        "job_id", "block_number", "chain_id", *_CONTENT_COLUMNS
    )


def fetch_from_live_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded responses with endpoint rotation and cooldowns; return the response IDs for each range."""
    jobs, endpoints, responses = read_tables(
        spark, data_dir, "ingest_jobs", "rpc_endpoints", "node_answers"
    )
    downloader = Downloader(
        spark, new_folder(spark, "download"), CooldownReplay(responses, endpoints)
    )
    downloader.run(jobs)
    response_id_exprs = [
        "reply_id AS block_answer_id",
        "logs_reply_id AS log_answer_id",
    ]
    return downloader.ranges().selectExpr(
        "job_id", "first_block", "last_block", *response_id_exprs, "failed_attempts"
    )


def scan_nodes_as_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requested blocks directly from recorded node responses, fetching only the required ranges."""
    jobs, responses, requests = read_tables(
        spark, data_dir, "ingest_jobs", "node_answers", "read_requests"
    )
    table = NodeTable(jobs, FirstAnswerReplay(responses))
    output_dir = new_folder(spark, "node-scan")
    scanned_rows = materialize(table.read_spans(get_requested_spans(requests)))
    calls = materialize(calls_made(scanned_rows))
    full_scan_calls = (
        lit(table.calls_of_a_full_scan()).cast("bigint").alias("calls_without_filter")
    )
    Table(spark, f"{output_dir}/report").replace(
        calls.agg(count("*").alias("calls_made"), full_scan_calls)
    )
    Table(spark, f"{output_dir}/unanswered").replace(
        calls.filter("NOT answered").drop("answered")
    )
    return summarize_blocks(scanned_rows)


def ingest_from_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each job's recorded node responses into a new block table; return its rows with their response IDs."""
    jobs, responses = read_tables(spark, data_dir, "ingest_jobs", "node_answers")
    ingest = NodeIngest(
        spark, new_folder(spark, "node-ingest"), RoundRobinReplay(responses)
    )
    ingest.run(jobs)
    response_ids = (
        ingest.downloads.read()
        .selectExpr("reply_id AS source_id", "logs_reply_id")
        .distinct()
    )
    written_blocks = with_payload_counts(ingest.table.read()).drop("block_data")
    return join_lookup(written_blocks, response_ids, "source_id").selectExpr(
        "job_id",
        "block_number",
        *_CONTENT_COLUMNS[1:],
        "source_id AS block_answer_id",
        "logs_reply_id AS log_answer_id",
    )


def repair_block_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the faulty canonical blocks in a copy of the block table; return each block's repair outcome."""
    published, raw_blocks, raw_logs = read_tables(
        spark, data_dir, "published_blocks", "raw_blocks", "raw_logs"
    )
    output_dir = new_folder(spark, "repair")
    BlockTable(spark, f"{output_dir}/blocks").append(published)
    return repair_payloads(
        BlockTable(spark, f"{output_dir}/blocks"), raw_blocks, raw_logs, output_dir
    )


def decode_rpc_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the batch replies into tables of blocks, logs and failures; return each reply's outcome."""
    decoded = decode_replies(read_table(spark, data_dir, "rpc_replies"))
    write_decoded_replies(decoded, new_folder(spark, "decoded-replies"))
    return decoded.select(
        "reply_id", "rpc_method", "outcome", "error_code", "item_count"
    )


def ingest_json_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch replies to a landing directory as JSON, then ingest them into a new block table."""
    output_dir = new_folder(spark, "reply-ingest")
    land_replies(read_table(spark, data_dir, "rpc_replies"), f"{output_dir}/landing")
    table = BlockTable(spark, f"{output_dir}/blocks")
    ingest_replies(
        read_landed_replies(spark, f"{output_dir}/landing"), table, output_dir
    )
    reply_id = col("source_id").alias("reply_id")
    return with_payload_counts(table.read()).select(
        "job_id", "chain_id", reply_id, "block_number", *_CONTENT_COLUMNS
    )


def append_new_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new and changed blocks to a copy of the block table; return all rows with their version numbers."""
    published, raw_blocks, raw_logs = read_tables(
        spark, data_dir, "published_blocks", "raw_blocks", "raw_logs"
    )
    path = new_folder(spark, "blocks")
    BlockTable(spark, path).append(published)

    table = BlockTable(spark, path)
    previous_max_seq = table.last_seq()
    append_changed_blocks(table, raw_blocks, raw_logs)
    return over_earlier(
        table.read(), BLOCK_NUMBER_KEYS, ["publish_seq"], older=row_count()
    ).select(
        *BLOCK_NUMBER_KEYS,
        (col("older") + 1).alias("version_no"),
        "job_id",
        "block_partition",
        "hash",
        "parent_hash",
        (col("publish_seq") > previous_max_seq).alias("appended"),
        "publish_seq",
    )


def merge_canonical_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched blocks into a table with one version per block number; return each row with its merge action."""
    published, raw_blocks = read_tables(
        spark, data_dir, "published_blocks", "raw_blocks"
    )
    table = CanonicalTable(spark, new_folder(spark, "canonical"))
    table.rebuild(published)
    actions = table.merge_fetched(raw_blocks)
    return (
        table.read()
        .drop("block_partition")
        .join(actions, BLOCK_NUMBER_KEYS, "left")
        .fillna("KEPT", "action")
    )


def export_published_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the canonical chain's transactions from the payloads into a flat, partitioned table."""
    return export_transactions(
        read_table(spark, data_dir, "published_blocks"), new_folder(spark, "export")
    ).read()


def export_published_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the canonical chain's logs from the payloads into a flat, partitioned table."""
    return export_logs(
        read_table(spark, data_dir, "published_blocks"), new_folder(spark, "export")
    ).read()
