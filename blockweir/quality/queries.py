"""Entry points for running data quality audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from blockweir.quality import block_table, checkpoints, known_counts, logs
from blockweir.quality.quarantine import quarantine_malformed
from blockweir.quality.repairs import find_ranges_to_repair
from blockweir.quality.transactions import find_nonce_anomalies
from blockweir.sources.tables import read_table, read_tables
from blockweir.workspace import new_folder


def continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find block number gaps and broken parent links in the block table."""
    return block_table.find_chain_breaks(
        read_table(spark, data_dir, "published_blocks")
    )


def payload_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every payload, including corrupt ones, against the keys of its row."""
    return block_table.check_payload_keys(
        read_table(spark, data_dir, "published_blocks")
    )


def refetch_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-block transaction and log counts between published payloads and refetched data."""
    return block_table.reconcile_counts(
        *read_tables(spark, data_dir, "published_blocks", "raw_blocks", "raw_logs")
    )


def repair_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find block ranges that must be refetched because of faulty payloads or broken parent links."""
    return find_ranges_to_repair(
        *read_tables(spark, data_dir, "published_blocks", "raw_blocks", "raw_logs")
    )


def spot_check_block_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate canonical payloads against external reference counts."""
    return known_counts.spot_check(
        *read_tables(spark, data_dir, "published_blocks", "known_counts")
    )


def admit_endpoints_by_known_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each job's endpoints and admit those whose initial responses match external reference counts."""
    responses, reference_counts = read_tables(
        spark, data_dir, "node_answers", "known_counts"
    )
    return known_counts.admit_endpoints(
        responses, reference_counts, new_folder(spark, "admission")
    )


def checkpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that saved checkpoints are internally consistent and match the block table."""
    return checkpoints.audit_checkpoints(
        *read_tables(spark, data_dir, "resume_points", "published_blocks")
    )


def checkpoint_membership_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each fetched block and its parent appear in the job's checkpoint."""
    return checkpoints.membership_flags(
        *read_tables(spark, data_dir, "raw_blocks", "resume_points")
    )


def logs_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log count for each current transaction."""
    return logs.transaction_log_counts(
        *read_tables(spark, data_dir, "raw_blocks", "raw_logs")
    )


def orphan_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logs with no matching fetched block or no matching transaction in their block."""
    return logs.find_orphan_logs(
        *read_tables(spark, data_dir, "raw_logs", "raw_blocks")
    )


def log_index_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing log index ranges for blocks with incomplete logs."""
    return logs.find_missing_log_indexes(read_table(spark, data_dir, "raw_logs"))


def endpoint_log_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect endpoints that silently drop logs by comparing the same transactions across endpoints."""
    return logs.audit_log_completeness(
        read_table(spark, data_dir, "raw_logs"), new_folder(spark, "short-transactions")
    )


def sender_nonce_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders whose nonce sequences indicate missing or duplicate transactions."""
    return find_nonce_anomalies(read_table(spark, data_dir, "raw_blocks"))


def quarantine_malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows with malformed quantities and return the malformed values."""
    return quarantine_malformed(
        *read_tables(spark, data_dir, "raw_blocks", "raw_logs"),
        new_folder(spark, "quarantine")
    )
