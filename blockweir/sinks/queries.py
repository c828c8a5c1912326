"""Table maintenance and checkpoint jobs that run on a directory of input tables."""

import math
import time
import uuid
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, input_file_name, lit

from blockweir.blocks.selection import get_latest_job_blocks
from blockweir.functions.common import lowercase_columns
from blockweir.operators.keyed import join_lookup
from blockweir.sinks.block_table import BlockTable, summarize_partitions
from blockweir.sinks.checkpoints import (
    Checkpoints,
    to_resume_points,
    build_checkpoints,
    parse_resume_points,
)
from blockweir.sinks.maintenance import (
    HISTORY_RETENTION,
    compact,
    expire,
    file_statistics,
    extract_data_folder,
)
from blockweir.sinks.named_table import CatalogBlockTable
from blockweir.sinks.recovery import recover_checkpoints
from blockweir.sinks.snapshot import export_snapshot, read_snapshot
from blockweir.sinks.table import Table
from blockweir.sources.tables import read_table, read_tables
from blockweir.workspace import new_folder


def save_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint each job's latest fetched blocks and return the saved checkpoints as resume points."""
    jobs, raw_blocks = read_tables(spark, data_dir, "ingest_jobs", "raw_blocks")
    store = Checkpoints(spark, new_folder(spark, "checkpoints"))
    store.save(build_checkpoints(get_latest_job_blocks(raw_blocks), jobs))
    return to_resume_points(store.read())


def compact_published_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published blocks in several appends, compact the table, and return per-partition statistics."""
    table = _build_table_from_appends(spark, data_dir)

    def count_files(alias: str) -> DataFrame:
        partition = col("partition").cast("bigint").alias("block_partition")
        return (
            file_statistics(table).groupBy(partition).agg(F.sum("files").alias(alias))
        )

    counts_before = count_files("files_before")
    compact(table)
    file_counts = counts_before.join(count_files("files_after"), "block_partition")
    return summarize_partitions(table.read()).join(file_counts, "block_partition")


def expire_table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and compact the published blocks, then run expiration as if both retention periods had elapsed.

    Returns the persisted report: the outcome for each commit and data folder, with its live row count.
    """
    table = _build_table_from_appends(spark, data_dir)
    report_table = Table(spark, new_folder(spark, "expiry-report"))
    compact(table)
    report_table.replace(
        expire(table, now=time.time() + HISTORY_RETENTION.total_seconds())
    )
    report = report_table.read()
    source_paths = table.read().select(
        concat(lit("data/"), extract_data_folder(input_file_name())).alias("path")
    )
    live_row_counts = source_paths.groupBy("path").agg(count("*").alias("live_rows"))
    return report.join(live_row_counts, "path", "left").fillna(0, "live_rows")


def snapshot_block_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a compacted block table as plain Parquet and read it back, with payload sizes and checksums."""
    table = _build_table_from_appends(spark, data_dir)
    folder = new_folder(spark, "snapshot")
    compact(table)
    export_snapshot(table, folder)
    return read_snapshot(spark, folder).selectExpr(
        *table.read().drop("block_data", "source_id", "round_no").columns,
        "bigint(octet_length(block_data)) AS payload_bytes",
        "sha2(block_data, 256) AS payload_sha256",
    )


def query_block_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a block table in the catalog, append to it, and query the requested ranges with Spark SQL."""
    published, requests = read_tables(
        spark, data_dir, "published_blocks", "read_requests"
    )
    folder = new_folder(spark, "catalog")
    table = BlockTable(spark, f"{folder}/blocks")
    catalog_table = CatalogBlockTable(
        spark, f"blocks_{uuid.uuid4().hex}", f"{folder}/snapshot"
    )
    for batch_df in _split_by_publish_seq(published, 2):
        table.append(batch_df)
        catalog_table.sync(table)
    ranges = requests.filter("kind = 'range'")
    counts = list(catalog_table.partitions_opened(ranges))
    Table(spark, f"{folder}/report").replace(
        spark.sql("SELECT ? AS partitions_opened, ? AS partitions", counts)
    )
    return catalog_table.range_contents(ranges)


def recover_job_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each job's checkpoint from the block table and return the resume points with a `changed` flag."""
    jobs, published, raw_blocks, resume_points = read_tables(
        spark,
        data_dir,
        "ingest_jobs",
        "published_blocks",
        "raw_blocks",
        "resume_points",
    )
    store = Checkpoints(spark, new_folder(spark, "checkpoints"))
    store.save(build_checkpoints(parse_resume_points(resume_points), jobs))
    recovery_report = recover_checkpoints(store, jobs, published, raw_blocks)
    previous_points = resume_points.select(
        "job_id", "block_number", *lowercase_columns("hash_pair")
    ).distinct()
    return (
        join_lookup(
            to_resume_points(store.read()),
            recovery_report.select("job_id", "fork_block"),
            "job_id",
        )
        .join(
            previous_points.withColumn("changed", lit(False)),
            previous_points.columns,
            "left",
        )
        .fillna(True, "changed")
    )


def _build_table_from_appends(spark: SparkSession, data_dir: str) -> BlockTable:
    """Load all published blocks into a new table in three appends, ordered by `publish_seq`."""
    table = BlockTable(spark, new_folder(spark, "blocks"))
    for batch_df in _split_by_publish_seq(
        read_table(spark, data_dir, "published_blocks"), 3
    ):
        table.append(batch_df)
    return table


def _split_by_publish_seq(published: DataFrame, num_splits: int) -> Iterator[DataFrame]:
    boundaries = published.approxQuantile(
        "publish_seq", [i / num_splits for i in range(1, num_splits)], 0.01
    )
    for lower, upper in pairwise([-math.inf, *boundaries, math.inf]):
        yield published.filter(
            (col("publish_seq") > lower) & (col("publish_seq") <= upper)
        )
