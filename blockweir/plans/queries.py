"""Download, endpoint and message planning queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockweir.plans import downloads, endpoints
from blockweir.plans.pacing import pace_groups
from blockweir.plans.packing import GroupLimits, pack_groups
from blockweir.sinks.checkpoints import saved_bounds
from blockweir.sources.tables import read_table, read_tables
from blockweir.workspace import new_folder

LARGE_MESSAGES = GroupLimits(max_bytes=10_000_000, max_rows=1000)
SMALL_MESSAGES = GroupLimits(max_bytes=65_536, max_rows=20)


def job_launch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's resume block, end block and next action."""
    jobs, resume_points, raw_blocks = read_tables(
        spark, data_dir, "ingest_jobs", "resume_points", "raw_blocks"
    )
    chain_heads = raw_blocks.groupBy("chain_id").agg(
        F.max("block_number").alias("latest_block")
    )
    return downloads.build_launch_plan(jobs, saved_bounds(resume_points), chain_heads)


def plan_download_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each bounded job's remaining blocks into download ranges, grouped into rounds."""
    jobs, resume_points = read_tables(spark, data_dir, "ingest_jobs", "resume_points")
    return downloads.download_ranges(jobs, saved_bounds(resume_points))


def missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges missing from the block table per bounded job, with counts of blocks already fetched."""
    return downloads.find_missing_ranges(
        *read_tables(spark, data_dir, "ingest_jobs", "published_blocks", "raw_blocks")
    )


def memory_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's memory requirement from its settings and the largest block in its range."""
    return downloads.estimate_job_memory(
        *read_tables(spark, data_dir, "ingest_jobs", "published_blocks")
    )


def endpoint_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each job's endpoints, write the pools and rejected jobs, and return the results per endpoint."""
    return endpoints.admit_jobs(
        read_table(spark, data_dir, "endpoint_probes"), new_folder(spark, "admission")
    )


def assign_calls_to_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each call to an endpoint using both classic and interleaved weighted round-robin."""
    return endpoints.assign_calls(
        *read_tables(spark, data_dir, "rpc_calls", "ingest_jobs", "rpc_endpoints")
    )


def pack_publish_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack published blocks into groups under both the large and small message limits."""
    return pack_groups(
        read_table(spark, data_dir, "published_blocks"),
        [LARGE_MESSAGES, SMALL_MESSAGES],
    )


def pace_publish_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute send times under a per-chain rate limit of 1 MB/s for large messages and 1 kB/s for small ones."""
    published = read_table(spark, data_dir, "published_blocks")
    return pace_groups(published, LARGE_MESSAGES, 1_000_000).union(
        pace_groups(published, SMALL_MESSAGES, 1000)
    )
