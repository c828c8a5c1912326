"""Plan the remaining download ranges for each job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    try_multiply,
    when,
)

from blockweir.blocks.selection import BLOCK_NUMBER_KEYS, filter_full_blocks
from blockweir.chain.canonical import FINALITY_DEPTH
from blockweir.functions.common import or_zero, job_size_setting
from blockweir.functions.quantities import div
from blockweir.operators.keyed import join_lookup
from blockweir.operators.ranges import NO_UPPER_BOUND, aggregate_points, overlaps
from blockweir.operators.running import lowest, over_later
from blockweir.workspace import materialize, task_count

JOB_DEFAULTS = {
    "start_block": 0,
    "batch_size": 5,
    "task_limit": 30,
    "reorg_threshold": FINALITY_DEPTH,
}

_RANGES_PER_ROW = 4096


def with_default_settings(jobs: DataFrame, **settings: int) -> DataFrame:
    """Add missing setting columns from `settings`, falling back to `JOB_DEFAULTS` and a null `stop_block`."""
    defaults = {"stop_block": None} | JOB_DEFAULTS | settings
    missing_cols = defaults.keys() - set(jobs.columns)
    return jobs.withColumns(
        {name: lit(defaults[name]).cast("bigint") for name in sorted(missing_cols)}
    )


def build_launch_plan(
    jobs: DataFrame, checkpoints: DataFrame, chains: DataFrame
) -> DataFrame:
    """Compute each job's resume block, end block and `action` from its `saved_head` and its chain's `latest_block`.

    The action is DOWNLOAD, WAIT (for new blocks), DONE, NO_HEAD (the chain height is unknown) or
    BAD_RESUME (the checkpoint precedes the job's start block, so it was written with different settings).
    """
    next_block = col("next_block")
    end_block = col("end_block")
    latest_block = col("latest_block")
    action = (
        when(col("start_block") > col("saved_head"), "BAD_RESUME")
        .when(latest_block.isNull(), "NO_HEAD")
        .when(next_block <= end_block, "DOWNLOAD")
        .when(col("stop_block") <= latest_block, "DONE")
        .otherwise("WAIT")
    )
    round_size = (
        least(
            end_block - next_block,
            job_size_setting("batch_size") * job_size_setting("task_limit") - 1,
        )
        + 1
    )
    return (
        join_lookup(jobs.join(checkpoints, "job_id", "left"), chains, "chain_id")
        .withColumn("next_block", coalesce(col("saved_head") + 1, "start_block"))
        .withColumn(
            "end_block",
            when(latest_block.isNotNull(), least("stop_block", latest_block)),
        )
        .withColumn("action", action)
        .withColumn(
            "round_blocks", when(col("action") == "DOWNLOAD", round_size).otherwise(0)
        )
        .select(
            "job_id",
            "chain_id",
            "saved_head",
            next_block,
            latest_block,
            end_block,
            "action",
            "round_blocks",
        )
    )


def split_into_ranges(spans: DataFrame) -> DataFrame:
    """Split each span from `next_block` to `end_block` into ranges of `batch_size` blocks.

    Adds a zero-based `range_no`, `range_start` and the exclusive `range_end`. A span may yield millions of ranges, so
    it is first split into chunks, which are repartitioned across tasks before being exploded.
    """
    batch_size = job_size_setting("batch_size")
    last_range_no = div(col("end_block") - col("next_block"), batch_size)
    start = col("next_block") + col("range_no") * batch_size
    chunk_end = least(col("_bundle") + (_RANGES_PER_ROW - 1), last_range_no)
    return (
        spans.filter("next_block <= end_block")
        .withColumn(
            "_bundle", explode(sequence(lit(0), last_range_no, lit(_RANGES_PER_ROW)))
        )
        .repartition(task_count(spans.sparkSession), "job_id", "_bundle")
        .withColumn("range_no", explode(sequence("_bundle", chunk_end)))
        .withColumns(
            {
                "range_start": start,
                "range_end": start + least(batch_size, col("end_block") - start + 1),
            }
        )
        .drop("_bundle")
    )


def download_ranges(jobs: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the remaining ranges of all bounded jobs, each with its round index and task index within that round."""
    spans = jobs.join(checkpoints, "job_id", "left").withColumns(
        {
            "next_block": coalesce(col("saved_head") + 1, "start_block"),
            "end_block": col("stop_block"),
        }
    )
    return split_into_ranges(spans).select(
        "job_id",
        "range_start",
        "range_end",
        div("range_no", job_size_setting("task_limit")).alias("round_index"),
        (col("range_no") % job_size_setting("task_limit")).alias("task_index"),
    )


def find_missing_ranges(
    jobs: DataFrame, published: DataFrame, raw_blocks: DataFrame
) -> DataFrame:
    """Find the block table's gaps within each bounded job's range and count the blocks already fetched for each gap.

    Job ranges and chain gaps are intersected as intervals, so block numbers are never enumerated.
    """
    job_ranges = jobs.selectExpr(
        "job_id", "chain_id", "start_block AS low", "stop_block AS high"
    ).filter("low <= high")
    # Add -1 as a sentinel so the gap before a chain's lowest block needs no special case.
    block_numbers = (
        published.select(BLOCK_NUMBER_KEYS)
        .union(job_ranges.select("chain_id", lit(-1)))
        .distinct()
    )
    gaps = materialize(
        over_later(
            block_numbers,
            ["chain_id"],
            ["block_number"],
            following=lowest("block_number"),
        )
        .withColumn("hole_end", coalesce(col("following") - 1, lit(NO_UPPER_BOUND)))
        .filter("block_number < hole_end")
        .selectExpr("chain_id", "block_number + 1 AS low", "hole_end AS high")
    )
    job_gaps = overlaps(job_ranges, gaps, ["chain_id"]).toDF(
        "job_id", "chain_id", "first_block", "last_block"
    )
    fetched = filter_full_blocks(raw_blocks).select(BLOCK_NUMBER_KEYS).distinct()
    first = col("first_block")
    last = col("last_block")
    return (
        aggregate_points(
            job_gaps,
            first,
            last,
            fetched,
            "block_number",
            ["chain_id"],
            fetched_blocks=(F.sum, lit(1)),
        )
        .select(
            "job_id",
            first,
            last,
            (last - first + 1).alias("missing_blocks"),
            or_zero("fetched_blocks"),
        )
        .withColumn("to_fetch", col("missing_blocks") - col("fetched_blocks"))
    )


def estimate_job_memory(jobs: DataFrame, published: DataFrame) -> DataFrame:
    """Estimate the memory each job needs to buffer two rounds, based on the largest block in its range."""
    block_sizes = published.select(
        *BLOCK_NUMBER_KEYS, octet_length("block_data").cast("bigint").alias("bytes")
    )
    job_stats = aggregate_points(
        jobs,
        col("start_block"),
        coalesce("stop_block", lit(NO_UPPER_BOUND)),
        block_sizes,
        "block_number",
        ["chain_id"],
        row_count=(F.sum, lit(1)),
        max_block_bytes=(F.max, "bytes"),
    )
    memory = try_multiply(
        job_size_setting("task_limit") * job_size_setting("batch_size"),
        col("max_block_bytes") * 2,
    )
    return job_stats.select(
        "job_id", or_zero("row_count"), "max_block_bytes", memory.alias("memory_bytes")
    )
