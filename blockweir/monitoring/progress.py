"""Progress and throughput metrics for ingest jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_millis,
    unix_millis,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from blockweir.blocks.selection import BLOCK_HASH_KEYS, filter_full_blocks
from blockweir.chain.rounds import ROUND_KEYS
from blockweir.functions.common import lowercase_columns, or_zero
from blockweir.functions.quantities import as_epoch_seconds, utc_day
from blockweir.operators.keyed import join_lookup
from blockweir.operators.quantiles import exact_quantiles
from blockweir.operators.running import with_row_numbers
from blockweir.sources.tables import SCHEMAS
from blockweir.workspace import materialize

# Upper bounds of the default Prometheus histogram buckets, in milliseconds.
BUCKET_BOUNDS_MS = (5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000)


def range_downloads(calls: DataFrame) -> DataFrame:
    """Aggregate a request log into one row per downloaded range, timed from first attempt to last response."""
    ended_at = timestamp_millis(
        unix_millis("started_at") + coalesce("duration_ms", lit(0))
    )
    return (
        calls.filter("rpc_method IN ('get_blocks', 'get_logs')")
        .groupBy(*ROUND_KEYS, "first_block")
        .agg(
            F.max(col("first_block") + col("block_count") - 1).alias("last_block"),
            F.max(ended_at).alias("finished_at"),
            (unix_millis(F.max(ended_at)) - unix_millis(F.min("started_at"))).alias(
                "duration_ms"
            ),
        )
    )


def round_tasks(ranges: DataFrame, task_type: str, *aggregates: Column) -> DataFrame:
    """Build one task of the given type per round, spanning the round's block ranges."""
    block_bounds = F.min("first_block").alias("first_block"), F.max("last_block").alias(
        "last_block"
    )
    return ranges.groupBy(*ROUND_KEYS).agg(
        lit(task_type).alias("task_type"), *block_bounds, *aggregates
    )


def download_tasks(ranges: DataFrame) -> DataFrame:
    """Build a `single-task` row per timed range and a `group-task` row per round, with its max `chain_latest`."""
    finished_ms = unix_millis("finished_at")
    group_tasks = round_tasks(
        ranges,
        "group-task",
        F.max("chain_latest").alias("chain_latest"),
        F.max("finished_at").alias("finished_at"),
        (F.max(finished_ms) - F.min(finished_ms - col("duration_ms"))).alias(
            "duration_ms"
        ),
    )
    single_tasks = ranges.withColumn("task_type", lit("single-task")).select(
        group_tasks.drop("chain_latest").columns
    )
    return group_tasks.unionByName(single_tasks, allowMissingColumns=True)


def to_task_timings(tasks: DataFrame, first_id: int = 0) -> DataFrame:
    """Convert tasks to the `task_timings` schema, assigning IDs in completion order."""
    numbered = with_row_numbers(
        tasks, ["finished_at", *ROUND_KEYS, "task_type", "first_block"], "timing_id"
    )
    derived_cols = {
        "timing_id": col("timing_id") + first_id,
        "block_count": (col("last_block") - col("first_block") + 1).cast("int"),
    }
    return numbered.withColumns(derived_cols).select(
        StructType.fromDDL(SCHEMAS["task_timings"]).names
    )


def run_metrics(jobs: DataFrame, timings: DataFrame) -> DataFrame:
    """Compute counters and gauges per job. Gauges use the latest value, not the max, since a reorg can lower them."""

    def when_task_type(task_type: str, column: str) -> Column:
        return when(col("task_type") == task_type, col(column))

    deduplicated = timings.drop("first_block", "finished_at", "duration_ms").distinct()
    job_metrics = deduplicated.groupBy("job_id").agg(
        count_distinct("round_no").alias("rounds"),
        F.sum(when_task_type("single-task", "block_count")).alias("blocks_downloaded"),
        F.sum(when_task_type("publish", "block_count")).alias("blocks_published"),
        max_by("last_block", when_task_type("group-task", "timing_id")).alias(
            "last_downloaded_block"
        ),
        max_by("last_block", when_task_type("publish", "timing_id")).alias(
            "last_published_block"
        ),
        max_by("chain_latest", when(isnotnull("chain_latest"), col("timing_id"))).alias(
            "chain_latest_block"
        ),
    )
    return jobs.join(job_metrics, "job_id", "left").select(
        "job_id",
        "start_block",
        col("stop_block").alias("target_block"),
        *map(or_zero, ["rounds", "blocks_downloaded", "blocks_published"]),
        "last_downloaded_block",
        "last_published_block",
        "chain_latest_block",
    )


def task_histograms(timings: DataFrame) -> DataFrame:
    """Build a cumulative duration histogram per task type, counting the tasks that took at most `le` seconds."""
    duration = col("duration_ms")
    counts = {
        f"{bound / 1000:g}": count_if(duration <= bound) for bound in BUCKET_BOUNDS_MS
    } | {"+Inf": F.count("*")}
    buckets = array(
        *(
            struct(lit(le).alias("le"), count.alias("bucket_count"))
            for le, count in counts.items()
        )
    )
    return (
        timings.filter(duration.isNotNull())
        .select("timing_id", "task_type", duration)
        .distinct()
        .groupBy("task_type")
        .agg(
            buckets.alias("buckets"),
            F.count("*").alias("total_count"),
            F.sum(duration).alias("total_ms"),
        )
        .select("task_type", inline("buckets"), "total_count", "total_ms")
    )


def throughput_by_range_size(
    timings: DataFrame, jobs: DataFrame, task_contents: DataFrame
) -> DataFrame:
    """Compute mean task duration and throughput per chain and download range size.

    This serves as a load test based on real runs, for tuning `batch_size`. `covered_tasks` counts the tasks with both
    a transaction and a log count. Those two rates use only the covered tasks' duration and are null if there are none.
    """
    downloads = timings.filter("task_type = 'single-task' AND duration_ms > 0")
    tasks = downloads.selectExpr(
        "timing_id", "job_id", "block_count AS range_size", "duration_ms"
    ).distinct()
    tasks_with_counts = tasks.join(
        task_contents.dropna().distinct(), "timing_id", "left"
    )
    covered_ms = F.sum(when(isnotnull("tx_count"), col("duration_ms")))
    return (
        join_lookup(
            tasks_with_counts, jobs.select("job_id", "chain_id"), "job_id", "inner"
        )
        .groupBy("chain_id", "range_size")
        .agg(
            F.count("*").alias("task_count"),
            avg("duration_ms").alias("mean_ms"),
            (F.sum("range_size") / F.sum("duration_ms") * 1000).alias("blocks_per_s"),
            F.count("tx_count").alias("covered_tasks"),
            (F.sum("tx_count") / covered_ms * 1000).alias("txs_per_s"),
            (F.sum("log_count") / covered_ms * 1000).alias("logs_per_s"),
        )
    )


def daily_lag(raw_blocks: DataFrame) -> DataFrame:
    """Summarize ingestion lag, the seconds from mining a block to first fetching it, per chain and fetch day."""
    fetched_at_s = unix_seconds("fetched_at")
    fetches = filter_full_blocks(raw_blocks).select(
        "fetch_id",
        "chain_id",
        *lowercase_columns("block_hash"),
        utc_day(fetched_at_s).alias("fetch_day"),
        (fetched_at_s - as_epoch_seconds(col("block_timestamp"))).alias("lag"),
    )
    first_fetches = fetches.groupBy(*BLOCK_HASH_KEYS).agg(
        *(min_by(name, "fetch_id").alias(name) for name in ("fetch_day", "lag"))
    )
    day_keys = ["chain_id", "fetch_day"]
    lag_counts = materialize(
        first_fetches.dropna(subset="lag").groupBy(*day_keys, "lag").count()
    )
    daily_stats = lag_counts.groupBy(*day_keys).agg(
        F.sum("count").alias("block_count"),
        (F.sum(col("lag").cast("double") * col("count")) / F.sum("count")).alias(
            "mean_lag_s"
        ),
        F.max("lag").alias("max_lag_s"),
    )
    return daily_stats.join(
        exact_quantiles(lag_counts, day_keys, "lag", median_lag_s=50, p95_lag_s=95),
        day_keys,
    ).select(
        *day_keys, "block_count", "mean_lag_s", "median_lag_s", "p95_lag_s", "max_lag_s"
    )
