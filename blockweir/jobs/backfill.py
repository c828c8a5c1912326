"""Bulk load of bounded block ranges.

Historical blocks are finalized, so no rounds are replayed. The latest record for each job and block number is checked
for parent hash continuity in one join and published in one commit.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    try_add,
    when,
)

from blockweir.blocks.assemble import encode_selected_blocks
from blockweir.blocks.selection import filter_full_blocks
from blockweir.chain.reads import scan_spans
from blockweir.functions.common import lowercase_columns
from blockweir.operators.keyed import join_lookup, latest, spread
from blockweir.operators.ranges import NO_UPPER_BOUND
from blockweir.operators.running import with_row_numbers
from blockweir.sinks.block_table import BlockTable
from blockweir.sinks.checkpoints import (
    Checkpoints,
    checkpoint_heads,
    extend_checkpoints,
)
from blockweir.sinks.table import Table
from blockweir.workspace import materialize, temporary_steps

_JOB_BLOCK_KEYS = ["job_id", "block_number"]


@temporary_steps()
def backfill(
    jobs: DataFrame,
    raw_blocks: DataFrame,
    raw_logs: DataFrame | Callable[[DataFrame], DataFrame],
    table_path: str,
    state_folder: str,
    start: int | None = None,
    stop: int | None = None,
    partition_size: int | None = None,
) -> DataFrame:
    """Publish each bounded job's blocks from its lowest fetched block number up to the first break in the chain.

    `start` and `stop` restrict every job's range and scan, so a large load can be committed in chunks. A job's existing
    rows and its checkpoint head under `state_folder` take precedence: fetched blocks only fill gaps and must link to
    them by hash. A chunk below the checkpoint is therefore still loaded, a chunk above it resumes from it, and reruns
    are idempotent. `raw_logs` may be a function that looks up the logs for given blocks, such as `LogIndex.logs_of`.

    Returns each job's `last_block` and halt `reason`, and saves them as `halts` under `state_folder`. The reason is
    MISSING_BLOCK, BROKEN_LINK, NOTHING_FETCHED, COMPLETE (the whole range is now in the table) or MISSING_START (the
    job reached its end, but earlier blocks were never fetched).
    """
    spark = jobs.sparkSession
    table = BlockTable(spark, table_path, partition_size)
    checkpoints = Checkpoints(spark, f"{state_folder}/checkpoints")
    low = start or 0
    high = NO_UPPER_BOUND if stop is None else stop
    jobs = jobs.dropna(subset="stop_block").select(
        "job_id",
        "reorg_threshold",
        greatest("start_block", lit(low)).alias("start_block"),
        least("stop_block", lit(high)).alias("stop_block"),
    )
    raw_blocks = raw_blocks.filter(col("block_number").between(low, high))
    saved_checkpoints = checkpoints.saved()

    candidates = materialize(
        _select_candidate_blocks(
            jobs, raw_blocks, table, checkpoint_heads(saved_checkpoints)
        )
    )
    halts = Table(spark, f"{state_folder}/halts")
    halts.replace(_find_halt_points(jobs, candidates))
    linked_blocks = join_lookup(
        candidates.filter("is_loadable"), halts.read(), "job_id"
    ).filter("block_number <= last_block")

    new_blocks = with_row_numbers(
        linked_blocks.filter("fetch_id IS NOT NULL"), _JOB_BLOCK_KEYS, "position"
    )
    if not table.exists() or not new_blocks.isEmpty():
        table.publish(
            encode_selected_blocks(
                new_blocks,
                raw_blocks,
                raw_logs(new_blocks) if callable(raw_logs) else raw_logs,
            )
        )
    checkpoints.save(extend_checkpoints(saved_checkpoints, linked_blocks, jobs))
    return halts.read()


def _select_candidate_blocks(
    jobs: DataFrame, raw_blocks: DataFrame, table: BlockTable, heads: DataFrame
) -> DataFrame:
    """Deduplicate by job and block number, preferring the stored row, then the latest fetch, then the checkpoint head.

    Also includes the out-of-range blocks needed for the continuity check: a checkpoint head below the range and the
    stored block immediately above it.
    """
    block_after_stop = coalesce(try_add("stop_block", lit(1)), "stop_block")
    spans = jobs.select(
        "job_id",
        "stop_block",
        col("start_block").alias("low"),
        block_after_stop.alias("high"),
    )
    spans = spans.join(heads.toDF("job_id", "head", "head_hash"), "job_id", "left")

    def build_rank(priority: int, order_by: str) -> Column:
        return expr(f"({priority} AS kind, {order_by} AS place) AS rank")

    existing_rows = scan_spans(table, spans.select("low", "high"), table.partition_size)
    hash_cols = lowercase_columns("block_hash", "parent_hash")
    stored = existing_rows.withColumnRenamed("hash", "block_hash").select(
        *_JOB_BLOCK_KEYS, *hash_cols, build_rank(2, "publish_seq")
    )
    fetched = filter_full_blocks(raw_blocks).select(
        *_JOB_BLOCK_KEYS, *hash_cols, build_rank(1, "fetch_id"), "fetch_id", "chain_id"
    )
    eligible_blocks = join_lookup(
        fetched.unionByName(stored, allowMissingColumns=True), spans, "job_id", "inner"
    ).filter(
        """block_number BETWEEN low AND if(fetch_id IS NULL, high, stop_block)
           AND NOT (block_number <=> head AND block_hash <> head_hash)"""
    )
    head_blocks = spans.filter("head <= stop_block").select(
        "job_id",
        "stop_block",
        expr("head AS block_number"),
        expr("head_hash AS block_hash"),
        build_rank(0, "0L"),
    )
    candidates = spread(
        eligible_blocks.select(*fetched.columns, "stop_block")
    ).unionByName(head_blocks, allowMissingColumns=True)
    is_loadable = expr("rank.kind > 0 AND block_number <= stop_block")
    return (
        latest(candidates, _JOB_BLOCK_KEYS, "rank")
        .withColumn("is_loadable", is_loadable)
        .drop("rank", "stop_block")
    )


def _find_halt_points(jobs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each job's halt point (its lowest block with no matching child) and the halt reason."""
    children = candidates.selectExpr(
        "job_id", "block_number - 1 AS block_number", "parent_hash AS claimed"
    )
    chain_break = when(
        ~col("claimed").eqNullSafe(col("block_hash")), struct("block_number", "claimed")
    )
    first_breaks = (
        candidates.join(children, _JOB_BLOCK_KEYS, "left")
        .groupBy("job_id")
        .agg(
            F.min(chain_break).alias("last"), count_if("is_loadable").alias("loadable")
        )
    )
    return jobs.join(first_breaks, "job_id", "left").selectExpr(
        "job_id",
        "if(last.block_number > stop_block, stop_block, last.block_number) AS last_block",
        """CASE WHEN last IS NULL THEN 'NOTHING_FETCHED'
                WHEN last.claimed IS NOT NULL THEN 'BROKEN_LINK'
                WHEN last.block_number < stop_block THEN 'MISSING_BLOCK'
                WHEN loadable <= stop_block - start_block THEN 'MISSING_START'
                ELSE 'COMPLETE' END AS reason""",
    )
