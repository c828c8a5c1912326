"""Distributed evaluation of download rounds.

A job's rounds must be evaluated in order, but the data is skewed: one job may hold a third of all blocks. Window
state quickly becomes independent of its initial value, so a long job is split into segments evaluated in parallel:

1. Every segment except the job's first is replayed speculatively from an empty state to predict its end state.
2. Each is replayed again from the previous segment's end state. As long as the results match the predictions, the
   next segment started from the correct state and its verdicts are exact.
3. A prediction fails when a job stalls for most of a segment, retaining a window its rounds no longer connect to. For
   later segments, both steps are repeated starting from the stalled window, and from an empty state after the stall.

The result always equals that of a sequential replay, and no task holds more than one segment at a time.
Single-segment jobs need only the first step.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blockweir.blocks.selection import BLOCK_NUMBER_KEYS, tx_count
from blockweir.chain import window
from blockweir.functions.common import (
    block_partition,
    lowercase_columns,
    collect_sorted_list,
    job_size_setting,
)
from blockweir.functions.quantities import div
from blockweir.operators.keyed import join_lookup, latest
from blockweir.operators.running import RunningAggregate, highest, over_earlier, total
from blockweir.workspace import materialize

SEGMENT_BLOCKS = 32_768

# Minimum segment length in windows, so that a speculative replay has enough blocks to fill its window.
_WINDOWS_PER_SEGMENT = 3

ROUND_KEYS = ["job_id", "round_no"]
_SEGMENT_KEYS = ["job_id", "segment"]
_REPLAY_RESULT_SCHEMA = f"""
    job_id bigint, segment bigint, after struct<{window.CHECKPOINT_FIELDS}>,
    verdicts array<struct<{window.VERDICT_FIELDS}>>"""


class RoundEvaluation(NamedTuple):
    """One verdict per evaluated round, and the updated checkpoint of every job that had rounds."""

    verdicts: DataFrame
    checkpoints: DataFrame


def extract_round_keys(raw_blocks: DataFrame) -> DataFrame:
    """Select the raw block columns needed to validate rounds."""
    hash_cols = lowercase_columns("block_hash", "parent_hash")
    return raw_blocks.select(
        "fetch_id", *ROUND_KEYS, *BLOCK_NUMBER_KEYS, "is_light", *hash_cols, tx_count()
    )


def summarize_rounds(keys: DataFrame) -> DataFrame:
    """Aggregate to one row per round. A `continuous` round has no duplicates, gaps or broken parent links.

    Each row is exploded into its own hash at its block number and its parent hash at the previous number. The links
    are valid if all hashes for each number match. This avoids a sort and combines duplicates before the shuffle.
    """
    is_own_hash = col("steps_down") == 0
    hashes = keys.select(
        "*", posexplode(array("block_hash", "parent_hash")).alias("steps_down", "claim")
    )
    block_stats = hashes.groupBy(
        *ROUND_KEYS, (col("block_number") - col("steps_down")).alias("block_number")
    ).agg(
        count_if(is_own_hash).alias("copies"),
        F.min("fetch_id").alias("first_id"),
        F.max("is_light").alias("is_light"),
        F.sum(when(is_own_hash, col("tx_count"))).alias("tx_count"),
        max_by("claim", struct(is_own_hash, "fetch_id")).alias("block_hash"),
        (F.min("claim") == F.max("claim")).alias("agreed"),
    )
    is_fetched = col("copies") > 0
    # In a contiguous range, only the first block's parent is referenced without having been fetched.
    is_continuous = (
        bool_and("agreed") & (F.max("copies") == 1) & (count_if(~is_fetched) == 1)
    )
    return block_stats.groupBy(*ROUND_KEYS).agg(
        F.min("first_id").alias("first_id"),
        F.max("is_light").alias("is_light"),
        F.sum("copies").alias("block_count"),
        (F.min("block_number") + 1).alias("first_block"),
        F.max("block_number").alias("last_block"),
        max_by("block_hash", "block_number").alias("last_hash"),
        F.sum("tx_count").alias("tx_count"),
        sort_array(collect_set(when(is_fetched, block_partition()))).alias(
            "partitions"
        ),
        is_continuous.alias("continuous"),
    )


def with_arrival_order(
    rounds: DataFrame, **extra_aggregates: RunningAggregate
) -> DataFrame:
    """Add `arrival`, which orders rounds across jobs by `first_id` while preserving the order within each job.

    Any `extra_aggregates` are computed over each job's preceding rounds in the same pass.
    """
    aggregated = over_earlier(
        rounds,
        ["job_id"],
        ["round_no"],
        arrival=highest("first_id"),
        **extra_aggregates,
    )
    return aggregated.withColumn("arrival", greatest("arrival", "first_id"))


def evaluate_rounds(
    keys: DataFrame,
    jobs: DataFrame,
    checkpoints: DataFrame,
    rule: window.Rule = window.verify_first,
    segment_blocks: int = SEGMENT_BLOCKS,
) -> RoundEvaluation:
    """Replay the rounds from `extract_round_keys` for each given job, using its checkpoint and `reorg_threshold`."""
    segments = _split_into_segments(keys, jobs, segment_blocks)
    state_cols = StructType.fromDDL(window.CHECKPOINT_FIELDS).names
    initial_states = checkpoints.select(
        "job_id",
        lit(0).cast("bigint").alias("segment"),
        struct(state_cols).alias("before"),
    )
    results = _replay(segments.join(initial_states, _SEGMENT_KEYS, "left"), rule)
    if not results.where("segment > 0").isEmpty():
        results = _verified(results, materialize(segments.where("segment > 0")), rule)
        final_states = latest(
            results.select(*_SEGMENT_KEYS, "after"), ["job_id"], "segment"
        )
    else:
        final_states = results
    return RoundEvaluation(
        results.select("job_id", inline("verdicts")),
        final_states.select("job_id", "after.*"),
    )


def trace_from() -> Column:
    """Return the start of the trace range: one batch before `trace_to`, clamped to block 0."""
    return when(
        isnotnull("trace_to"),
        greatest(col("trace_to") - job_size_setting("batch_size"), lit(0)),
    )


def plan_next_steps(verdicts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the next step for each verdict: the `next_block` to download, or a range of light blocks to trace."""
    can_continue = ~col("status").isin(window.STEP_BACK, window.TOO_DEEP)
    return join_lookup(verdicts, jobs, "job_id", "inner").select(
        *ROUND_KEYS,
        "status",
        when(can_continue, coalesce(col("head") + 1, "start_block")).alias(
            "next_block"
        ),
        trace_from().alias("trace_from"),
        "trace_to",
    )


def _split_into_segments(
    keys: DataFrame, jobs: DataFrame, segment_blocks: int
) -> DataFrame:
    """Group each job's rounds into consecutively numbered segments of `downloads`, sized by `segment_blocks`.

    A segment spans at least `_WINDOWS_PER_SEGMENT` windows. A round may be split across segments, with `closes` set
    on its last chunk. A non-continuous round is reduced to a single row, which is enough to evaluate it.
    """
    window_sizes = jobs.select(
        "job_id", job_size_setting("reorg_threshold").alias("window_size")
    )
    summaries = summarize_rounds(keys).drop("last_hash", "tx_count", "partitions")
    rounds = materialize(join_lookup(summaries, window_sizes, "job_id", "inner"))
    rounds_with_offsets = with_arrival_order(
        rounds, blocks_before=total(expr("if(continuous, block_count, 1)"))
    )
    block_offset = expr("blocks_before + if(continuous, block_number - first_block, 0)")
    segment_size = greatest(
        lit(segment_blocks), _WINDOWS_PER_SEGMENT * col("window_size")
    )
    round_cols = [
        "round_no",
        "arrival",
        "is_light",
        "block_count",
        "last_block",
        "continuous",
    ]
    downloads = (
        join_lookup(keys.drop("is_light"), rounds_with_offsets, ROUND_KEYS, "inner")
        .where("continuous OR fetch_id = first_id")
        .withColumn("segment", div(block_offset, segment_size))
        .repartition(*_SEGMENT_KEYS)
        .groupBy(*_SEGMENT_KEYS, "window_size", *round_cols)
        .agg(
            F.min("block_number").alias("first_block"),
            min_by("parent_hash", "block_number").alias("parent_hash"),
            collect_sorted_list("block_hash", by=["block_number"]).alias("hashes"),
            expr("bool_or(block_number = last_block OR NOT continuous)").alias(
                "closes"
            ),
        )
        .withColumn(
            "download",
            struct(*round_cols, "first_block", "parent_hash", "hashes", "closes"),
        )
    )
    return downloads.groupBy(*_SEGMENT_KEYS, "window_size").agg(
        collect_sorted_list("download", by=["round_no"]).alias("downloads")
    )


def _verified(
    predictions: DataFrame, pending: DataFrame, rule: window.Rule
) -> DataFrame:
    """Run steps 2 and 3 to get exact results for all segments. `predictions` not in `pending` are already exact."""

    def to_next_segment_states(results: DataFrame) -> DataFrame:
        return results.selectExpr("job_id", "segment + 1 AS segment", "after AS before")

    verified_results = []
    for is_stalled in cycle([True, False]):
        replayed = _replay(
            pending.join(to_next_segment_states(predictions), _SEGMENT_KEYS), rule
        )
        mismatches = materialize(
            replayed.join(
                predictions.selectExpr(*_SEGMENT_KEYS, "after AS guess"), _SEGMENT_KEYS
            )
            .where("after <> guess")
            .groupBy("job_id")
            .agg(
                F.min("segment").alias("exact_until"),
                min_by("after", "segment").alias("known"),
            )
        )
        verified_results.append(predictions.join(pending, _SEGMENT_KEYS, "left_anti"))
        confirmed = join_lookup(replayed, mismatches, "job_id").where(
            "exact_until IS NULL OR segment <= exact_until"
        )
        verified_results.append(confirmed.select(predictions.columns))

        active_jobs = mismatches.where(
            ~col("known.last_status").eqNullSafe(window.TOO_DEEP)
        )
        remaining = materialize(
            join_lookup(pending, active_jobs, "job_id", "inner").where(
                "segment > exact_until"
            )
        )
        if remaining.isEmpty():
            return reduce(DataFrame.unionByName, verified_results)
        is_next = col("segment") == col("exact_until") + 1
        stalled_window = col("known").withField("open_status", lit(None).cast("string"))
        start_state = when(is_next, col("known")).when(lit(is_stalled), stalled_window)
        predictions = _replay(remaining.withColumn("before", start_state), rule)
        pending = remaining.where(~is_next).select(pending.columns)


def _replay(segments: DataFrame, rule: window.Rule) -> DataFrame:
    """Replay each segment from its `before` state and materialize the results."""
    schema = StructType.fromDDL(_REPLAY_RESULT_SCHEMA)
    replay = partial(_replay_batches, rule=rule, schema=to_arrow_schema(schema))
    return materialize(
        segments.select(
            *_SEGMENT_KEYS, "window_size", "before", "downloads"
        ).mapInArrow(replay, schema)
    )


def _replay_batches(
    batches: Iterator[pa.RecordBatch], rule: window.Rule, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Replay segments, converting them to Python objects one at a time.

    A segment after the job's first is replayed speculatively if it has no start state.
    """
    for batch in batches:
        results = []
        for row_index in range(batch.num_rows):
            (segment,) = batch.slice(row_index, 1).to_pylist()
            start_state = segment["before"]
            downloads = segment.pop("downloads")
            speculative = start_state is None and segment["segment"] > 0
            end_state, verdicts = window.advance_checkpoint(
                start_state, downloads, segment["window_size"], rule, speculative
            )
            results.append(
                pa.RecordBatch.from_pylist(
                    [segment | {"after": end_state, "verdicts": verdicts}], schema
                )
            )
        yield pa.concat_batches(results)
