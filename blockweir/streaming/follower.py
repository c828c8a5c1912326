"""Poll chains and publish their blocks to a block table, handling reorgs.

When a poll reports a head above a job's window, the job fetches the header at the head of its window. If that hash has
changed, it fetches the headers for the whole window and rewinds to the lowest block number that differs. It then
downloads and publishes from that block onward. Headers are used only for reorg detection and are never persisted.

After a poll, a job's state matches the node's state at that poll. If a source can serve several polls at once, as a
recorded chain can, those polls are therefore independent and a single pass evaluates them in parallel.
"""

import logging
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    current_timestamp,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    when,
)

from blockweir.chain.window import INTERRUPTED, OK, REORG, TOO_DEEP
from blockweir.functions.common import job_size_setting
from blockweir.jobs.download import split_spans_into_ranges
from blockweir.monitoring.progress import (
    to_task_timings,
    download_tasks,
    range_downloads,
)
from blockweir.operators.keyed import join_lookup, latest
from blockweir.operators.running import with_row_numbers
from blockweir.sinks.block_table import BlockTable
from blockweir.sinks.checkpoints import Checkpoints, build_checkpoints
from blockweir.sinks.maintenance import run_periodic_maintenance
from blockweir.sinks.table import Table
from blockweir.sources.chains import POLL_KEYS, Chain
from blockweir.workspace import materialize, temporary_steps

BLOCK_TIME_S = 20
ROUNDS_PER_PASS = 1024
POLLS_PER_PASS = 65_536

_LOG = logging.getLogger(__name__)

# Placeholder `poll_no` for the poll that preceded this pass and produced the checkpointed window.
_CHECKPOINT_SENTINEL = -1

_POLL_BLOCK_KEYS = [*POLL_KEYS, "block_number"]
_POLLS_SCHEMA = """
    job_id bigint, poll_no bigint, status string, chain_latest bigint, previous_head bigint, first_block bigint,
    last_block bigint, batch_size bigint, task_limit bigint, finished_at timestamp, publish_ms bigint"""


class NodeFollower:
    """Keeps the `blocks`, `checkpoints` and `polls` tables under `folder` in sync with a live or replayed `chain`.

    `read_jobs` is called before every pass, so jobs and their settings can be changed while the follower runs. A pass
    commits at most `rounds_per_pass` rounds of new blocks per job. A round is `task_limit` ranges of `batch_size` blocks.

    `polls` has one row per active poll, meaning one that found new blocks. Its status is OK, REORG, TOO_DEEP (even the
    lowest block in the window has changed, which terminates the job) or INTERRUPTED (the download was incomplete or
    had a parent hash mismatch, and will be retried).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_jobs: Callable[[], DataFrame],
        chain: Chain,
        partition_size: int | None = None,
        rounds_per_pass: int = ROUNDS_PER_PASS,
        polls_per_pass: int = POLLS_PER_PASS,
    ):
        if rounds_per_pass < 1 or polls_per_pass < 2:
            raise ValueError("a pass must take at least one round and two polls")
        self._read_jobs, self._chain = read_jobs, chain
        self._rounds_per_pass = rounds_per_pass
        self._polls_per_pass = polls_per_pass
        self.table = BlockTable(spark, f"{folder}/blocks", partition_size)
        self.checkpoints = Checkpoints(spark, f"{folder}/checkpoints")
        self.polls = Table(spark, f"{folder}/polls", schema=_POLLS_SCHEMA)
        self._next_checkpoints = Table(spark, f"{folder}/next_checkpoints")
        self._next_polls = Table(spark, f"{folder}/next_polls")

    def run(self, block_time_s: float | None = BLOCK_TIME_S) -> DataFrame:
        """Run until no job is waiting for more blocks, then return the `report`.

        When a pass makes no progress, sleep for `block_time_s` seconds, or return if `block_time_s` is None.
        """
        self._settle()
        while True:
            if self._take_pass():
                continue
            if (
                block_time_s is None
                or self._positions().filter("action = 'WAIT'").isEmpty()
            ):
                return self.report()
            time.sleep(block_time_s)

    def report(self) -> DataFrame:
        """Return each job's `saved_head`, `latest_block` (the chain head at its last active poll) and `action`.

        The action is WAIT, DONE, ENDED (a reorg was too deep) or BAD_RESUME (the checkpoint is below the start block).
        """
        heads = (
            self.polls.read()
            .groupBy("job_id")
            .agg(max_by("chain_latest", "poll_no").alias("latest_block"))
        )
        return (
            self._positions()
            .join(heads, "job_id", "left")
            .select("job_id", "saved_head", "latest_block", "action")
        )

    def reorgs(self) -> DataFrame:
        """Return each reorg's poll, `fork_block`, `depth` and whether it `ended` the job (if so, `depth` is a lower bound)."""
        polls = self.polls.read().withColumn("ended", col("status") == TOO_DEEP)
        return polls.filter(
            "first_block <= previous_head AND (ended OR last_block IS NOT NULL)"
        ).selectExpr(
            *POLL_KEYS,
            "first_block AS fork_block",
            "previous_head - first_block + 1 AS depth",
            "ended",
        )

    def timings(self, calls: DataFrame) -> DataFrame:
        """Return publish and download timings as `task_timings`. Downloads come from the `calls` of `CallLoggingNodes`."""
        polls = self.polls.read().withColumnRenamed("poll_no", "round_no")
        heads = polls.groupBy("job_id", "round_no").agg(
            F.max("chain_latest").alias("chain_latest")
        )
        downloads = download_tasks(
            range_downloads(calls).join(heads, ["job_id", "round_no"], "left")
        )
        publishes = polls.filter("last_block IS NOT NULL").drop("chain_latest")
        publishes = publishes.withColumns(
            {"task_type": lit("publish"), "duration_ms": col("publish_ms")}
        )
        return to_task_timings(
            downloads.unionByName(publishes, allowMissingColumns=True)
        )

    def _positions(self) -> DataFrame:
        window_bounds = [
            "get(blocks, 0).block_number AS saved_tail",
            "try_element_at(blocks, -1).block_number AS saved_head",
        ]
        checkpoints = self.checkpoints.saved().selectExpr(
            "job_id", "last_round", "last_status", *window_bounds
        )
        action = expr(f"""
            CASE WHEN last_status = '{TOO_DEEP}' THEN 'ENDED'
                 WHEN start_block > saved_head THEN 'BAD_RESUME'
                 WHEN stop_block <= saved_head OR stop_block < start_block THEN 'DONE'
                 ELSE 'WAIT' END""")
        settings = {
            name: job_size_setting(name)
            for name in ("batch_size", "task_limit", "reorg_threshold")
        }
        return (
            self._read_jobs()
            .join(checkpoints, "job_id", "left")
            .withColumns({"action": action, **settings})
        )

    @temporary_steps()
    def _take_pass(self) -> bool:
        """Run one pass: poll, detect reorgs, download and publish. Return whether any job made progress."""
        jobs = materialize(self._positions().filter("action = 'WAIT'"))
        if jobs.isEmpty():
            return False
        polls = self._poll(jobs)
        advancing_polls = polls.filter("acts OR earlier_poll IS NOT NULL")
        if advancing_polls.isEmpty():
            return False
        plans = self._trace(polls.filter("acts"))
        blocks = materialize(
            self._chain.blocks(_split_into_ranges(plans.filter("NOT is_too_deep")))
        )
        self._next_polls.replace(_outcomes(plans, blocks))
        outcomes = self._next_polls.read()

        valid_blocks = join_lookup(
            blocks, outcomes.select(*POLL_KEYS, "last_block"), POLL_KEYS
        ).filter("block_number <= last_block")
        selected_blocks = with_row_numbers(
            valid_blocks.select(*_POLL_BLOCK_KEYS, "block_hash"),
            ["poll_no", "job_id", "block_number"],
            "position",
        )
        self._next_checkpoints.replace(
            self._checkpoints_after(jobs, polls, outcomes, selected_blocks)
        )
        start_time = time.monotonic()
        blocks_to_publish = blocks.join(
            selected_blocks.drop("block_hash"), _POLL_BLOCK_KEYS
        ).withColumnRenamed("poll_no", "round_no")
        self.table.publish(
            blocks_to_publish, self.checkpoints.head().next_batch("passes")
        )
        self._settle(publish_ms=round(1000 * (time.monotonic() - start_time)))
        stalled_polls = outcomes.filter(
            f"status = '{INTERRUPTED}' AND last_block IS NULL"
        )
        return not advancing_polls.join(stalled_polls, "job_id", "left_anti").isEmpty()

    def _settle(self, publish_ms: int | None = None) -> None:
        """Commit the polls and checkpoints that a pass staged before publishing, if that publish has completed."""
        batch = self.checkpoints.head().next_batch("passes")
        if self.table.head().includes(batch):
            timing_columns = {
                "finished_at": current_timestamp(),
                "publish_ms": lit(publish_ms).cast("bigint"),
            }
            self.polls.append(
                self._next_polls.read().withColumns(timing_columns), batch
            )
            self.checkpoints.save(self._next_checkpoints.read(), batch)
            _LOG.info(
                "pass %d is published, up to publish_seq %d",
                batch.number,
                self.table.last_seq(),
            )
            run_periodic_maintenance(
                batch,
                self.table,
                self.checkpoints,
                self.polls,
                self._next_checkpoints,
                self._next_polls,
            )

    def _poll(self, jobs: DataFrame) -> DataFrame:
        """Return the polls for this pass. `acts` is true when a poll's `last_block` is above its `previous_head`.

        A poll truncated by the per-pass block limit (`is_cut`) is the job's last, and is repeated in the next pass.
        """
        head_requests = jobs.selectExpr(
            "job_id", "chain_id", "coalesce(last_round + 1, 1) AS poll_no"
        )
        block_limit = (
            f"try_multiply(batch_size * task_limit, {self._rounds_per_pass:d})"
        )
        active_poll_no = when(col("acts"), col("poll_no"))
        window_start = expr("previous_head - reorg_threshold + 1")
        return materialize(
            join_lookup(
                self._chain.heads(head_requests, self._polls_per_pass),
                jobs,
                "job_id",
                "inner",
            )
            .withColumn(
                "resume_at",
                expr("coalesce(saved_head + 1, greatest(start_block, earliest_block))"),
            )
            .withColumn(
                "last_block",
                expr(
                    f"least(head_block, stop_block, try_add(resume_at - 1, {block_limit}))"
                ),
            )
            .withColumn("is_cut", expr("last_block < least(head_block, stop_block)"))
            .withColumn("is_behind_a_cut", _max_over_previous_polls("is_cut"))
            .filter("is_behind_a_cut IS NOT TRUE")
            .withColumn(
                "previous_head",
                greatest(col("resume_at") - 1, _max_over_previous_polls("last_block")),
            )
            .withColumn("acts", col("last_block") > col("previous_head"))
            .withColumn("earlier_poll", _max_over_previous_polls("poll_no"))
            .withColumn(
                "held_since",
                coalesce(
                    _max_over_previous_polls(active_poll_no), lit(_CHECKPOINT_SENTINEL)
                ),
            )
            .withColumn(
                "tail", greatest(coalesce("saved_tail", "resume_at"), window_start)
            )
        )

    def _trace(self, polls: DataFrame) -> DataFrame:
        """Detect reorgs and add the `first_block` to download, its expected parent hash (`anchor`) and `is_too_deep`."""
        hash_pairs = self._compare(
            polls.filter("tail <= previous_head"), "previous_head"
        )
        reorg_polls = polls.join(
            hash_pairs.filter("held_hash <> block_hash"), POLL_KEYS, "left_semi"
        )
        if not reorg_polls.isEmpty():
            hash_pairs = hash_pairs.union(self._compare(reorg_polls, "tail"))
        forks = (
            hash_pairs.filter("held_hash <> block_hash")
            .groupBy(POLL_KEYS)
            .agg(F.min("block_number").alias("fork_block"))
        )
        anchors = hash_pairs.selectExpr(
            *POLL_KEYS, "block_number + 1 AS first_block", "held_hash AS anchor"
        ).distinct()
        return materialize(
            polls.join(forks, POLL_KEYS, "left")
            .withColumn("first_block", expr("coalesce(fork_block, previous_head + 1)"))
            .join(anchors, [*POLL_KEYS, "first_block"], "left")
            .withColumn("is_too_deep", expr("fork_block <=> tail"))
            .withColumn("has_ended", _max_over_previous_polls("is_too_deep"))
            .filter("has_ended IS NOT TRUE")
        )

    def _compare(self, polls: DataFrame, start_column: str) -> DataFrame:
        """Pair the job's `held_hash` with the node's `block_hash` at each poll, from `start_column` to the window head."""
        spans = polls.withColumns(
            {"first_block": col(start_column), "last_block": col("previous_head")}
        )
        previous_and_current_spans = spans.withColumn(
            "poll_no",
            explode(array_remove(array("held_since", "poll_no"), _CHECKPOINT_SENTINEL)),
        )
        headers = materialize(
            self._chain.headers(
                _split_into_ranges(previous_and_current_spans)
            ).dropDuplicates(_POLL_BLOCK_KEYS)
        )
        known_hashes = headers.unionByName(self._saved_blocks(polls)).toDF(
            "job_id", "held_since", "block_number", "held_hash"
        )
        block_numbers = spans.selectExpr(
            *POLL_KEYS,
            "held_since",
            "explode(sequence(first_block, last_block)) AS block_number",
        )
        hash_pairs = block_numbers.join(
            known_hashes, ["job_id", "held_since", "block_number"]
        ).join(headers, _POLL_BLOCK_KEYS, "left")
        return materialize(
            hash_pairs.select(*_POLL_BLOCK_KEYS, "held_hash", "block_hash")
        )

    def _saved_blocks(self, jobs: DataFrame) -> DataFrame:
        checkpoints = self.checkpoints.saved().join(
            jobs.select("job_id").distinct(), "job_id", "left_semi"
        )
        return checkpoints.selectExpr(
            "job_id", f"bigint({_CHECKPOINT_SENTINEL}) AS poll_no", "inline(blocks)"
        )

    def _checkpoints_after(
        self,
        jobs: DataFrame,
        polls: DataFrame,
        outcomes: DataFrame,
        selected_blocks: DataFrame,
    ) -> DataFrame:
        """Build each polled job's next checkpoint: its window and `last_round`, the last poll it need not repeat."""
        known_blocks = self._saved_blocks(polls).unionByName(
            selected_blocks.drop("position")
        )
        windows = build_checkpoints(
            materialize(latest(known_blocks, ["job_id", "block_number"], "poll_no")),
            jobs,
            lower=False,
        )
        poll_progress = polls.groupBy("job_id").agg(
            expr("max(poll_no - int(is_cut)) AS polled")
        )
        failed_polls = outcomes.filter(
            col("status").isin(TOO_DEEP, INTERRUPTED)
        ).select(*POLL_KEYS, "status")
        return (
            poll_progress.join(failed_polls, "job_id", "left")
            .join(windows, "job_id", "left")
            .selectExpr(
                "job_id",
                "coalesce(blocks, array()) AS blocks",
                "coalesce(poll_no - 1, polled) AS last_round",
                f"coalesce(status, '{OK}') AS last_status",
                "open_status",
                "trace_to",
            )
        )


def _max_over_previous_polls(value: Column | str) -> Column:
    """Return the maximum `value` over a job's earlier polls in this pass. The number of polls per pass is bounded."""
    return F.max(value).over(
        Window.partitionBy("job_id")
        .orderBy("poll_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _split_into_ranges(spans: DataFrame) -> DataFrame:
    bounds = ["first_block AS next_block", "last_block AS end_block"]
    ranges = split_spans_into_ranges(
        spans.selectExpr(*POLL_KEYS, "chain_id", "batch_size", *bounds)
    )
    return ranges.select(*POLL_KEYS, "chain_id", "turn", "first_block", "last_block")


def _outcomes(plans: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each job's polls up to and including the first failure, with the `last_block` to publish.

    A node's chain can change mid-download, so only blocks that form an unbroken hash chain from the anchor are valid.
    A reorg is published only once the new branch is longer than the old one.
    """
    anchors = plans.selectExpr(
        *POLL_KEYS, "first_block - 1 AS block_number", "anchor AS block_hash"
    )
    parents = anchors.union(blocks.select(anchors.columns)).toDF(
        *_POLL_BLOCK_KEYS, "hash_below"
    )
    parent_links = blocks.selectExpr(
        *POLL_KEYS, "block_number - 1 AS block_number", "parent_hash"
    )
    segment_ends = parents.join(parent_links, _POLL_BLOCK_KEYS, "left").filter(
        "parent_hash IS NULL OR parent_hash <> hash_below"
    )
    status = expr(f"""
        CASE WHEN is_too_deep THEN '{TOO_DEEP}'
             WHEN reached < last_block THEN '{INTERRUPTED}'
             WHEN first_block <= previous_head THEN '{REORG}'
             ELSE '{OK}' END""")
    return (
        plans.join(
            segment_ends.groupBy(POLL_KEYS).agg(F.min("block_number").alias("reached")),
            POLL_KEYS,
        )
        .withColumn("status", status)
        .withColumn(
            "is_behind_a_failure",
            _max_over_previous_polls(col("status") == INTERRUPTED),
        )
        .filter("is_behind_a_failure IS NOT TRUE")
        .selectExpr(
            *POLL_KEYS,
            "status",
            "head_block AS chain_latest",
            "previous_head",
            "first_block",
            "if(reached > previous_head, reached, NULL) AS last_block",
            "batch_size",
            "task_limit",
        )
    )
