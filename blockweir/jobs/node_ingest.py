"""Ingest from nodes into the block table: find the head, download full ranges, and publish blocks with their logs."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit, min_by

from blockweir.jobs.download import (
    MAX_RANGES_PER_PASS,
    job_status,
    build_pass_requests,
    iter_pass_sizes,
    with_end_block,
)
from blockweir.jobs.reply_ingest import publish_reply_blocks, extract_reply_blocks
from blockweir.monitoring.progress import to_task_timings, download_tasks, round_tasks
from blockweir.operators.keyed import join_lookup
from blockweir.operators.running import with_row_numbers
from blockweir.sinks.block_table import BlockTable
from blockweir.sinks.checkpoints import (
    Checkpoints,
    checkpoint_heads,
    extend_checkpoints,
)
from blockweir.sinks.landing import RANGE_KEY, range_outcomes
from blockweir.sinks.table import Table
from blockweir.sources.nodes import Nodes
from blockweir.sources.replies import decode_replies
from blockweir.sources.tables import SCHEMAS
from blockweir.workspace import materialize, create_empty_df, temporary_steps

_DOWNLOADS_SCHEMA = """
    job_id bigint, round_no bigint, first_block bigint, last_block bigint, reply_id bigint, logs_reply_id bigint,
    block_count bigint, tx_count bigint, log_count bigint, attempt_count bigint, finished_at timestamp,
    duration_ms bigint"""


class NodeIngest:
    """Ingests from live or recorded `nodes` into tables under `folder`.

    Writes `blocks`, `checkpoints`, `downloads` (statistics for each complete range), `timings` (same schema as
    `task_timings`) and `report`. Intended for finalized history and halts at a fork; use `NodeFollower` to handle forks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        nodes: Nodes,
        partition_size: int | None = None,
    ):
        self._nodes = nodes
        self.table = BlockTable(spark, f"{folder}/blocks", partition_size)
        self.checkpoints = Checkpoints(spark, f"{folder}/checkpoints")
        self.downloads = Table(spark, f"{folder}/downloads", schema=_DOWNLOADS_SCHEMA)
        self.timings = Table(spark, f"{folder}/timings", schema=SCHEMAS["task_timings"])
        self.report = Table(spark, f"{folder}/report")

    @temporary_steps()
    def run(self, jobs: DataFrame, ranges: int = MAX_RANGES_PER_PASS) -> DataFrame:
        """Run each job from its checkpoint to its stop block or the chain head, at most `ranges` ranges per commit.

        A job halts before the first range that is missing blocks (NO_BLOCKS) or logs (NO_LOGS), or that does not link
        to the previous range (BROKEN_LINK). Saves and returns each job's `status`, the `next_block` to fetch and the
        `chain_latest` reported by its nodes. Reruns do not write duplicates.
        """
        jobs = with_end_block(jobs, self._nodes)
        halts = create_empty_df(jobs.sparkSession, "job_id bigint, reason string")
        prior_downloads, prior_timings = (
            self._ahead(table.read(), jobs) for table in (self.downloads, self.timings)
        )
        for pass_size in iter_pass_sizes(ranges):
            with temporary_steps():
                spans = (
                    self._positions(jobs)
                    .filter("next_block <= end_block")
                    .join(halts, "job_id", "left_anti")
                )
                if (spans := materialize(spans)).isEmpty():
                    break
                if not (
                    new_halts := self._take_pass(
                        spans, pass_size, prior_downloads, prior_timings
                    )
                ).isEmpty():
                    halts = materialize(halts.union(new_halts), keep=True)
        status = job_status(col("reason")).alias("status")
        positions = self._positions(jobs).join(halts, "job_id", "left")
        self.report.replace(
            positions.select("job_id", status, "next_block", "chain_latest")
        )
        return self.report.read()

    def _positions(self, jobs: DataFrame) -> DataFrame:
        """Add each job's `next_block` and, if known, that block's expected parent hash as `saved_hash`."""
        heads = checkpoint_heads(self.checkpoints.saved())
        return jobs.join(heads, "job_id", "left").selectExpr(
            *jobs.columns,
            "greatest(start_block, block_number + 1) AS next_block",
            "if(block_number + 1 >= start_block, block_hash, NULL) AS saved_hash",
        )

    def _ahead(self, records: DataFrame, jobs: DataFrame) -> DataFrame:
        """Return records beyond the checkpoints, written by earlier runs that halted or were interrupted."""
        if records.isEmpty():
            return records
        resume_points = self._positions(jobs).select("job_id", "next_block")
        return materialize(
            join_lookup(records, resume_points, "job_id", "inner").filter(
                "last_block >= next_block"
            )
        )

    def _take_pass(
        self,
        spans: DataFrame,
        ranges: int,
        prior_downloads: DataFrame,
        prior_timings: DataFrame,
    ) -> DataFrame:
        """Download, publish and checkpoint the next ranges of every span. Returns the jobs that halted."""
        decoded = decode_replies(self._nodes.ask(build_pass_requests(spans, ranges)))
        outcomes = materialize(
            join_lookup(
                range_outcomes(decoded),
                spans.select("job_id", "chain_latest"),
                "job_id",
            )
        )
        complete_ranges = outcomes.filter("lacking IS NULL")
        self.downloads.append(
            complete_ranges.join(prior_downloads, RANGE_KEY, "left_anti").select(
                self.downloads.read([]).columns
            )
        )

        halts = materialize(_find_halt_points(outcomes, spans))
        accepted_ranges = join_lookup(complete_ranges, halts, "job_id").filter(
            "halted_at IS NULL OR first_block < halted_at"
        )
        reply_ids = materialize(accepted_ranges.select("reply_id", "logs_reply_id"))
        blocks = extract_reply_blocks(
            decoded.join(reply_ids, "reply_id", "left_semi"), "reply_id", "job_id"
        )
        block_keys = materialize(
            blocks.select("reply_id", "item_no", "job_id", "block_number", "block_hash")
        )

        start_time = time.monotonic()
        # The table is ahead of the checkpoint if a run was interrupted between publishing and checkpointing.
        existing_keys = self.table.read_around(block_keys).selectExpr(
            "job_id", "block_number", "hash AS block_hash"
        )
        new_keys = with_row_numbers(
            block_keys.join(existing_keys, existing_keys.columns, "left_anti"),
            ["job_id", "block_number"],
            "position",
        )
        publish_reply_blocks(self.table, decoded, reply_ids, new_keys)
        duration_ms = (
            lit(round(1000 * (time.monotonic() - start_time)))
            .cast("bigint")
            .alias("duration_ms")
        )

        publish_tasks = round_tasks(
            accepted_ranges,
            "publish",
            current_timestamp().alias("finished_at"),
            duration_ms,
        )
        untimed_ranges = complete_ranges.join(
            prior_timings.filter("task_type = 'single-task'"), RANGE_KEY, "left_anti"
        )
        publish_tasks = publish_tasks.join(
            prior_timings.filter("task_type = 'publish'"), RANGE_KEY, "left_anti"
        )
        self._record(
            download_tasks(untimed_ranges).unionByName(
                publish_tasks, allowMissingColumns=True
            )
        )
        self.checkpoints.save(
            extend_checkpoints(self.checkpoints.saved(), block_keys, spans)
        )
        return halts.select("job_id", "reason")

    def _record(self, tasks: DataFrame) -> None:
        snapshot = self.timings.head()
        task_count = snapshot.properties.get("tasks", 0)
        timings = to_task_timings(tasks, first_id=task_count)
        self.timings.commit(
            snapshot,
            "append",
            self.timings.stage(timings),
            tasks=task_count + timings.count(),
        )


def _find_halt_points(ranges: DataFrame, spans: DataFrame) -> DataFrame:
    """Return `halted_at` and `reason` for each job's first range that cannot be published."""
    range_ends = ranges.selectExpr(
        "job_id", "try_add(last_block, 1) AS first_block", "last_hash AS hash_before"
    )
    expected_parents = range_ends.union(
        spans.select("job_id", "next_block", "saved_hash")
    )
    reason = expr(
        "coalesce(lacking, if(first_parent <> hash_before, 'BROKEN_LINK', NULL))"
    )
    return (
        ranges.join(expected_parents, ["job_id", "first_block"], "left")
        .filter(reason.isNotNull())
        .groupBy("job_id")
        .agg(
            F.min("first_block").alias("halted_at"),
            min_by(reason, "first_block").alias("reason"),
        )
    )
