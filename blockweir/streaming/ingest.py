"""Live ingest: validate each landed round, publish the accepted rounds, and checkpoint every job's window."""

import logging
import time
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, expr, lit

from blockweir.chain import window
from blockweir.chain.rounds import ROUND_KEYS, RoundEvaluation, evaluate_rounds
from blockweir.operators.keyed import join_lookup
from blockweir.operators.running import with_row_numbers
from blockweir.sinks.block_table import BlockTable
from blockweir.sinks.checkpoints import (
    Checkpoints,
    build_checkpoints,
    parse_resume_points,
)
from blockweir.sinks.table import Batch, Table
from blockweir.streaming.backlog import RELEASES_PER_BATCH, Backlog
from blockweir.streaming.formats import BlockFormat
from blockweir.workspace import materialize

_LOG = logging.getLogger(__name__)

_PUBLISHED_FILTER = f"status = '{window.OK}' AND NOT is_light"
_VERDICTS_SCHEMA = f"job_id bigint, {window.VERDICT_FIELDS}, batch_no bigint, finished_at timestamp, publish_ms bigint"


class LiveIngest:
    """Streaming ingest that writes the `blocks`, `checkpoints`, `verdicts` and `late` tables under `folder`.

    Rounds are buffered in `backlog` until complete, then released in batches of at most `releases_per_batch` budgets
    per job. Rows that arrive after their round, or a later round of the same job, was evaluated are marked LATE and
    stored in `late`. Each table tracks its last committed batch, and checkpoints are saved last. After a failure at any
    point, a restart therefore evaluates the same batch against the same windows and performs only the missing writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        block_format: BlockFormat,
        partition_size: int | None = None,
        releases_per_batch: int = RELEASES_PER_BATCH,
    ):
        self.format = block_format
        self.table = BlockTable(spark, f"{folder}/blocks", partition_size)
        self.checkpoints = Checkpoints(spark, f"{folder}/checkpoints")
        self.verdicts = Table(spark, f"{folder}/verdicts", schema=_VERDICTS_SCHEMA)
        self.late = Table(spark, f"{folder}/late")
        self.tables = [self.table, self.verdicts, self.checkpoints]
        self.backlog = Backlog(
            spark,
            folder,
            block_format,
            self.ingest,
            self.tables,
            releases_per_batch,
            block_format.prepare,
        )

    def adopt(self, resume_points: DataFrame, jobs: DataFrame) -> None:
        """Initialize checkpoints from external resume points for jobs that do not have a checkpoint yet."""
        initial_checkpoints = build_checkpoints(
            parse_resume_points(resume_points), jobs
        )
        self.checkpoints.save(
            initial_checkpoints.join(self.checkpoints.read(), "job_id", "left_anti")
        )

    def run(
        self,
        landed_blocks: DataFrame,
        every_s: float | None = None,
        stop: Event | None = None,
    ) -> None:
        """Ingest a stream of landed blocks until caught up, or every `every_s` seconds until `stop` is set."""
        self.backlog.run(landed_blocks, every_s, stop)

    def ingest(self, batch_df: DataFrame, batch: Batch) -> None:
        """Publish one batch of complete rounds, then checkpoint the resulting windows."""
        if not self.checkpoints.head().includes(batch):
            self.checkpoints.save(self.publish(batch_df, batch).checkpoints, batch)

    def publish(self, batch_df: DataFrame, batch: Batch) -> RoundEvaluation:
        """Evaluate a batch against the checkpointed windows, and write its accepted blocks and verdicts."""
        keys = materialize(self.format.keys(batch_df))
        evaluation = evaluate_rounds(
            keys, self.format.jobs(keys), self.checkpoints.read(), self.format.rule
        )
        publish_ms = None
        if not self.table.head().includes(batch):
            start_time = time.monotonic()
            accepted = join_lookup(
                keys,
                evaluation.verdicts.filter(_PUBLISHED_FILTER).select(
                    *ROUND_KEYS, "arrival"
                ),
                ROUND_KEYS,
                "inner",
            )
            sort_columns = ["arrival", "round_no", "block_number"]
            numbered = with_row_numbers(
                accepted.select("fetch_id", "chain_id", "block_hash", *sort_columns),
                sort_columns,
                "position",
            )
            self.table.publish(self.format.encode(numbered, batch_df), batch)
            publish_ms = round(1000 * (time.monotonic() - start_time))
        if not self.verdicts.head().includes(batch):
            self._record(evaluation.verdicts, batch_df, batch, publish_ms)
        return evaluation

    def _record(
        self,
        verdicts: DataFrame,
        batch_df: DataFrame,
        batch: Batch,
        publish_ms: int | None,
    ) -> None:
        verdicts_with_metadata = verdicts.select(
            "*",
            lit(batch.number).cast("bigint").alias("batch_no"),
            current_timestamp().alias("finished_at"),
            lit(publish_ms).cast("bigint").alias("publish_ms"),
        )
        is_late = col("status") == window.LATE
        is_too_deep = col("status") == window.TOO_DEEP
        late_count, too_deep_count = verdicts.agg(
            count_if(is_late), count_if(is_too_deep)
        ).first()
        if late_count:
            late_rounds = (
                verdicts.filter(is_late)
                .select(ROUND_KEYS)
                .toDF(*self.format.round_columns)
            )
            self.late.append(
                join_lookup(batch_df, late_rounds, late_rounds.columns, "left_semi"),
                batch,
            )
            _LOG.error(
                "batch %d has rows of %d rounds that were judged before; see the table late",
                batch.number,
                late_count,
            )
        if too_deep_count:
            _LOG.warning(
                "batch %d ended %d jobs on a reorg deeper than their threshold",
                batch.number,
                too_deep_count,
            )
        self.verdicts.append(verdicts_with_metadata, batch)

    def ended_jobs(self) -> DataFrame:
        """Return each job and round that hit a reorg deeper than the job's window. These need manual intervention."""
        terminated_jobs = self.checkpoints.read().filter(
            col("last_status") == window.TOO_DEEP
        )
        return terminated_jobs.selectExpr("job_id", "last_round AS round_no")

    def batch_metrics(self) -> DataFrame:
        """Return per-batch metrics: rounds, reorgs, late rounds, full blocks downloaded and published, publish time."""
        return (
            self.verdicts.read()
            .groupBy("batch_no")
            .agg(
                count("*").alias("rounds"),
                count_if(col("status") == window.REORG).alias("reorgs"),
                count_if(col("status") == window.LATE).alias("late_rounds"),
                expr("sum(if(is_light, 0, block_count))").alias("blocks_downloaded"),
                expr(f"sum(if({_PUBLISHED_FILTER}, block_count, 0))").alias(
                    "blocks_published"
                ),
                F.max("publish_ms").alias("publish_ms"),
            )
        )

    def publishes(self) -> DataFrame:
        """Return each published round as a task for `to_task_timings`, using its batch's publish duration."""
        return (
            self.verdicts.read()
            .filter(_PUBLISHED_FILTER)
            .selectExpr(
                *ROUND_KEYS,
                "'publish' AS task_type",
                "last_block - block_count + 1 AS first_block",
                "last_block",
                "finished_at",
                "publish_ms AS duration_ms",
            )
        )
