"""Stream blocks and logs from nodes into landing tables, using a block number per job as the offset."""

from collections.abc import Callable
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from blockweir.blocks.selection import tx_count
from blockweir.chain.rounds import ROUND_KEYS
from blockweir.functions.common import or_zero
from blockweir.jobs.download import build_block_and_log_requests, with_end_block
from blockweir.monitoring.observed import ObservedBatches
from blockweir.operators.keyed import join_lookup
from blockweir.sinks.landing import RANGE_KEY, LandedTables, range_outcomes
from blockweir.sinks.table import Batch, Table
from blockweir.sources.node_source import collect_scan_specs, stream_ranges
from blockweir.sources.nodes import Nodes
from blockweir.streaming.runner import run_batches
from blockweir.workspace import materialize, temporary_steps

ROUNDS_PER_BATCH = 256

_RANGES_SCHEMA = """
    job_id bigint, round_no bigint, first_block bigint, last_block bigint, chain_latest bigint, lacking string"""


class NodeLanding:
    """Loads the `landed` tables under `folder` from live or recorded `nodes`.

    A range is landed only if both its block and log requests succeed. Otherwise it is recorded as failed and its job
    continues; continuity between ranges is checked by the ingest. `ranges` records every attempted range and `metrics`
    every batch. Progress is stored only in Spark's offset log, and a restart writes no duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        nodes: Nodes,
        rounds_per_batch: int = ROUNDS_PER_BATCH,
    ):
        self._spark = spark
        self._folder = folder
        self._nodes = nodes
        self._rounds_per_batch = rounds_per_batch
        self.landed = LandedTables(spark, folder)
        self._retried = LandedTables(spark, folder, replies="last_retries")
        self.ranges = Table(spark, f"{folder}/ranges", schema=_RANGES_SCHEMA)
        self.metrics = ObservedBatches(
            spark,
            f"{folder}/metrics",
            range_count=count("*"),
            blocks_asked=F.sum(col("last_block") - col("first_block") + 1),
            first_block=F.min("first_block"),
            last_block=F.max("last_block"),
            furthest_behind=F.max(col("chain_latest") - col("last_block")),
        )

    def run(
        self,
        read_jobs: Callable[[], DataFrame],
        every_s: float | None = None,
        stop: Event | None = None,
    ) -> None:
        """Land data up to each job's stop block or its chain head, then return.

        If `every_s` is given, reload the jobs and poll the chain heads at that interval until `stop` is set.
        """
        while True:
            with temporary_steps():
                scan_specs = collect_scan_specs(
                    with_end_block(read_jobs(), self._nodes)
                )
            pending_ranges = stream_ranges(
                self._spark, scan_specs, self._rounds_per_batch
            )
            self.metrics.run(
                pending_ranges, self._start, wait=StreamingQuery.processAllAvailable
            )
            if every_s is None or (stop or Event()).wait(every_s):
                return

    def take(self, pending_ranges: DataFrame, batch: Batch) -> None:
        """Download and land one micro-batch of ranges."""
        pending_ranges = materialize(pending_ranges, self._spark)
        if not self.ranges.head().includes(batch):
            self.ranges.append(self._land(self.landed, pending_ranges, batch), batch)

    @temporary_steps()
    def retry(self, jobs: DataFrame) -> None:
        """Retry the failed ranges of `jobs` once, and land the successful ones under their original rounds.

        Must not run concurrently with the stream. After an interruption it completes the same retry without duplicates.
        """
        batch = self.ranges.head().next_batch("retries")
        failed_ranges = join_lookup(
            self.set_aside().drop("lacking"),
            jobs.select("job_id", "chain_id"),
            "job_id",
            "inner",
        )
        # Rehash the endpoint rotation offset, so a range does not always start with the endpoint it failed on.
        failed_ranges = materialize(
            failed_ranges.withColumn(
                "turn", pmod(xxhash64(*RANGE_KEY, lit(batch.number)), 1 << 31)
            )
        )
        if not failed_ranges.isEmpty():
            self.ranges.append(
                self._land(self._retried, failed_ranges, batch).filter(
                    "lacking IS NULL"
                ),
                batch,
            )

    def set_aside(self) -> DataFrame:
        """Return the failed ranges that have not landed yet. `lacking` shows what the first attempt was missing."""
        attempts = self.ranges.read()
        return attempts.filter("lacking IS NOT NULL").join(
            attempts.filter("lacking IS NULL"), RANGE_KEY, "left_anti"
        )

    def rounds(self) -> DataFrame:
        """Return the block bounds, observed chain head, range count and landed data counts per job and round."""
        round_stats = (
            self.ranges.read()
            .groupBy(ROUND_KEYS)
            .agg(
                F.min("first_block").alias("first_block"),
                F.max("last_block").alias("last_block"),
                F.max("chain_latest").alias("chain_head"),
                count_distinct("first_block").alias("range_count"),
            )
        )
        tx_counts = self.landed.blocks.read().select(*ROUND_KEYS, tx_count())
        block_stats = tx_counts.groupBy(ROUND_KEYS).agg(
            count("*").alias("block_count"), F.sum("tx_count").alias("tx_count")
        )
        log_stats = (
            self.landed.logs.read()
            .groupBy(ROUND_KEYS)
            .agg(count("*").alias("log_count"))
        )
        counts = map(or_zero, ["block_count", "tx_count", "log_count"])
        return (
            round_stats.join(block_stats, ROUND_KEYS, "left")
            .join(log_stats, ROUND_KEYS, "left")
            .select(*round_stats.columns, *counts)
        )

    def _land(
        self, tables: LandedTables, pending_ranges: DataFrame, batch: Batch
    ) -> DataFrame:
        """Download ranges into `tables`, and return the rows to append to the `ranges` table."""
        responses = tables.replies_of(
            batch, lambda: self._nodes.ask(build_block_and_log_requests(pending_ranges))
        )
        outcomes = materialize(range_outcomes(responses))
        tables.append(responses, outcomes.filter("lacking IS NULL"), batch)
        return pending_ranges.join(outcomes, RANGE_KEY).select(
            *RANGE_KEY, "chain_latest", "lacking"
        )

    def _start(self, pending_ranges: DataFrame) -> StreamingQuery:
        return run_batches(
            pending_ranges,
            self.take,
            f"{self._folder}/progress",
            "0 seconds",
            [*self.landed.tables, self.ranges],
        )
