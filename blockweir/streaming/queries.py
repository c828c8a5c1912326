"""Run the streaming jobs over historical data in a folder of input tables.

Unless a job streams the landed files directly, each table is replayed as a stream of several micro-batches,
with a restart from saved state between batches.
"""

from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from blockweir.blocks.payloads import with_payload_counts
from blockweir.blocks.selection import get_canonical_payloads
from blockweir.chain.rounds import ROUND_KEYS, with_arrival_order
from blockweir.functions.messages import EVM_BLOCK
from blockweir.operators.keyed import join_lookup
from blockweir.operators.running import with_row_numbers
from blockweir.plans.downloads import with_default_settings
from blockweir.sinks.checkpoints import to_resume_points
from blockweir.sinks.table import Batch
from blockweir.sources.answers import FirstAnswerReplay
from blockweir.sources.chains import POLL_KEYS
from blockweir.sources.devnet_chain import DevnetChain
from blockweir.sources.replay import NUM_SLICES, Replay, run_replays, stream_table
from blockweir.sources.tables import SCHEMAS, read_table, read_tables
from blockweir.streaming.alerts import ROWS_PER_BATCH, ChainAlerts
from blockweir.streaming.backlog import RELEASES_PER_BATCH
from blockweir.streaming.changefeed import ReorgFeed
from blockweir.streaming.complete_blocks import CompleteBlockPublisher
from blockweir.streaming.dry_run import DryRun
from blockweir.streaming.finality import FinalBlocks
from blockweir.streaming.follower import NodeFollower
from blockweir.streaming.formats import (
    DevnetBlockFormat,
    EvmBlockFormat,
    IndexedLogReader,
)
from blockweir.streaming.health import EndpointHealth
from blockweir.streaming.ingest import LiveIngest
from blockweir.streaming.log_events import LogEvents
from blockweir.streaming.log_join import BlockLogJoin
from blockweir.streaming.node_landing import NodeLanding
from blockweir.streaming.totals import CanonicalTotals
from blockweir.workspace import materialize, new_folder, create_empty_df

_RESTART_DRILL_MESSAGE = "stopped for the restart drill"


def replay_rounds(raw_blocks: DataFrame) -> Replay:
    """Build a replay that delivers the fetched blocks as complete rounds, in arrival order."""
    rounds = raw_blocks.groupBy(*ROUND_KEYS).agg(F.min("fetch_id").alias("first_id"))
    arrivals = materialize(with_arrival_order(rounds).drop("first_id"))
    return Replay(
        join_lookup(raw_blocks, arrivals, ROUND_KEYS), "arrival", raw_blocks.columns
    )


def _ingest_landed_files(
    spark: SparkSession, data_dir: str, releases_per_batch: int
) -> LiveIngest:
    blocks, logs = (
        stream_table(spark, data_dir, name) for name in ("raw_blocks", "raw_logs")
    )
    folder = new_folder(spark, "live-ingest")
    read_jobs = partial(read_table, spark, data_dir, "ingest_jobs")
    block_format = EvmBlockFormat(read_jobs, IndexedLogReader(logs, f"{folder}/logs"))
    ingest = LiveIngest(
        spark, folder, block_format, releases_per_batch=releases_per_batch
    )
    ingest.adopt(read_table(spark, data_dir, "resume_points"), read_jobs())
    ingest.run(blocks)
    return ingest


def live_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live ingest over the landed files from the saved checkpoints, and return every published version."""
    ingest = _ingest_landed_files(spark, data_dir, RELEASES_PER_BATCH)
    return with_payload_counts(ingest.table.read()).selectExpr(
        "source_id AS fetch_id",
        *ROUND_KEYS,
        "block_number",
        "hash",
        "tx_count",
        "log_count",
    )


def ingest_backlog_by_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog of landed rounds in small commits, and return each job's release history."""
    return (
        _ingest_landed_files(spark, data_dir, releases_per_batch=48)
        .backlog.releases()
        .drop("batch_no")
    )


class _CrashingIngest(LiveIngest):
    """Simulates a crash immediately after publishing a batch."""

    def ingest(self, batch_df: DataFrame, batch: Batch) -> None:
        self.publish(batch_df, batch)
        raise InterruptedError(_RESTART_DRILL_MESSAGE)


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise crash recovery by stopping the live ingest at the worst point, between a publish and its checkpoint.

    A new ingest then resumes using only the saved state. Returns the final checkpoints of the jobs that ran.
    """
    jobs, resume_points, raw_blocks = read_tables(
        spark, data_dir, "ingest_jobs", "resume_points", "raw_blocks"
    )
    folder = new_folder(spark, "restart-drill")
    format_without_logs = EvmBlockFormat(
        lambda: jobs, lambda _: create_empty_df(spark, SCHEMAS["raw_logs"])
    )
    replay = replay_rounds(raw_blocks)
    initial_ingest = LiveIngest(spark, folder, format_without_logs)
    initial_ingest.adopt(resume_points, jobs)
    replay.deliver()
    if replay.remaining:
        initial_ingest.run(replay.stream)
        replay.deliver()
    try:
        _CrashingIngest(spark, folder, format_without_logs).run(replay.stream)
    except InterruptedError:
        pass
    else:
        if not raw_blocks.isEmpty():
            raise RuntimeError("the restart drill did not stop the ingest")

    resumed_ingest = LiveIngest(spark, folder, format_without_logs)
    resumed_ingest.run(replay.stream)
    run_replays(resumed_ingest.run, replay)
    return to_resume_points(
        resumed_ingest.checkpoints.read().filter("last_round IS NOT NULL")
    )


class _CrashingLanding(NodeLanding):
    """Simulates a crash after the first batch has landed but before Spark commits it."""

    def take(self, pending_ranges: DataFrame, batch: Batch) -> None:
        super().take(pending_ranges, batch)
        raise InterruptedError(_RESTART_DRILL_MESSAGE)


def stream_land_from_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every job's data from recorded nodes, with one crash and restart, and return the counts per round."""
    nodes = FirstAnswerReplay(read_table(spark, data_dir, "node_answers"))
    folder = new_folder(spark, "node-landing")
    read_jobs = partial(read_table, spark, data_dir, "ingest_jobs")
    try:
        _CrashingLanding(spark, folder, nodes, rounds_per_batch=2).run(read_jobs)
    except StreamingQueryException as error:
        if _RESTART_DRILL_MESSAGE not in str(error):
            raise
    landing = NodeLanding(spark, folder, nodes)
    landing.run(read_jobs)
    return landing.rounds().withColumnRenamed("round_no", "round_index")


def devnet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live ingest on the devnets, and return every accepted block."""
    ingest = LiveIngest(spark, new_folder(spark, "devnet-ingest"), DevnetBlockFormat())
    run_replays(
        ingest.run, Replay(read_table(spark, data_dir, "devnet_blocks"), "mined_seq")
    )
    return ingest.table.read().selectExpr(
        "source_id AS mined_seq",
        "job_id AS net_id",
        "block_number",
        "block_partition",
        "hash",
        "parent_hash",
        "sha2(block_data, 256) AS payload_sha256",
    )


def follow_nodes_through_reorgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each devnet's node with both a large and a small reorg threshold, and return all published blocks."""
    mined_blocks = read_table(spark, data_dir, "devnet_blocks")
    job_configs = (
        mined_blocks.selectExpr("net_id AS chain_id")
        .distinct()
        .withColumn("reorg_threshold", explode(lit([200, 5])))
    )
    jobs = with_default_settings(
        with_row_numbers(job_configs, job_configs.columns, "job_id")
    )
    follower = NodeFollower(
        spark, new_folder(spark, "follower"), lambda: jobs, DevnetChain(mined_blocks)
    )
    follower.run(block_time_s=None)
    polls = join_lookup(
        follower.polls.read(), jobs.select("job_id", "reorg_threshold"), "job_id"
    )
    return join_lookup(
        follower.table.read().withColumnRenamed("round_no", "poll_no"), polls, POLL_KEYS
    ).selectExpr(
        "reorg_threshold AS threshold",
        "chain_id AS net_id",
        "poll_no",
        "block_number",
        "hash",
        "parent_hash",
        "block_number <= previous_head AS replaces",
    )


def stream_chain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every devnet reorg, including its depth, and for every chain stall."""
    mined_blocks = read_table(spark, data_dir, "devnet_blocks").drop(
        "memo", "transactions"
    )
    job = ChainAlerts(
        spark,
        new_folder(spark, "alerts"),
        origin=(mined_blocks.agg(F.min("mined_seq")).first()[0] or 0) - 1,
    )
    replay = Replay(
        mined_blocks,
        "mined_seq",
        slices=max(NUM_SLICES, mined_blocks.count() // ROWS_PER_BATCH),
    )
    if not replay.remaining:
        job.start(replay.stream).awaitTermination()
    run_replays(job.start, replay)
    return job.alerts()


def ingest_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and summarize every landed round without publishing anything."""
    dry_run = DryRun(spark, "memory")
    dry_run.run(stream_table(spark, data_dir, "raw_blocks"))
    return dry_run.summaries()


def ingest_arrival_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics observed on the ingest stream for each micro-batch of landed blocks."""
    dry_run = DryRun(spark, "memory")
    run_replays(
        dry_run.run, Replay(read_table(spark, data_dir, "raw_blocks"), "fetch_id")
    )
    return dry_run.backlog.arrivals.table.read()


def stream_canonical_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all published rows, and return the canonical chain totals per partition."""
    job = CanonicalTotals(spark, new_folder(spark, "totals"))
    run_replays(
        job.start,
        Replay(read_table(spark, data_dir, "published_blocks"), "publish_seq"),
    )
    return job.totals.read()


def stream_reorg_changefeed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published rows as a change feed of apply and retract events."""
    job = ReorgFeed(spark, new_folder(spark, "changefeed"))
    run_replays(
        job.start,
        Replay(
            read_table(spark, data_dir, "published_blocks").drop("block_data"),
            "publish_seq",
        ),
    )
    return job.feed.read().drop("block_partition")


def stream_finalized_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized blocks, each with the published row that finalized it."""
    published, jobs = read_tables(spark, data_dir, "published_blocks", "ingest_jobs")
    job = FinalBlocks(spark, new_folder(spark, "finality"), jobs)
    run_replays(job.start, Replay(published.drop("block_data"), "publish_seq"))
    return job.final.read().drop("block_partition")


def stream_block_log_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every fetched full block to its logs that arrived within ten minutes of it."""
    raw_blocks, raw_logs = read_tables(spark, data_dir, "raw_blocks", "raw_logs")
    common_columns = ["chain_id", "block_hash", "fetched_at"]
    job = BlockLogJoin(spark, new_folder(spark, "block-log-join"))
    run_replays(
        job.start,
        Replay(
            raw_blocks,
            "fetch_id",
            [*common_columns, "fetch_id", "block_number", "is_light"],
        ),
        Replay(raw_logs, "log_id", [*common_columns, "log_index"]),
    )
    return job.blocks()


def stream_dedupe_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log stream, returning one row per log and one per log removal."""
    columns = ["log_id", "chain_id", "block_hash", "log_index", "removed", "address"]
    job = LogEvents(spark, new_folder(spark, "log-events"))
    run_replays(
        job.start, Replay(read_table(spark, data_dir, "raw_logs"), "log_id", columns)
    )
    return job.events.read()


def stream_endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's error rate and latency over one-hour windows that slide every 15 minutes."""
    job = EndpointHealth(spark, new_folder(spark, "endpoint-health"))
    run_replays(job.start, Replay(read_table(spark, data_dir, "rpc_calls"), "call_id"))
    return job.windows()
