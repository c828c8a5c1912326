"""Download each job's block ranges from nodes."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    try_add,
    try_multiply,
    when,
)

from blockweir.functions.common import or_zero, job_size_setting
from blockweir.functions.labels import ARCHIVE_PREFIX, endpoint_address
from blockweir.functions.quantities import div
from blockweir.jobs.reply_ingest import extract_reply_blocks
from blockweir.operators.keyed import join_lookup, latest
from blockweir.operators.ranges import NO_UPPER_BOUND
from blockweir.plans.downloads import split_into_ranges
from blockweir.plans.endpoints import validate_endpoints
from blockweir.quality.known_counts import check_answers
from blockweir.sinks.landing import LandedTables, range_outcomes
from blockweir.sinks.maintenance import run_periodic_maintenance
from blockweir.sinks.table import Table
from blockweir.sources.call_log import CallLoggingNodes
from blockweir.sources.nodes import FetchSettings, Nodes
from blockweir.sources.probes import probe_endpoints, record_responses
from blockweir.sources.replies import decode_replies
from blockweir.workspace import materialize, temporary_steps

REQUEST_COLUMNS = [
    "job_id",
    "chain_id",
    "round_no",
    "turn",
    "first_block",
    "last_block",
    "rpc_method",
]

# Maximum number of ranges a job requests in one pass.
MAX_RANGES_PER_PASS = 65_536

_FIRST_PASS_RANGES = 1024
_PASS_GROWTH_FACTOR = 8

_RANGES_SCHEMA = """
    job_id bigint, first_block bigint, last_block bigint, reply_id bigint, logs_reply_id bigint,
    failed_attempts bigint, block_count bigint, log_count bigint, lacking string"""


def find_healthy_endpoints(
    jobs: DataFrame,
    endpoints: DataFrame,
    settings: FetchSettings = FetchSettings(),
    known_counts: DataFrame | None = None,
) -> DataFrame:
    """Probe endpoints at the lowest block the jobs need and return one row per endpoint and verified capability.

    If `known_counts` is given, those blocks are also requested from every endpoint, and endpoints with mismatched
    counts are excluded. Raises ValueError if a usable endpoint reports a different chain than configured, or if a
    job's chain has no remaining endpoint for blocks or for logs.
    """
    start_blocks = jobs.groupBy("chain_id").agg(
        min_by("job_id", "start_block").alias("job_id"),
        F.min("start_block").alias("block_number"),
    )
    targets = endpoints.filter("weight > 0").join(start_blocks, "chain_id")
    if known_counts is not None:
        spot_checks = targets.drop("block_number").join(
            known_counts.select("chain_id", "block_number").distinct(), "chain_id"
        )
        count_mismatches = check_answers(
            record_responses(spot_checks, settings), known_counts
        ).filter("deviates")
        targets = targets.join(
            count_mismatches.select("endpoint_id").distinct(),
            "endpoint_id",
            "left_anti",
        )
    probes = probe_endpoints(targets, settings)
    usable_endpoints = materialize(
        validate_endpoints(probes).filter("usable").join(endpoints, "endpoint_id")
    )
    if mismatch := usable_endpoints.filter("reported_chain_id <> chain_id").first():
        raise ValueError(
            f"endpoint {mismatch.endpoint_id} serves chain {mismatch.reported_chain_id}, not {mismatch.chain_id}"
        )
    covered_chains = (
        usable_endpoints.groupBy("chain_id")
        .agg(expr("any(serves_blocks) AND any(serves_logs) AS fully"))
        .filter("fully")
    )
    if uncovered_chain := start_blocks.join(
        covered_chains, "chain_id", "left_anti"
    ).first():
        raise ValueError(
            f"chain {uncovered_chain.chain_id} lacks a working endpoint for its blocks or for its logs"
        )
    address = endpoint_address(col("url"))
    urls = array(
        when(col("serves_blocks"), address),
        when(col("serves_logs"), concat(lit(ARCHIVE_PREFIX), address)),
    )
    return usable_endpoints.select(
        "endpoint_id", "chain_id", explode(array_compact(urls)).alias("url"), "weight"
    )


def split_spans_into_ranges(spans: DataFrame) -> DataFrame:
    """Split spans from `next_block` to `end_block` into ranges with inclusive bounds, numbered by `turn`."""
    bounds = {
        "first_block": col("range_start"),
        "last_block": col("range_end") - 1,
        "turn": col("range_no"),
    }
    return split_into_ranges(spans).withColumns(bounds)


def build_block_and_log_requests(ranges: DataFrame) -> DataFrame:
    """Build one block request and one log request for each range."""
    return ranges.withColumn(
        "rpc_method", explode(lit(["get_blocks", "get_logs"]))
    ).select(REQUEST_COLUMNS)


def build_head_requests(jobs: DataFrame, round_no: str = "0L") -> DataFrame:
    """Build a chain head request for each `job_id` and `chain_id`."""
    placeholder_exprs = [
        "0L AS turn",
        "bigint(NULL) AS first_block",
        "bigint(NULL) AS last_block",
    ]
    return jobs.selectExpr(
        "job_id",
        "chain_id",
        f"{round_no} AS round_no",
        *placeholder_exprs,
        "'get_latest' AS rpc_method",
    )


def with_end_block(jobs: DataFrame, nodes: Nodes) -> DataFrame:
    """Add `chain_latest`, the head reported by each job's nodes, and `end_block`, the last block it can fetch now."""
    heads = extract_reply_blocks(
        decode_replies(nodes.ask(build_head_requests(jobs))), "job_id"
    )
    jobs_with_heads = jobs.join(
        heads.selectExpr("job_id", "block_number AS chain_latest"), "job_id", "left"
    )
    end_block = when(isnotnull("chain_latest"), least("stop_block", "chain_latest"))
    return materialize(jobs_with_heads.withColumn("end_block", end_block))


def iter_pass_sizes(max_ranges: int) -> Iterator[int]:
    """Yield the number of ranges per job for each pass, starting small to limit wasted work on an early halt."""
    if max_ranges < 1:
        raise ValueError("a pass must take at least one range")
    size = _FIRST_PASS_RANGES
    while True:
        yield (size := min(size, max_ranges))
        size *= _PASS_GROWTH_FACTOR


def _pass_end_block(ranges: int) -> Column:
    """Return the last block of a job's next `ranges` ranges, starting from `next_block`."""
    num_blocks = try_multiply(
        job_size_setting("batch_size"), lit(ranges).cast("bigint")
    )
    return least(
        "end_block",
        coalesce(
            try_add(_align_to_batch_start("next_block") - 1, num_blocks),
            lit(NO_UPPER_BOUND),
        ),
    )


def build_pass_requests(spans: DataFrame, ranges: int) -> DataFrame:
    """Build the requests for one pass. Ranges and rounds are numbered from `start_block`, even when resuming."""
    aligned_spans = spans.withColumns(
        {
            "resume_at": col("next_block"),
            "next_block": _align_to_batch_start("next_block"),
            "end_block": _pass_end_block(ranges),
        }
    )
    range_index = div(
        col("first_block") - col("start_block"), job_size_setting("batch_size")
    )
    position_cols = {
        "turn": range_index,
        "round_no": div(range_index, job_size_setting("task_limit")),
        "first_block": greatest("first_block", "resume_at"),
    }
    return build_block_and_log_requests(
        split_spans_into_ranges(aligned_spans).withColumns(position_cols)
    )


def _align_to_batch_start(block_col: str) -> Column:
    return col(block_col) - (col(block_col) - col("start_block")) % job_size_setting(
        "batch_size"
    )


def job_status(halt_reason: Column) -> Column:
    """Return the job status: NO_HEAD, its halt reason, COMPLETE at `stop_block`, or WAITING at the chain head."""
    caught_up_status = when(
        col("stop_block") <= col("chain_latest"), "COMPLETE"
    ).otherwise("WAITING")
    return when(isnull("chain_latest"), "NO_HEAD").otherwise(
        coalesce(halt_reason, caught_up_status)
    )


class Downloader:
    """Downloads blocks and logs from `nodes` into the `landed` tables under `folder`, fetching ranges in parallel.

    Intended for finalized history, where a round does not have to wait for the previous one to be validated. Node
    replies must list their attempts, all of which are logged to `calls`.
    """

    def __init__(self, spark: SparkSession, folder: str, nodes: Nodes):
        self._nodes = CallLoggingNodes(spark, f"{folder}/calls", nodes)
        self.calls = self._nodes.calls
        self.landed = LandedTables(spark, folder)
        self.complete = Table(spark, f"{folder}/complete_ranges", schema=_RANGES_SCHEMA)
        self.positions = Table(spark, f"{folder}/last_ranges", schema=_RANGES_SCHEMA)
        self.report = Table(spark, f"{folder}/report")

    @temporary_steps()
    def run(self, jobs: DataFrame, ranges: int = MAX_RANGES_PER_PASS) -> DataFrame:
        """Resume each job and download up to its stop block or the chain head, at most `ranges` ranges per commit.

        A job halts at its first range with missing blocks (NO_BLOCKS) or logs (NO_LOGS), which the next run retries.
        Data fetched beyond that range is discarded, so results do not depend on the pass size.
        Saves and returns each job's `status`, `next_block`, `end_block` and totals.
        """
        jobs = with_end_block(jobs, self._nodes)
        spans = materialize(self._with_position(jobs))
        for pass_size in iter_pass_sizes(ranges):
            if (spans := spans.filter("next_block <= end_block")).isEmpty():
                break
            self._take_pass(spans, pass_size)
            spans = self._with_position(jobs).filter("lacking IS NULL")
        count_cols = ["failed_attempts", "block_count", "log_count"]
        totals = (
            self.ranges()
            .groupBy("job_id")
            .agg(*(F.sum(name).alias(name) for name in count_cols))
        )
        status = job_status(col("lacking")).alias("status")
        job_summaries = self._with_position(jobs).join(totals, "job_id", "left")
        self.report.replace(
            job_summaries.select(
                "job_id", status, "next_block", "end_block", *map(or_zero, count_cols)
            )
        )
        return self.report.read()

    def ranges(self) -> DataFrame:
        """Return each job's completed ranges and any it halted at, with reply IDs, failure counts and row counts."""
        return self.complete.read().union(
            self.positions.read().filter("lacking IS NOT NULL")
        )

    def _with_position(self, jobs: DataFrame) -> DataFrame:
        resume_at = expr("if(lacking IS NULL, last_block + 1, first_block)")
        job_positions = jobs.join(self.positions.read(), "job_id", "left")
        return job_positions.select(
            *jobs.columns,
            "lacking",
            greatest("start_block", resume_at).alias("next_block"),
        )

    @temporary_steps()
    def _take_pass(self, spans: DataFrame, pass_size: int) -> None:
        """Run one pass. Positions are committed last, so an interrupted pass resumes from its stored replies."""
        batch = self.positions.head().next_batch("passes")
        decoded = self.landed.replies_of(
            batch, lambda: self._nodes.ask(build_pass_requests(spans, pass_size))
        )
        outcomes = materialize(range_outcomes(decoded))
        halts = (
            outcomes.filter("lacking IS NOT NULL")
            .groupBy("job_id")
            .agg(F.min("first_block").alias("halted_at"))
        )
        landed_counts = {
            name: when(isnull("lacking"), col(name)).otherwise(0)
            for name in ("block_count", "log_count")
        }
        retained_ranges = join_lookup(outcomes, halts, "job_id").filter(
            "halted_at IS NULL OR first_block <= halted_at"
        )
        retained_ranges = materialize(retained_ranges.withColumns(landed_counts))
        columns = self.complete.read([]).columns
        self.landed.append(decoded, retained_ranges.filter("lacking IS NULL"), batch)
        self.complete.append(
            retained_ranges.filter("lacking IS NULL").select(columns), batch
        )
        self.positions.upsert(
            latest(retained_ranges.select(columns), ["job_id"], "first_block"),
            ["job_id"],
            batch,
        )
        run_periodic_maintenance(
            batch, self.complete, self.positions, *self.landed.tables
        )
