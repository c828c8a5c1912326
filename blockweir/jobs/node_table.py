"""Query nodes as a virtual table of blocks, without ingesting any data."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    create_map,
    explode,
    isnotnull,
    lit,
    lower,
)

from blockweir.functions.common import array_size_or_zero
from blockweir.jobs.download import with_end_block
from blockweir.operators.ranges import make_spans_disjoint, join_points, overlaps
from blockweir.sources.answers import FirstAnswerReplay
from blockweir.sources.node_source import (
    JobScanSpec,
    Span,
    collect_scan_specs,
    scan_block_numbers,
)
from blockweir.sources.nodes import LiveNodes
from blockweir.sources.replies import parse_block, parse_logs
from blockweir.workspace import materialize

# Maximum number of spans pushed down to the source. Above this, it only gets each job's min and max block number.
PLANNED_SPANS = 200_000


class NodeTable:
    """A virtual table of each job's blocks, from `start_block` to its stop block or the chain head.

    The head is fetched once, at construction. Scan tasks call live nodes through their own transport, while recorded
    responses are joined to the scanned rows.

    A read returns one row per job and `block_number`, with its range's `first_block` and `last_block`, the raw `block`
    and its raw `logs`. Either is null if its request got no response. A `light` read fetches headers and no logs.
    """

    def __init__(self, jobs: DataFrame, nodes: LiveNodes | FirstAnswerReplay):
        self._nodes = nodes
        self._jobs = with_end_block(jobs, nodes).filter("start_block <= end_block")
        self._offers = {spec.job_id: spec for spec in collect_scan_specs(self._jobs)}

    def read(self, light: bool = False) -> DataFrame:
        """Read all available blocks. Filters on block number, job or chain prune the requested ranges.

        Call this separately for each branch of a query that applies different filters.
        """
        return self._scan(
            {
                spec: [(spec.start_block, spec.end_block)]
                for spec in self._offers.values()
            },
            light,
        )

    def read_spans(
        self, spans: DataFrame, light: bool = False, planned_spans: int = PLANNED_SPANS
    ) -> DataFrame:
        """Read the blocks within any of `spans`, each a `chain_id` with inclusive `low` and `high` bounds."""
        job_spans = self._jobs.selectExpr(
            "job_id", "chain_id", "start_block AS low", "end_block AS high"
        )
        exact_spans = materialize(
            overlaps(
                job_spans,
                materialize(make_spans_disjoint(spans, ["chain_id"])),
                ["chain_id"],
            )
        )
        pushdown_spans = exact_spans = exact_spans.select("job_id", "low", "high")
        if exact_spans.count() > planned_spans:
            pushdown_spans = exact_spans.groupBy("job_id").agg(
                F.min("low"), F.max("high")
            )
        spans_by_job = defaultdict(list)
        for job_id, low, high in sorted(pushdown_spans.collect()):
            spans_by_job[self._offers[job_id]].append((low, high))
        df = self._scan(spans_by_job, light)
        if pushdown_spans is exact_spans:
            return df
        return join_points(
            exact_spans, col("low"), col("high"), df, "block_number", ["job_id"]
        ).select(df.columns)

    def calls_of_a_full_scan(self, light: bool = False) -> int:
        """Return the number of calls made by an unfiltered read."""
        num_ranges = sum(
            len(range(spec.start_block, spec.end_block + 1, spec.batch_size))
            for spec in self._offers.values()
        )
        return num_ranges if light else 2 * num_ranges

    def _scan(
        self, spans_by_job: dict[JobScanSpec, list[Span]], light: bool
    ) -> DataFrame:
        spark = self._jobs.sparkSession
        text_cols = ("block_text", "logs_text")
        if isinstance(self._nodes, FirstAnswerReplay):
            return self._nodes.answer_numbers(
                scan_block_numbers(spark, spans_by_job).drop(*text_cols), light
            )
        fetched = scan_block_numbers(spark, spans_by_job, self._nodes.client(), light)
        return fetched.withColumns(
            {"block": parse_block("block_text"), "logs": parse_logs("logs_text")}
        ).drop(*text_cols)


def summarize_blocks(df: DataFrame) -> DataFrame:
    """Return lowercase hashes and transaction and log counts for the non-null blocks in a `NodeTable` read."""
    return df.filter("block IS NOT NULL").select(
        "job_id",
        "block_number",
        lower("block.block_hash").alias("hash"),
        lower("block.parent_hash").alias("parent_hash"),
        array_size_or_zero("block.transactions").alias("tx_count"),
        array_size("logs").cast("bigint").alias("log_count"),
    )


def calls_made(df: DataFrame, light: bool = False) -> DataFrame:
    """List the calls made by a `NodeTable` read, with their range, `rpc_method` and `answered` flag."""
    column_by_method = (
        {"get_light_blocks": "block"}
        if light
        else {"get_blocks": "block", "get_logs": "logs"}
    )
    calls = create_map(
        *(
            item
            for method, column in column_by_method.items()
            for item in (lit(method), isnotnull(column))
        )
    )
    call = explode(calls).alias("rpc_method", "answered")
    return df.select("job_id", "first_block", "last_block", call).distinct()
