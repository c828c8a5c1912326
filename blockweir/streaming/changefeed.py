"""A change feed of APPLY and RETRACT events on the block table, for consumers that can roll back reorged blocks."""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from blockweir.chain.reads import scan_spans
from blockweir.functions.common import block_partition
from blockweir.functions.quantities import div
from blockweir.operators.crossings import find_next_crossing
from blockweir.operators.keyed import join_lookup, latest, spread
from blockweir.operators.running import highest, over_earlier, row_count
from blockweir.sinks.table import Batch, Table
from blockweir.streaming.runner import run_batches
from blockweir.workspace import materialize

SEGMENT_ROWS = 100_000

_BLOCK_KEYS = ["job_id", "block_number"]
_INPUT_COLUMNS = [*_BLOCK_KEYS, "hash", "publish_seq"]
_FEED_SCHEMA = "cause_seq bigint, action string, block_number bigint, job_id bigint, hash string, block_partition bigint"


def compute_validity_intervals(
    published: DataFrame, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Return the rows that made a block live, with the retracting row's `publish_seq`, if any, as `retracted_by`.

    A row is applied unless its hash is already live at its block number. Applying it retracts the job's live blocks at
    or above that number. Each job is folded with a stack of live blocks, in parallel segments of `segment_rows` rows.
    Single-segment jobs need no further work; for longer jobs, see `_merge_segments`.
    """
    rows = published.select(_INPUT_COLUMNS)
    long_jobs = materialize(
        rows.groupBy("job_id").count().where(col("count") > segment_rows)
    )
    short_job_rows = join_lookup(rows, long_jobs, "job_id", "left_anti")
    folded_dfs = [
        _folded(
            short_job_rows.selectExpr("*", "0L AS stretch", "true AS surely_applied")
        )
    ]
    if not long_jobs.isEmpty():
        folded_dfs += _merge_segments(
            join_lookup(rows, long_jobs, "job_id", "left_semi"), segment_rows
        )
    return reduce(
        DataFrame.union,
        (
            df.where("applied").select(*_INPUT_COLUMNS, "retracted_by")
            for df in folded_dfs
        ),
    )


def _merge_segments(rows: DataFrame, segment_rows: int) -> list[DataFrame]:
    """Fold multi-segment jobs and reconcile the results across segment boundaries.

    A segment cannot tell whether a block repeated from an earlier segment is still live, so it assumes that it is.
    Retractions are then resolved across segments, and jobs where the assumption was wrong are corrected and refolded.
    Each pass finalizes at least one more segment per job. More than two passes are needed only when reapplied blocks
    cascade across segment boundaries.
    """
    segmented = over_earlier(rows, ["job_id"], ["publish_seq"], place=row_count())
    segmented = materialize(
        segmented.select(*_INPUT_COLUMNS, div("place", segment_rows).alias("stretch"))
    )
    rows = over_earlier(
        segmented,
        _BLOCK_KEYS,
        ["publish_seq"],
        last=highest(struct("publish_seq", "hash")),
    ).selectExpr(
        *segmented.columns,
        "last.publish_seq AS last_seq",
        "last.hash IS DISTINCT FROM hash AS surely_applied",
    )
    block_number = col("block_number")
    converged_dfs = []
    while True:
        folded = _folded(rows).drop("retracted_by")
        crossings = find_next_crossing(
            folded,
            folded.where("applied"),
            ["job_id"],
            "publish_seq",
            "block_number",
            block_number,
            False,
        )
        intervals = materialize(
            crossings.withColumnRenamed("reached_at", "retracted_by")
        )
        previous_versions = intervals.selectExpr(
            "publish_seq AS last_seq", "retracted_by AS last_ended"
        )
        reapplied = (
            folded.where("NOT applied")
            .join(previous_versions, "last_seq")
            .where("last_ended < publish_seq")
        )
        if reapplied.isEmpty():
            return [*converged_dfs, intervals]
        changed_jobs = reapplied.select("job_id").distinct()
        converged_dfs.append(
            join_lookup(intervals, changed_jobs, "job_id", "left_anti")
        )
        rows = (
            join_lookup(folded, changed_jobs, "job_id", "left_semi")
            .join(reapplied.select("publish_seq", "last_ended"), "publish_seq", "left")
            .selectExpr(
                *segmented.columns,
                "last_seq",
                "surely_applied OR last_ended IS NOT NULL AS surely_applied",
            )
        )


def _folded(rows: DataFrame) -> DataFrame:
    """Add `applied` and `retracted_by`, computed independently within each segment."""
    ordered = rows.repartition("job_id", "stretch").sortWithinPartitions(
        "job_id", "stretch", "publish_seq"
    )
    initialized = ordered.selectExpr(
        "*", "false AS applied", "bigint(NULL) AS retracted_by"
    )
    return materialize(
        initialized.mapInArrow(
            partial(_fold_segments, to_arrow_schema(initialized.schema)),
            initialized.schema,
        )
    )


def _fold_segments(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Mark the applied and retracted rows of each segment using a stack of live blocks.

    A row that is not `surely_applied` repeats an earlier block. If that block precedes the segment, it is assumed live
    until a row with a lower block number is applied.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, segment in groupby(rows, itemgetter("job_id", "stretch")):
        segment, stack = list(segment), []
        for row in segment:
            index = bisect_left(
                stack, row["block_number"], key=itemgetter("block_number")
            )
            is_live = index < len(stack) and all(
                stack[index][name] == row[name] for name in ("block_number", "hash")
            )
            if not is_live and (row["surely_applied"] or index > 0):
                for retracted in stack[index:]:
                    retracted["retracted_by"] = row["publish_seq"]
                stack[index:], row["applied"] = [row], True
        yield pa.RecordBatch.from_pylist(segment, schema)


class ReorgFeed:
    """Appends change events from `compute_validity_intervals` to the `feed` table under `folder`, exactly once.

    A job's rows must not arrive out of order across batches.

    Any block a job has published may still be live, which is too much streaming state for one key. The feed itself
    serves as the state instead: each batch reads back the partitions at or above each job's lowest incoming block.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.feed = Table(
            spark, f"{folder}/feed", "block_partition", ["cause_seq"], _FEED_SCHEMA
        )
        self._heights = Table(
            spark, f"{folder}/heights", schema="job_id bigint, high bigint"
        )

    def start(
        self, published: DataFrame | Table, every: str | None = None
    ) -> StreamingQuery:
        """Start the change feed query on a stream of published rows or a block table."""
        tables = [self.feed, self._heights]
        return run_batches(
            published, self._extend, f"{self.folder}/progress", every, tables
        )

    def _extend(self, rows: DataFrame, batch: Batch) -> None:
        if not self.feed.head().includes(batch):
            intervals = compute_validity_intervals(
                materialize(
                    rows.select(_INPUT_COLUMNS).unionByName(
                        self._live_blocks_in_reach(rows)
                    )
                )
            )
            incoming = rows.selectExpr("publish_seq", "publish_seq AS applied_by")
            unpivot_actions = expr(
                "stack(2, applied_by, 'APPLY', retracted_by, 'RETRACT') AS (cause_seq, action)"
            )
            events = intervals.join(incoming, "publish_seq", "left").select(
                unpivot_actions, "block_number", "job_id", "hash"
            )
            self.feed.append(
                events.where("cause_seq IS NOT NULL").select("*", block_partition()),
                batch,
            )
        self._heights.merge(
            rows.selectExpr("job_id", "block_number AS high"),
            _merge_high_water_marks,
            batch,
        )

    def _live_blocks_in_reach(self, rows: DataFrame) -> DataFrame:
        ranges = (
            rows.groupBy("job_id")
            .agg(F.min("block_number").alias("low"))
            .join(self._heights.read(), "job_id")
        )
        history = join_lookup(
            scan_spans(self.feed, ranges), ranges, "job_id", "inner"
        ).where("block_number >= low")
        with_order = spread(history).withColumn(
            "order", expr("(cause_seq, action = 'APPLY')")
        )
        live_blocks = latest(with_order, _BLOCK_KEYS, "order").where("action = 'APPLY'")
        return live_blocks.withColumnRenamed("cause_seq", "publish_seq").select(
            _INPUT_COLUMNS
        )


def _merge_high_water_marks(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.unionByName(new).groupBy("job_id").agg(F.max("high").alias("high"))
