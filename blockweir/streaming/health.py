"""Per-endpoint error rate and latency over sliding windows of the request stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from blockweir.functions.common import is_true
from blockweir.functions.quantities import utc_day
from blockweir.sinks.table import Batch, Table
from blockweir.streaming.runner import deduplicate_stream, run_batches
from blockweir.workspace import materialize

_WINDOW_KEYS = ["endpoint_id", "window_start", "window_day"]
_SUM_COLUMNS = [
    "call_count",
    "error_count",
    "rate_limited_count",
    "timed_successes",
    "success_ms",
]
_SCHEMA = """
    endpoint_id bigint, window_start timestamp, window_day date,
    call_count bigint, error_count bigint, rate_limited_count bigint, timed_successes bigint, success_ms bigint"""


class EndpointHealth:
    """Maintains a table of sliding-window aggregates under `folder`.

    Every call is counted exactly once, however late it arrives, so windows never close. The table stores running
    sums. Each batch merges in the sums of its new calls and rewrites only the affected day partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        self.folder = folder
        self.length = length
        self.slide = slide
        self._sums = Table(spark, f"{folder}/windows", "window_day", schema=_SCHEMA)

    def start(self, calls: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query over `calls`, which may arrive out of order."""
        call_metrics = calls.select(
            "call_id",
            "endpoint_id",
            "started_at",
            isnotnull("failure").alias("failed"),
            is_true((col("failure") == "http") & (col("error_code") == 429)).alias(
                "rate_limited"
            ),
            when(isnull("failure"), col("duration_ms")).alias("success_ms"),
        )
        new_calls = deduplicate_stream(call_metrics, ["call_id"])
        return run_batches(
            new_calls,
            self._add,
            f"{self.folder}/progress",
            every,
            [self._sums],
            output_mode="update",
        )

    def windows(self) -> DataFrame:
        """Return the current metrics for every window with at least one call."""
        return self._sums.read().selectExpr(
            "endpoint_id",
            "window_start",
            "call_count",
            "error_count",
            "rate_limited_count",
            "error_count / call_count AS error_rate",
            "try_divide(success_ms, timed_successes) AS mean_success_ms",
        )

    def _add(self, calls: DataFrame, batch: Batch) -> None:
        sums = (
            calls.groupBy("endpoint_id", window("started_at", self.length, self.slide))
            .agg(
                count("*").alias("call_count"),
                count_if("failed").alias("error_count"),
                count_if("rate_limited").alias("rate_limited_count"),
                count("success_ms").alias("timed_successes"),
                F.sum("success_ms").alias("success_ms"),
            )
            .withColumns(
                {
                    "window_start": col("window.start"),
                    "window_day": utc_day(unix_seconds("window.start")),
                }
            )
            .select(*_WINDOW_KEYS, *_SUM_COLUMNS)
        )
        self._sums.merge(materialize(sums, self._sums.spark), _merge_sums, batch)


def _merge_sums(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.unionByName(new)
        .groupBy(*_WINDOW_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
