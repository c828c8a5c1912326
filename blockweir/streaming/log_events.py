"""Streaming deduplication of logs that nodes deliver more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from blockweir.blocks.selection import BLOCK_HASH_KEYS, filter_mined_logs
from blockweir.functions.common import is_true, lowercase_columns
from blockweir.sinks.table import Batch, Table
from blockweir.streaming.runner import deduplicate_stream, run_batches

_EVENT_SCHEMA = "chain_id bigint, block_hash string, log_index bigint, removed boolean, log_id bigint, address string"


class LogEvents:
    """Appends each log and each log removal exactly once to the `events` table under `folder`.

    Nodes can redeliver a log arbitrarily late, so the deduplication state never expires.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.events = Table(spark, f"{folder}/events", schema=_EVENT_SCHEMA)

    def start(self, raw_logs: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start deduplicating a stream of raw logs, which may arrive out of order."""
        mined_logs = filter_mined_logs(
            raw_logs,
            is_true(col("removed")).alias("removed"),
            "log_id",
            *lowercase_columns("address"),
        )
        events = deduplicate_stream(
            mined_logs, [*BLOCK_HASH_KEYS, "log_index", "removed"]
        )
        return run_batches(
            events,
            self._append,
            f"{self.folder}/progress",
            every,
            [self.events],
            output_mode="update",
        )

    def _append(self, events: DataFrame, batch: Batch) -> None:
        if self.events.head().includes(batch):
            # The state store only advances when the batch is computed, so run it even though it is already written.
            events.write.format("noop").mode("append").save()
        else:
            self.events.append(events, batch)
