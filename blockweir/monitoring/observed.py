"""Observed metrics of a streaming query, stored in a table with one row per micro-batch."""

import uuid
from collections import defaultdict
from collections.abc import Callable
from threading import Event, Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from blockweir.sinks.maintenance import run_periodic_maintenance
from blockweir.sinks.table import Batch, Table


class ObservedBatches:
    """Record each micro-batch's ID, start time, duration and `measures` (as bigint) in the table at `path`.

    Measures must be aggregates without DISTINCT. Tasks accumulate them while processing rows, so they need no extra
    scan, but the stream must read each batch exactly once. Spark reports progress after committing a batch, so
    recording is at-most-once: a crash between the commit and the report loses that batch's row.
    """

    def __init__(self, spark: SparkSession, path: str, **measures: Column):
        self._measures = measures
        self._name = f"observed_{uuid.uuid4().hex}"
        columns = ", ".join(f"{name} bigint" for name in measures)
        self.table = Table(
            spark,
            path,
            schema=f"batch_no bigint, started_at timestamp, duration_ms bigint, {columns}",
        )

    def run(
        self,
        stream: DataFrame,
        start_query: Callable[[DataFrame], StreamingQuery],
        wait: Callable[[StreamingQuery], object] = StreamingQuery.awaitTermination,
    ) -> None:
        """Start a query on the observed stream, `wait` for it and stop it. Block until its metrics are recorded."""
        listener = _Listener(self._record)
        query_manager = stream.sparkSession.streams
        query_manager.addListener(listener)
        try:
            query = start_query(
                stream.observe(
                    self._name,
                    *(expr.alias(name) for name, expr in self._measures.items()),
                )
            )
            try:
                wait(query)
            finally:
                query.stop()
                listener.end_of(query.runId).wait()
        finally:
            query_manager.removeListener(listener)
        if listener.errors:
            raise ExceptionGroup(
                "the metrics of some batches could not be recorded", listener.errors
            )

    def _record(self, progress: StreamingQueryProgress) -> None:
        if (metrics := progress.observedMetrics.get(self._name)) is None:
            return
        metrics_df = self.table.spark.range(1, numPartitions=1).select(
            lit(progress.batchId).cast("bigint").alias("batch_no"),
            lit(progress.timestamp).cast("timestamp").alias("started_at"),
            lit(progress.batchDuration).cast("bigint").alias("duration_ms"),
            *(lit(metrics[name]).cast("bigint").alias(name) for name in self._measures),
        )
        batch = Batch(str(progress.id), progress.batchId)
        self.table.append(metrics_df, batch)
        run_periodic_maintenance(batch, self.table)


class _Listener(StreamingQueryListener):
    """Listen to all queries in a session. Spark only logs listener exceptions, so they are collected for the caller."""

    def __init__(self, on_progress: Callable[[StreamingQueryProgress], None]):
        self._record = on_progress
        self._ends = defaultdict(Event)
        self._lock = Lock()
        self.errors: list[Exception] = []

    def end_of(self, run_id: uuid.UUID | str) -> Event:
        """Return an `Event` that is set when the run terminates. No further callbacks arrive for that run."""
        with self._lock:
            return self._ends[str(run_id)]

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        try:
            self._record(event.progress)
        except Exception as error:
            self.errors.append(error)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self.end_of(event.runId).set()
