"""Shared helpers for starting streaming queries and deduplicating streams by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blockweir.session import session_settings
from blockweir.sinks.maintenance import run_periodic_maintenance
from blockweir.sinks.table import Batch, Table
from blockweir.sources.appends import read_appended, stream_appends
from blockweir.workspace import temporary_steps

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    # State grows with the data, so it is kept on disk rather than on the heap.
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def run_batches(
    source: DataFrame | Table,
    batch_handler: Callable[[DataFrame, Batch], None],
    checkpoint_location: str,
    every: str | None = None,
    tables: Sequence[Table] = (),
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `batch_handler` on each micro-batch of a stream or of a table's appends.

    The handler's output `tables` get periodic maintenance. With a trigger interval such as "20 seconds" the query runs
    indefinitely; without one, it stops once it has caught up.
    After a failure Spark replays the last batch with the same `Batch`, which lets tables detect the replay.
    """

    @temporary_steps()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(
            batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            ),
            batch_id,
        )
        batch_handler(
            read_appended(source, batch_df) if isinstance(source, Table) else batch_df,
            batch,
        )
        run_periodic_maintenance(batch, *tables)

    stream = stream_appends(source) if isinstance(source, Table) else source
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start_query(stream.sparkSession, writer, checkpoint_location, every)


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_location: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with a processing-time trigger if `every` is given, or an available-now trigger otherwise."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # Changelog checkpointing makes commits cheap but needs a replay on each start, so it only helps long-running queries.
    changelog_settings = {
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": str(
            bool(every)
        ).lower()
    }
    with session_settings(spark, STATE_SETTINGS | changelog_settings):
        return writer.option("checkpointLocation", checkpoint_location).start()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. Requires the "update" output mode.

    `dropDuplicates` would shuffle every duplicate of a key to one task, whereas an aggregation combines duplicates
    before the shuffle. `current_timestamp` is constant within a micro-batch, so a key is new as long as its earliest
    and latest timestamps are equal.
    """
    value_columns = stream.drop(*keys).columns
    return (
        stream.withColumn("_seen", current_timestamp())
        .groupBy(*keys)
        .agg(
            (F.min("_seen") == F.max("_seen")).alias("_new"),
            *(first(name).alias(name) for name in value_columns),
        )
        .filter("_new")
        .select(stream.columns)
    )
