"""Replay historical data to a streaming job in ordered micro-batches."""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blockweir.files import HadoopFileSystem
from blockweir.sources.tables import SCHEMAS, table_path
from blockweir.workspace import new_folder, task_count

NUM_SLICES = 3
FILES_PER_BATCH = 1000

_MIN_ROWS_PER_FILE = 5_000


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files with the given schema. `path` is a single file or a directory, which is read recursively."""
    fs = HadoopFileSystem(spark, path)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if not fs.is_folder(fs.root):
        reader = reader.option("basePath", fs.root.rpartition("/")[0])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the named input table as a file stream."""
    return read_landing_stream(
        spark, table_path(data_dir, name), SCHEMAS[name], files_per_batch
    )


class Replay:
    """Replays a DataFrame's `columns` as a `stream`, in slices of roughly equal size.

    Slices are ranges of the numeric or timestamp column `order`, so rows with equal values share a slice.
    The data is written once; delivering a slice only renames its directory.
    """

    def __init__(
        self,
        df: DataFrame,
        order: str,
        columns: Sequence[str] | None = None,
        slices: int = NUM_SLICES,
    ):
        spark = df.sparkSession
        schema = df.select(*columns or df.columns).schema
        self._files = HadoopFileSystem(spark, new_folder(spark, "replay"))
        self._waiting, self._landing = (
            f"{self._files.root}/{name}" for name in ("waiting", "landing")
        )

        with_order = df.withColumn("_order", col(order).cast("double"))
        quantiles = with_order.approxQuantile(
            "_order", [i / slices for i in range(1, slices)], 0.1 / slices
        )
        bucketizer = Bucketizer(
            splits=sorted({-math.inf, *(quantiles or [0.0]), math.inf}),
            inputCol="_order",
            outputCol="_at",
        )
        sliced = bucketizer.transform(with_order).select(
            *schema.names, expr("printf('%09d', int(_at))").alias("slice")
        )
        rows_per_file = max(
            _MIN_ROWS_PER_FILE, df.count() // (slices * task_count(spark))
        )
        sliced.write.option("maxRecordsPerFile", rows_per_file).parquet(
            self._waiting, partitionBy="slice"
        )

        self._pending = self._files.names(self._waiting)
        self._files.make_folder(self._landing)
        self.stream = read_landing_stream(spark, self._landing, schema)

    @property
    def remaining(self) -> int:
        """The number of slices not delivered yet."""
        return len(self._pending)

    def deliver(self) -> None:
        """Move the next pending slice, if any, into the landing directory."""
        if self._pending:
            name = self._pending.pop(0)
            self._files.move(f"{self._waiting}/{name}", f"{self._landing}/{name}")


def run_replays(
    start_query: Callable[..., StreamingQuery | None], *replays: Replay
) -> None:
    """Deliver the replays one slice at a time, running `start_query(*streams)` to completion after each delivery.

    Each slice is therefore one micro-batch, and the job restarts from its checkpoint between slices.
    """
    for _ in range(max(replay.remaining for replay in replays)):
        for replay in replays:
            replay.deliver()
        if query := start_query(*(replay.stream for replay in replays)):
            query.awaitTermination()
