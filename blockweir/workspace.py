"""Scratch space on storage shared by all executors, so intermediate results survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blockweir.files import HadoopFileSystem

_TEMPORARY_STEPS: ContextVar[list[HadoopFileSystem] | None] = ContextVar(
    "temporary_steps", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by `spark.checkpoint.dir`. Only local mode falls back to a temporary folder."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark_context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{_get_local_temp_folder()}"


@cache
def _get_local_temp_folder() -> str:
    """Return a local temporary folder that is deleted when the process exits."""
    folder = tempfile.mkdtemp(prefix="blockweir-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/blockweir/{prefix}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession, keep: bool = False) -> str:
    """Return a new intermediate result path. The enclosing `temporary_steps` deletes it unless `keep` is set."""
    path = new_folder(spark, "step")
    if not keep and (pending_cleanup := _TEMPORARY_STEPS.get()) is not None:
        fs = HadoopFileSystem(spark, path)
        fs.note_made(fs.root)
        pending_cleanup.append(fs)
    return path


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, keep: bool = False
) -> DataFrame:
    """Write `rows` to the shared folder and read them back, using the `spark` session if given.

    This truncates the lineage, avoids recomputing a reused result, and gives the optimizer accurate size statistics.
    Inside `temporary_steps` the result is deleted when the block exits, unless `keep` is set.
    """
    spark = spark or rows.sparkSession
    path = new_intermediate_path(spark, keep)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete the results materialized in this context on exit. Use it when all outputs are written to tables."""
    pending_cleanup: list[HadoopFileSystem] = []
    token = _TEMPORARY_STEPS.set(pending_cleanup)
    try:
        yield
    finally:
        _TEMPORARY_STEPS.reset(token)
        for fs in pending_cleanup:
            fs.remove_if_made(fs.root)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for work whose cost is not reflected in its input size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
