"""Limit Arrow batch sizes in bytes so that Python worker memory does not grow with task size.

Spark sends 10,000 rows or 64 MB per batch, and encoding or decoding full blocks needs several times their size in memory.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

from blockweir.session import ARROW_BATCH_BYTES, ARROW_SETTINGS, set_defaults

# Spark closes a batch only after it exceeds the limit, so leave headroom to avoid splitting those batches again.
MAX_SLICE_BYTES = 2 * ARROW_BATCH_BYTES


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the byte size of the Arrow batches sent to Python, unless the session already sets a limit.

    The setting is not restored, because Spark reads it when a plan is executed, not when it is built.
    """
    set_defaults(spark, ARROW_SETTINGS)


def slice_batches[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows], most_bytes: int = MAX_SLICE_BYTES
) -> Iterator[Rows]:
    """Yield zero-copy slices of at most `most_bytes`, preserving row order. An oversized row gets its own slice."""
    for batch in batches:
        if len(batch) <= 1 or batch.nbytes <= most_bytes:
            yield batch
        else:
            midpoint = len(batch) // 2
            yield from slice_batches([batch[:midpoint], batch[midpoint:]], most_bytes)
