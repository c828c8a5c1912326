"""Test that payloads reach Python in batches of a few megabytes, regardless of partition size."""

import pyarrow as pa
from pyspark.sql import functions as F

from blockweir.functions.batches import MAX_SLICE_BYTES, slice_batches
from blockweir.functions.encoding import with_encoded_message
from blockweir.functions.messages import Field
from blockweir.session import ARROW_SETTINGS

(BATCH_LIMIT,) = ARROW_SETTINGS
NOTE_LAYOUT = (Field("id", "uint64"), Field("lines", rule="repeated"))


def make_wide_rows_df(spark):
    """Return about 24 MB of synthetic text in a single partition."""
    return spark.range(0, 240, 1, 1).selectExpr(
        "id", "array(repeat('x', 100000), string(id)) AS lines"
    )


def max_batch_bytes(spark) -> int:
    """Return the size in bytes of the largest Arrow batch the session sends to Python."""

    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    return (
        make_wide_rows_df(spark)
        .mapInArrow(measure_batch_sizes, "size bigint")
        .agg(F.max("size"))
        .first()[0]
    )


def test_slice_batches_preserves_rows_in_order_and_isolates_oversized_row():
    values = pa.array([b"a" * 40] * 9 + [b"b" * 500, None, b""])
    chunks = list(slice_batches([values], most_bytes=100))
    assert pa.concat_arrays(chunks) == values
    assert [chunk.to_pylist() for chunk in chunks if chunk.nbytes > 100] == [
        [b"b" * 500]
    ]


def test_encoding_limits_arrow_batch_size_in_default_session(spark):
    session = spark.newSession()
    assert max_batch_bytes(session) > MAX_SLICE_BYTES
    with_encoded_message(make_wide_rows_df(session), NOTE_LAYOUT, "data")
    assert max_batch_bytes(session) <= MAX_SLICE_BYTES
