"""Tests that block payloads are sent to Python in small batches when a block table is read."""

from blockweir.blocks.payloads import with_payload_counts
from blockweir.functions.batches import MAX_SLICE_BYTES
from tests.support import make_df, make_published_blocks, tuples
from tests.test_payload_batches import max_batch_bytes


def test_payload_counts_limit_batch_size_on_dataframe_session(spark):
    session = spark.newSession()
    blocks_df = make_df(session, "published_blocks", make_published_blocks(1, [7]))
    # The newest session becomes the active one.
    spark.newSession()
    assert tuples(with_payload_counts(blocks_df), "tx_count", "log_count") == [(0, 0)]
    assert max_batch_bytes(session) <= MAX_SLICE_BYTES
