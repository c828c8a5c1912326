"""Test Arrow batch limits on publish: a micro-batch has its own session but is encoded in the table's session."""

from blockweir.blocks.assemble import encode_selected_blocks
from blockweir.functions.batches import MAX_SLICE_BYTES
from blockweir.sinks.block_table import BlockTable
from tests.support import make_raw_blocks, make_df, make_raw_log, tuples
from tests.test_payload_batches import max_batch_bytes


def test_cross_session_publish_limits_arrow_batch_size_in_table_session(
    spark, tmp_path
):
    stream_session = spark.newSession()
    table = BlockTable(spark.newSession(), str(tmp_path))
    blocks_df = make_df(stream_session, "raw_blocks", make_raw_blocks(0, [5]))
    selected_df = blocks_df.selectExpr(
        "fetch_id", "chain_id", "block_hash", "0L AS position"
    )
    table.publish(
        encode_selected_blocks(
            selected_df,
            blocks_df,
            make_df(stream_session, "raw_logs", [make_raw_log(1, 5, 0)]),
        )
    )
    assert tuples(table.read(), "block_number") == [(5,)]
    assert max_batch_bytes(table.spark) <= MAX_SLICE_BYTES
