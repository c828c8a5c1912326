"""Tests that the encoder's working memory does not grow with the input batch size."""

from blockweir.functions.encoding import with_encoded_message
from tests.test_payload_batches import BATCH_LIMIT, NOTE_LAYOUT, make_wide_rows_df


def test_large_batch_is_encoded_in_chunks(spark):
    session = spark.newSession()
    session.conf.set(BATCH_LIMIT, str(64 << 20))
    df = make_wide_rows_df(session)
    (batch,) = df.toArrow().combine_chunks().to_batches()
    df.mapInArrow = lambda encode, schema: list(encode([batch]))
    chunks = with_encoded_message(df, NOTE_LAYOUT, "data", drop=["lines"])
    assert [row_id for chunk in chunks for row_id in chunk["id"].to_pylist()] == list(
        range(240)
    )
    assert max(chunk.nbytes for chunk in chunks) < batch.nbytes / 3
