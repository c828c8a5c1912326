import random

from pyspark.sql.functions import col
from blockweir.blocks.normalize import to_typed_transactions
from blockweir.functions import labels, quantities
from blockweir.functions.encoding import with_encoded_message
from blockweir.functions.messages import DEVNET_BLOCK
from blockweir.sources.tables import read_table
from tests import brute_force, wire
from tests.odd_tables import EDGE_CASE_QUANTITIES
from tests.support import assert_same_rows, make_df, explain_plan, tuples


def test_quantities_convert_exactly_at_every_bit_width(spark):
    hex_values = [
        None,
        *EDGE_CASE_QUANTITIES,
        *(hex(2**bits + offset) for bits in range(257) for offset in (-1, 0)),
    ]
    text_col = col("text")
    converted_df = make_df(
        spark, "text string", [{"text": text} for text in hex_values]
    ).select(
        text_col,
        quantities.as_decimal_text(text_col),
        quantities.as_bigint(text_col),
        quantities.as_int(text_col),
    )
    expected = [
        (
            text,
            brute_force.decimal(text),
            brute_force.bigint(text),
            brute_force.quantity(text, 2**31),
        )
        for text in hex_values
    ]
    assert_same_rows(tuples(converted_df), expected)
    batched_df = converted_df.select(
        text_col, quantities.as_decimal_text_in_batches(text_col)
    )
    assert_same_rows(tuples(batched_df), [row[:2] for row in expected])


def test_signature_columns_allow_predicate_pushdown_and_are_pruned_when_unused(
    spark, disordered_dataset
):
    transactions_df = to_typed_transactions(
        read_table(spark, str(disordered_dataset.folder), "raw_blocks")
    )
    assert "EqualTo(fetch_id,7)" in explain_plan(transactions_df.filter("fetch_id = 7"))
    assert "Python" not in explain_plan(transactions_df.drop("r", "s"))


def test_sums_stay_exact_beyond_256_bits_and_below_zero(spark):
    rng = random.Random(1)
    groups = [
        [],
        [0],
        [-5, 5],
        [2**256 - 1] * 300,
        [1 - 2**256] * 300,
        [10**24, -1],
        [-(10**48), 1],
        [10**72, -(10**72)],
    ]
    groups += [
        [10**24 - 1] * 20,
        *(
            [rng.randrange(-(2**bits), 2**bits) for _ in range(9)]
            for bits in range(4, 256, 7)
        ),
    ]
    rows = [
        {"id": group_id, "text": str(abs(value)), "sign": -1 if value < 0 else 1}
        for group_id, group in enumerate(groups)
        for value in group
    ]
    rows += [{"id": group_id, "sign": 1} for group_id in range(len(groups))]
    sums_df = (
        make_df(spark, "id int, text string, sign int", rows)
        .groupBy("id")
        .agg(quantities.exact_sum(col("text"), col("sign")))
    )
    assert tuples(sums_df) == [
        (group_id, str(sum(group))) for group_id, group in enumerate(groups)
    ]


def test_transaction_type_codes_and_names_round_trip(spark):
    type_name_col = labels.transaction_type_name(col("id").cast("int"))
    assert tuples(
        spark.range(4).select(
            "id", type_name_col, labels.transaction_type_code(type_name_col)
        )
    ) == [
        (0, "LEGACY", 0),
        (1, "ACCESS_LIST", 1),
        (2, "DYNAMIC_FEE", 2),
        (3, None, None),
    ]


def test_known_message_encodes_to_expected_bytes(spark):
    block = {
        "block_hash": "é",
        "parent_hash": "",
        "block_number": 300,
        "transactions": [{}, {"amount": 1}],
    }
    encoded_df = with_encoded_message(
        make_df(spark, "devnet_blocks", [block]), DEVNET_BLOCK, "data"
    )
    assert encoded_df.first().data == bytes.fromhex("0a02c3a9 18ac02 2200 22022001")


def test_encodes_numbers_and_lengths_at_varint_boundaries(spark):
    blocks = [
        {"block_number": min(2**bits + offset, 2**63 - 1)}
        for bits in range(64)
        for offset in (-1, 0, 12345)
    ]
    blocks += [
        {"block_hash": "x" * (2**bits + offset)}
        for bits in (7, 14, 21)
        for offset in (-1, 0)
    ]
    encoded_df = with_encoded_message(
        make_df(spark, "devnet_blocks", blocks), DEVNET_BLOCK, "data"
    )
    assert [row.data for row in encoded_df.collect()] == [
        wire.encode(DEVNET_BLOCK, block) for block in blocks
    ]
