import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blockweir.llm import stream_vbyte, tokenizing
from blockweir.llm.token_files import decode_file, read_token_files, write_token_files
from blockweir.llm.tokenizing import TextEncoder
from tests.llm.support import documents, with_edge_case_rows
from tests.support import tuples

PIECES = [
    "The",
    "it",
    "'s",
    "12",
    "!?",
    "é",
    "́",
    "ΟΣ",
    "İ",
    "<|endoftext|>",
    "😀",
    "\0",
    "\x1c",
    " ",
    " ",
]


def tokenizer_file(name: str = "word_bpe_49k") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}.json"


def make_edge_case_text(rng: random.Random) -> str:
    return "".join(rng.choices([*PIECES, *" \t\n\v\f\r  "], k=rng.randrange(40)))


@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
    )
)
def test_stream_vbyte_round_trip_and_encoded_size(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values
    assert (len(control), len(data)) == (
        -(-len(values) // 4),
        sum(max(-(-v.bit_length() // 8), 1) for v in values),
    )


def test_stream_vbyte_control_and_data_layout():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x07060504, 0, 0x0A0908]))
    assert (control.tolist(), data.tolist()) == (
        [0b00_11_01_00, 0b10],
        [1, 2, 3, 4, 5, 6, 7, 0, 8, 9, 10],
    )
    with pytest.raises(ValueError):
        stream_vbyte.decode(control, data[:-1], 5)


def test_encoding_by_word_matches_tokenizer_on_cache_overflow(spark, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BITS", 4)
    monkeypatch.setattr(tokenizing, "CACHED_IDS", 3000)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoder = TextEncoder(spark, tokenizer_file(), by_word=True)
    for _ in range(100):
        texts = [make_edge_case_text(rng) for _ in range(rng.randrange(1, 20))]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected
    with pytest.raises(ValueError):
        TextEncoder(spark, tokenizer_file("byte_bpe_50k"), by_word=True)


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [("word_bpe_49k", True, 2), ("byte_bpe_50k", False, 70_000)],
)
def test_token_files_round_trip_in_document_order(
    spark, tmp_path, name, by_word, end_id
):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    texts = {
        doc_id: make_edge_case_text(rng) for doc_id in rng.sample(range(-500, 500), 200)
    }
    texts |= {600: None, 601: "", 602: " ".join(f"word{i}" for i in range(20_000))}
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    encoder = TextEncoder(session, tokenizer_file(name), by_word)
    write_token_files(
        documents(session, with_edge_case_rows(texts)),
        str(tmp_path),
        encoder,
        end_id,
        200,
        shards_per_file=3,
    )

    expected, stream = [], []
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert tuples(read_token_files(spark, str(tmp_path))) == expected

    counts = np.bincount(stream)
    ids_by_rank = np.array(
        sorted(set(stream), key=lambda token: (-counts[token], token)), "<u4"
    )
    assert tuples(
        spark.read.parquet(str(tmp_path / "vocabulary")), "rank", "token_id"
    ) == list(enumerate(ids_by_rank))
    files = [file.read_bytes() for file in sorted(tmp_path.glob("shards/part-*"))]
    shards = [
        shard for file in files for shard in decode_file(memoryview(file), ids_by_rank)
    ]
    assert [ids for shard in shards for ids in shard["ids"].to_pylist()] == [
        row[3] for row in expected
    ]
    assert len(shards) > 2 * len(files) > 10
    # Simulate corruption: a flipped bit, a truncated file, and the wrong file format.
    for corrupted in (
        files[0][:60] + bytes([files[0][60] ^ 1]) + files[0][61:],
        files[0][:-9],
        b"text",
    ):
        with pytest.raises(ValueError):
            list(decode_file(memoryview(corrupted), ids_by_rank))


def test_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        TextEncoder(spark, tokenizer_file()),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
