import json
import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from blockweir.llm import queries
from blockweir.llm.byte_pairs import BytePairCodec, decode_documents, encode_documents
from blockweir.llm.merges import CHAR_TO_BYTE, LOCKSTEP_SYMBOLS, BpeMerges
from tests.llm.support import documents, get_dataset_path, read_table_rows
from tests.support import make_df, collect_rows, tuples

WORD_BPE, BYTE_BPE = (
    f"{os.environ['TOKENIZER_DIR']}/{name}.json"
    for name in ("word_bpe_49k", "byte_bpe_50k")
)


def make_edge_case_texts() -> list[str | None]:
    """Generate deliberately garbled synthetic texts that cover tokenizer edge cases."""
    fragments = [
        *" " * 8,
        *"aeht'S1.\n\t\x00\x1c\x85\u00a0\u2003\u0301\u0345İΣßǅﬁ語😀٣",
        "'ll",
        "the",
        "</w>",
        "<|",
        "\r\n",
    ]
    fragments += [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "\u1100\u1161\u11a8",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += [
        "".join(
            chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x20000)]))
            for _ in range(5000)
        )
    ]
    long_words = [
        "a" * 30_001,
        "".join(rng.choices("etaoin", k=20_000)),
        "!" * 999,
        "ha" * LOCKSTEP_SYMBOLS,
    ]
    return [
        None,
        "",
        " ",
        "a  ",
        "b",
        *texts,
        *long_words,
        "Some words, again. " * 150_000,
        texts[0],
    ]


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE], ids=["word ends", "plain bytes"])
def test_encode_and_decode_match_reference_tokenizer(spark, path):
    texts = make_edge_case_texts()
    tokenizer = Tokenizer.from_file(path)
    codec = BytePairCodec(spark, path)
    docs_df = documents(spark, [*enumerate(texts), (None, "no id"), (None, "no id")])
    result_df = decode_documents(
        encode_documents(docs_df, codec, "rank"), codec, "rank"
    )
    rows = collect_rows(result_df)
    assert result_df.columns == docs_df.columns and len(rows) == len(texts) + 2
    for row in rows:
        text = "no id" if row["doc_id"] is None else texts[row["doc_id"]] or ""
        assert (
            row["rank"] == tokenizer.encode(text, add_special_tokens=False).ids
        ), repr(text[:80])
        assert row["text"] == tokenizer.decode(row["rank"], skip_special_tokens=False)
        assert path == WORD_BPE or row["text"] == text


def test_round_trip_query_matches_reference_on_sample_dataset(spark):
    tokenizer = Tokenizer.from_file(WORD_BPE)
    expected = []
    for row in read_table_rows(get_dataset_path("sf0.01"), "documents"):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert tuples(
        queries.byte_pair_round_trip(spark, get_dataset_path("sf0.01"))
    ) == sorted(expected)


def test_splits_words_exactly_at_unmergeable_byte_pairs():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*CHAR_TO_BYTE, "bc", "ab", "abc"])
    }
    merges = BpeMerges(
        vocabulary, [("b", "c"), ("a", "b"), ("a", "bc")], suffix="", reserved=[]
    )
    words = ["abcab", "cxbc"]
    assert merges.fragments(words)[1].tolist() == [0, 3, 5, 6, 7, 9]
    ids, offsets = merges.encode(words)
    assert ids.tolist() == [
        vocabulary[token] for token in ("abc", "ab", "c", "x", "bc")
    ]
    assert offsets.tolist() == [0, 2, 5]


@pytest.mark.parametrize(("path", "text"), [(WORD_BPE, "! Ã"), (BYTE_BPE, "!\ufffd")])
def test_null_and_unknown_ids_are_skipped(spark, path, text):
    rows = [{"token_ids": ids} for ids in (None, [], [0, None, -4, 2**40, 127])]
    token_ids_df = make_df(spark, "token_ids array<bigint>", rows)
    assert tuples(
        decode_documents(token_ids_df, BytePairCodec(spark, path)), "text"
    ) == [("",), ("",), (text,)]


@pytest.mark.parametrize("texts", [[], [None], ["", " "]])
def test_empty_or_blank_input_produces_no_tokens(spark, texts):
    encoded_df = encode_documents(
        documents(spark, list(enumerate(texts))), BytePairCodec(spark, WORD_BPE)
    )
    assert tuples(encoded_df, "token_ids") == [([],)] * len(texts)


@pytest.mark.parametrize(
    ("part", "change"),
    [
        ("model", {"dropout": 0.1}),
        ("pre_tokenizer", {"use_regex": False}),
        ("pre_tokenizer", {"type": "Whitespace"}),
    ],
)
def test_rejects_unsupported_tokenizer_config(spark, tmp_path, part, change):
    config = json.loads(Path(BYTE_BPE).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(config | {part: config[part] | change})
    )
    with pytest.raises(ValueError, match="must|not supported"):
        BytePairCodec(spark, str(tmp_path / "other.json"))
