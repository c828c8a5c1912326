"""Byte-level BPE encoding and decoding that matches the output of the `tokenizers` library.

The library is used only for normalization and pre-tokenization, which depend on its Unicode tables. BPE merges are
applied in `merges`, and decoding is a table lookup using Spark built-in functions. No shuffle is required.
"""

import json
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    concat_ws,
    get,
    lit,
    make_valid_utf8,
    split,
    transform,
    unhex,
)
from tokenizers import Tokenizer

from blockweir.llm.merges import CHAR_TO_BYTE, BpeMerges, sentinel_char
from blockweir.llm.words import to_binary_array, flatten_bytes, text_slices

# Limits for each Python worker's token ID cache: the number of chunks and the length of each chunk.
MAX_CACHED_CHUNKS = 400_000
MAX_CACHED_CHUNK_LENGTH = 32

_PROBE_TEXT = "It's  New York, 12\u00a0 été \u0301x\n\n y\t .  "


class BytePairCodec:
    """A tokenizer loaded from the JSON file at `path`. Truncation and padding settings are ignored.

    Raises ValueError if the tokenizer is not a plain byte-level BPE.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self._definition = json.loads(definition)
        _check(self._definition)
        # The broadcast is the size of the tokenizer file. Python workers reuse their copy and its state across tasks.
        self._per_worker = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, text: Column | str) -> Column:
        """Encode the full text without adding special tokens. Special tokens already in the text map to their IDs."""
        broadcast_state = self._per_worker

        def encode(texts: pa.Array) -> pa.Array:
            worker_state = broadcast_state.value
            if "encoder" not in worker_state:
                worker_state["encoder"] = _Encoder(
                    json.loads(worker_state["definition"])
                )
            return pa.concat_arrays(
                [
                    worker_state["encoder"].encode(texts[batch_slice])
                    for batch_slice in text_slices(texts)
                ]
            )

        # Mark the UDF non-deterministic so Spark evaluates it once, even if the IDs are referenced multiple times.
        return arrow_udf(encode, "array<int>").asNondeterministic()(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text, including special tokens. If no decoder is configured, join tokens with spaces."""
        id_to_token = {
            token_id: token
            for token, token_id in self._definition["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in self._definition["added_tokens"]
        }
        has_decoder = self._definition["decoder"] is not None
        ordered_tokens = (
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        )
        # Spark constant-folds this split during query planning. Tokens never contain spaces.
        token_lookup = split(
            lit(
                " ".join(
                    map(_token_to_hex, ordered_tokens)
                    if has_decoder
                    else ordered_tokens
                )
            ),
            " ",
        )
        tokens = array_remove(
            transform(
                ids, lambda token_id: get(token_lookup, token_id.try_cast("int"))
            ),
            "",
        )
        if has_decoder:
            return make_valid_utf8(unhex(concat_ws("", tokens)).cast("string"))
        return concat_ws(" ", tokens)


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, ids_column: str = "token_ids"
) -> DataFrame:
    """Tokenize each row's `text` into `ids_column`, replacing any existing column of that name.

    Text is never truncated, and null or empty text yields no IDs. Rows are encoded independently, so duplicate rows and
    other columns are preserved, and empty input gives empty output. Equal-rank merges in a word apply leftmost first.
    """
    return docs.withColumn(ids_column, codec.encode("text"))


def decode_documents(
    docs: DataFrame, codec: BytePairCodec, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each row's `ids_column` into `text`, preserving all other columns.

    Null and unknown IDs are skipped, a null or empty array yields an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    return docs.withColumn("text", codec.decode(ids_column))


class _PreTokenizer:
    """Splits text into words in the vocabulary's byte-level alphabet, replacing added tokens with sentinels."""

    def __init__(self, definition: dict):
        tokenizer = Tokenizer.from_str(
            json.dumps(
                definition | {"model": {"type": "BPE", "vocab": {}, "merges": []}}
            )
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._marks = {
            token["content"]: sentinel_char(index)
            for index, token in enumerate(definition["added_tokens"])
        }
        longest_first = sorted(self._marks, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def words(self, text: str) -> list[str]:
        words = []
        for part in self._added.split(text):
            words += self._marks.get(part) or [
                word for word, _ in self._split(self._normalize(part))
            ]
        return words


class _Encoder:
    def __init__(self, definition: dict):
        model = definition["model"]
        merge_pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        added_token_ids = [token["id"] for token in definition["added_tokens"]]
        self._merges = BpeMerges(
            model["vocab"],
            merge_pairs,
            model.get("end_of_word_suffix") or "",
            added_token_ids,
        )
        self._splitter = _PreTokenizer(definition)
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks, chunk_offsets = _split_into_chunks(texts)
        chunks = pc.dictionary_encode(chunks)
        packed_ids = pa.array(
            self._packed_ids(chunks.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        id_bytes, offsets = flatten_bytes(packed_ids.take(chunks.indices))
        return pa.ListArray.from_arrays(
            offsets[chunk_offsets] // 4, id_bytes.view(np.int32)
        )

    def _packed_ids(self, chunks: np.ndarray) -> list[bytes]:
        packed_ids = list(map(self._remembered.get, chunks))
        cache_misses = [
            index for index, cached in enumerate(packed_ids) if cached is None
        ]
        words, word_offsets = [], [0]
        for chunk in chunks[cache_misses]:
            words += self._splitter.words(chunk.decode(errors="replace"))
            word_offsets.append(len(words))
        ids, offsets = self._merges.encode(words)
        if len(self._remembered) + len(cache_misses) > MAX_CACHED_CHUNKS:
            self._remembered.clear()
        id_bytes = ids.tobytes()
        for index, (start, end) in zip(
            cache_misses, pairwise((ids.itemsize * offsets[word_offsets]).tolist())
        ):
            packed_ids[index] = id_bytes[start:end]
            if len(chunks[index]) <= MAX_CACHED_CHUNK_LENGTH:
                self._remembered[chunks[index]] = packed_ids[index]
        return packed_ids


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks that can be pre-tokenized independently; also return each text's first chunk index.

    Chunks start at spaces adjacent to a visible ASCII character, so a chunk is usually a single word.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == 0x20
    is_inner = ~is_boundary[1:-1]
    is_boundary[1:-1] |= is_visible[:-1] & is_space[1:]
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:] & is_inner
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _token_to_hex(token: str) -> str:
    is_byte_level = CHAR_TO_BYTE.keys() >= set(token)
    return (
        bytes(map(CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()
    ).hex()


def _check(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        model["type"] != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that adds no space before a text"
        )
    if any(map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])):
        raise ValueError(
            "dropout, subword prefixes and ignored merges are not supported"
        )
    if (definition["decoder"] or last_step)["type"] != "ByteLevel":
        raise ValueError("the decoder must be byte-level or absent")
    suffix = model.get("end_of_word_suffix") or ""
    if not all(
        char in model["vocab"] and char + suffix in model["vocab"]
        for char in CHAR_TO_BYTE
    ):
        raise ValueError("the vocabulary must hold every single byte")
    for token in definition["added_tokens"]:
        if " " in token["content"] or any(
            map(token.get, ["single_word", "lstrip", "rstrip", "normalized"])
        ):
            raise ValueError(
                f"the added token {token['content']!r} must match literally and hold no space"
            )
    pre_tokenize = _PreTokenizer(definition).words
    chunks = _split_into_chunks(pa.array([_PROBE_TEXT]))[0].to_pylist()
    if pre_tokenize(_PROBE_TEXT) != [
        word for chunk in chunks for word in pre_tokenize(chunk.decode())
    ]:
        raise ValueError("the tokenizer's words must not reach across a space")
