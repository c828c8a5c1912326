"""Text tokenization using a Hugging Face `tokenizers` definition file."""

import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import AddedToken, Tokenizer

from blockweir.llm.words import (
    Words,
    distinct,
    mix64,
    counts_to_offsets,
    ranges,
    text_slices,
)

CACHE_BITS = 22
CACHED_IDS = 1 << 24
_WORDS_PER_TEXT = 32


class TextEncoder:
    """Encodes texts as token ids without adding special tokens. Nulls are treated as empty strings.

    `by_word` requires a tokenizer that discards whitespace and never merges across it. A text's ids are then the
    concatenation of its words' ids, so each word can be encoded once and cached, which is several times faster.
    """

    def __init__(self, spark: SparkSession, path: str, by_word: bool = False):
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition)
        if by_word and not _drops_white_space(tokenizer):
            raise ValueError(
                "this tokenizer encodes white space, so it cannot be applied word by word"
            )
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        self._by_word = by_word
        # The broadcast is the size of the tokenizer file. Python workers reuse it, and any added state, across tasks.
        self._per_worker = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        worker_state = self._per_worker.value
        if "tokenizer" not in worker_state:
            # Avoid oversubscribing the CPU: Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = _load_tokenizer(worker_state["definition"])
            worker_state.update(
                tokenizer=tokenizer,
                cache=_WordCache(tokenizer) if self._by_word else None,
            )
        if self._by_word:
            return worker_state["cache"].encode(Words(texts))
        encodings = worker_state["tokenizer"].encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])

    def count(self, text: Column | str = "text") -> Column:
        """Return a column with the token count of each text, without truncation."""

        def count(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [self.encode(texts[chunk])[1] for chunk in text_slices(texts)]
                )
            )

        return arrow_udf(count, "bigint")(text)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _drops_white_space(tokenizer: Tokenizer) -> bool:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return encode(" New  York,\tof\r\nthe 1 2\v.\f. ") == [
        token
        for word in ("New", "York,", "of", "the", "1", "2", ".", ".")
        for token in encode(word)
    ]


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids for recently seen words."""

    def __init__(self, tokenizer: Tokenizer):
        # Words never contain a newline, so it can serve as a separator token marking the end of each word's ids.
        tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._tokenizer = tokenizer
        self._separator = tokenizer.token_to_id("\n")
        self._slots = np.zeros(
            1 << CACHE_BITS, [("word", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._ids = np.empty(CACHED_IDS, np.uint32)
        self._used = 0

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        if self._used >= CACHED_IDS:
            self._slots[:], self._used = 0, 0
        fingerprints = words.fingerprints()
        slot_idx = (mix64(fingerprints) >> np.uint64(64 - CACHE_BITS)).view(np.int64)
        entries = self._slots.take(slot_idx)
        miss_idx = np.flatnonzero(entries["word"] != fingerprints)
        unique_idx, inverse_idx = distinct(fingerprints[miss_idx])
        new_entries = self._learn(
            words.spellings(miss_idx[unique_idx]), fingerprints[miss_idx[unique_idx]]
        )
        entries[miss_idx], self._slots[slot_idx[miss_idx[unique_idx]]] = (
            new_entries[inverse_idx],
            new_entries,
        )
        return self._ids[ranges(entries["start"], entries["count"])], np.diff(
            counts_to_offsets(entries["count"])[words.first]
        )

    def _learn(self, words: list[str], fingerprints: np.ndarray) -> np.ndarray:
        texts = ("\n".join([*batch, ""]) for batch in batched(words, _WORDS_PER_TEXT))
        encoded = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        delimited_ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        separator_idx = np.flatnonzero(delimited_ids == self._separator)
        entries = np.zeros(len(fingerprints), self._slots.dtype)
        ids = np.delete(delimited_ids, separator_idx)
        entries["count"] = np.diff(separator_idx, prepend=-1) - 1
        entries["word"], entries["start"] = (
            fingerprints,
            self._used + counts_to_offsets(entries["count"])[:-1],
        )
        if self._used + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, self._used + len(ids))
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        return entries
