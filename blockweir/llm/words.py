"""Word tokenization and 64-bit fingerprinting directly on Arrow byte buffers, without creating Python strings."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding their last item, is at most `limit`."""
    group_ids = counts_to_offsets(weights)[:-1] // limit
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(group_ids, prepend=-1)).tolist(), len(weights)]
    ):
        yield slice(start, end)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key and the inverse indexes, like `np.unique` but in first-seen order."""
    inverse = pd.factorize(keys)[0]
    return np.flatnonzero(np.diff(np.maximum.accumulate(inverse), prepend=-1)), inverse


def find_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    positions = np.searchsorted(sorted_keys, keys) % len(sorted_keys)
    return np.where(sorted_keys[positions] == keys, positions, -1)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of a few megabytes each to bound a task's memory usage. Individual texts are never split."""
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES
    )


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split `batches` into chunks by the byte size of their `text` column."""
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            yield batch[chunk]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    binary = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array in which value i holds the bytes of `items[offsets[i]:offsets[i + 1]]`."""
    offsets_buffer = pa.array(offsets * items.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(items)]
    )


def flatten_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `flatten_bytes`, but append a newline to each text so that no word or line spans two texts."""
    return flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b"\n")
    )


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Word i spans bytes `starts[i]` to `ends[i]` of `data`. Text j starts at byte `offsets[j]` and contains
    `counts[j]` words, starting at word index `first[j]`.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        self.data, self.offsets = flatten_with_newlines(texts)
        table = bytes.maketrans(separators, b" " * len(separators))
        self._plain = (b" %b        " % self.data.data).translate(
            table.lower() if lower else table
        )
        in_word = np.frombuffer(self._plain, np.uint8) != _SPACE
        self.starts, self.ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
        )
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def spellings(self, word_idx: np.ndarray) -> list[str]:
        """Decode the words at the given indexes to strings."""
        sizes = self.ends[word_idx] - self.starts[word_idx] + 1
        word_bytes = np.frombuffer(self._plain, np.uint8)[
            ranges(self.starts[word_idx] + 1, sizes)
        ]
        return word_bytes.tobytes().decode(errors="replace").split(" ")[:-1]

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit fingerprint of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(self._load(self.starts, lengths)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        tail_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_blocks)
        offsets = 8 * ranges(1, tail_blocks)
        tail_hashes = mix64(
            mix64(
                self._load(self.starts[word_idx] + offsets, lengths[word_idx] - offsets)
            )
            + offsets.view(np.uint64)
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_blocks)[:-1]
        )
        return hashes

    def beginnings(self, word_idx: np.ndarray, size: int) -> np.ndarray:
        """Return the `size`-byte prefix (at most 8 bytes) of each word in `word_idx`, packed into an integer."""
        return self._load(
            self.starts[word_idx],
            np.minimum(self.ends[word_idx] - self.starts[word_idx], size),
        )

    def _load(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(
            (len(self.data),), "<u8", self._plain, offset=1, strides=(1,)
        )
        return uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


class RollingHash:
    """Computes the polynomial hash, modulo 2^64, of any span of a fingerprint sequence in constant time."""

    def __init__(self, symbols: np.ndarray, base: int = 0x9E3779B97F4A7C15):
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            symbols * np.cumprod(np.full(len(symbols), base, np.uint64)),
            out=self.sums[1:],
        )
        self.inverse_powers = np.cumprod(
            np.full(len(symbols) + 1, pow(base, -1, 1 << 64), np.uint64)
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each span [start, end). Equal spans have equal hashes regardless of position."""
        return mix64(
            (self.sums[ends] - self.sums[starts]) * self.inverse_powers[starts]
        )
