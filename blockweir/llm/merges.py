"""Apply byte-level BPE merges to independent word fragments.

Every merge produces a vocabulary token, so two bytes that are not adjacent in any token can never be merged, and it is
safe to split between them. The resulting fragments are independent: duplicates are merged only once, short fragments
are merged in one vectorized batch, and concatenating their token ids gives the encoding of the whole input.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow.compute as pc

from blockweir.llm.words import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    ranges,
)

# Vectorized (lockstep) merging takes one pass per merge, so longer fragments use a priority queue instead.
LOCKSTEP_SYMBOLS = 48

_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted({*range(0x100)} - {*_PRINTABLE})

# Byte-level vocabularies map printable bytes to themselves, and the rest to consecutive code points from 256.
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte for index, byte in enumerate(_UNPRINTABLE)
}
_FIRST_SENTINEL = 0x100 + len(_UNPRINTABLE)


def sentinel_char(index: int) -> str:
    """Return a character that maps to no byte. As a standalone word, it encodes to the reserved id at `index`."""
    return chr(_FIRST_SENTINEL + index)


class BpeMerges:
    """A BPE vocabulary and its ranked merges. `suffix`, which may be empty, marks the last byte of each word."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: Sequence[Sequence[str]],
        suffix: str,
        reserved: list[int],
    ):
        alphabet_size = _FIRST_SENTINEL + len(reserved)
        self._id_of_letter = np.zeros((2, alphabet_size), np.int32)
        self._id_of_letter[:, _FIRST_SENTINEL:] = reserved
        for char in CHAR_TO_BYTE:
            self._id_of_letter[:, ord(char)] = (
                vocabulary[char],
                vocabulary[char + suffix],
            )

        # No byte maps to a space or code point 0, so they can separate tokens and replace out-of-range characters.
        chars = _code_points(" ".join(vocabulary))
        chars = np.where(chars < _FIRST_SENTINEL, chars, 0)
        self._may_join = np.zeros((alphabet_size, alphabet_size), bool)
        self._may_join[chars[:-1], chars[1:]] = True

        self._rank_of = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._results = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self._pairs = pd.Index(
            [left << 32 | right for left, right in self._rank_of], dtype=np.int64
        )
        self._ranks = np.array([*self._rank_of.values(), len(merges)], np.int64)

    def fragments(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the words' single-byte token ids, and the fragment and word offsets into them."""
        chars = _code_points("".join(words))
        word_offsets = counts_to_offsets(np.fromiter(map(len, words), np.int64))
        is_last = np.zeros(len(chars), bool)
        is_last[word_offsets[1:] - 1] = True
        symbols = self._id_of_letter[is_last.view(np.uint8), chars]
        is_last[:-1] |= ~self._may_join[chars[:-1], chars[1:]]
        return symbols, np.append(0, np.flatnonzero(is_last) + 1), word_offsets

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning a flat array of token ids and each word's offset into it."""
        symbols, splits, word_offsets = self.fragments(words)
        fragments = pc.dictionary_encode(to_binary_array(symbols, splits))
        unique_bytes, byte_offsets = flatten_bytes(fragments.dictionary)
        merged, offsets = self._merge(
            unique_bytes.view(np.int32), byte_offsets // symbols.itemsize
        )
        codes = fragments.indices.to_numpy()
        counts = np.diff(offsets)[codes]
        return (
            merged[ranges(offsets[codes], counts)],
            counts_to_offsets(counts)[np.searchsorted(splits, word_offsets)],
        )

    def _merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fully merge each fragment. A merge overwrites the left symbol and marks the right one as deleted (-1)."""
        symbols = symbols.copy()
        lengths = np.diff(offsets)
        is_short = lengths <= LOCKSTEP_SYMBOLS
        self._merge_in_lockstep(symbols, offsets[:-1][is_short], lengths[is_short])
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            symbols[start:end] = self._merge_by_queue(symbols[start:end].tolist())
        return symbols[symbols >= 0], counts_to_offsets(symbols >= 0)[offsets]

    def _merge_in_lockstep(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """On each pass, merge every fragment's lowest-rank pair in place (leftmost on ties) until no merge applies."""
        positions = ranges(starts, lengths)
        no_merge = len(self._results)
        while len(positions):
            active_symbols = symbols[positions].astype(np.int64)
            offsets = counts_to_offsets(lengths)
            ranks = self._ranks[
                self._pairs.get_indexer(
                    active_symbols << 32 | np.roll(active_symbols, -1)
                )
            ]
            ranks[offsets[1:] - 1] = no_merge
            rank, left = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), offsets[:-1]),
                1 << 32,
            )
            has_merge = rank < no_merge
            left = left[has_merge]
            symbols[positions[left]], symbols[positions[left + 1]] = (
                self._results[rank[has_merge]],
                -1,
            )
            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[left + 1] = False
            positions = positions[keep_mask]
            lengths = lengths[has_merge] - 1

    def _merge_by_queue(self, symbols: list[int]) -> list[int]:
        # The trailing sentinel also serves as the first symbol's predecessor, at index -1.
        symbols = [*symbols, -1]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def get_rank(left: int) -> int | None:
            return (
                self._rank_of.get((symbols[left], symbols[next_pos[left]]))
                if symbols[left] >= 0
                else None
            )

        queue = sorted(
            (rank, left)
            for left in range(len(symbols))
            if (rank := get_rank(left)) is not None
        )
        while queue:
            rank, left = heapq.heappop(queue)
            if rank == get_rank(left):
                right = next_pos[left]
                symbols[left], symbols[right] = int(self._results[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for pos in (prev_pos[left], left):
                    if (rank := get_rank(pos)) is not None:
                        heapq.heappush(queue, (rank, pos))
        return symbols[:-1]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
