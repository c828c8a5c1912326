"""Exact substring deduplication across documents, using seed-and-extend matching on fixed-size blocks.

Each document is split into non-overlapping blocks of half the minimum length, so any sufficiently long duplicate
contains a full block of the earlier document. The blocks form an index that is probed with every sliding window of the
same length. Each hit is extended by aligning the two documents and comparing them word by word.

Pairwise extension would be quadratic for frequent blocks, so these are extended in bulk instead: each occurrence emits
every minimum-length window that contains it, and the windows are matched by 128-bit fingerprint. Both strategies find
all duplicates, so the frequency threshold does not affect the result.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, struct

from blockweir.llm.corpus import (
    bucket_by_id,
    select_id_and_text,
    deduplicate_by_id,
    store,
    count_text_bytes,
    unique_column_name,
)
from blockweir.llm.key_matching import KeyMatcher, match_keys, records
from blockweir.llm.words import (
    RollingHash,
    Words,
    to_binary_array,
    counts_to_offsets,
    ranges,
    text_chunks,
    text_slices,
)

_BYTES_PER_WORD = 6
_SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 50, frequency_threshold: int = 4
) -> DataFrame:
    """Remove every span of at least `min_words` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Spans are matched against the original
    input, not the remaining text, and repeats within a single document are kept. Blocks that occur more than
    `frequency_threshold` times are extended in bulk rather than pairwise.

    Returns the columns of `docs`, with duplicate words and their trailing whitespace removed from `text`, plus
    `n_words` (before removal), `n_removed` and `removed_spans` (zero-based word positions, end exclusive), which
    overwrite columns of the same name. Texts are never truncated; null and empty texts have no words and are unchanged.
    Among identical texts, the one with the smallest id is kept. Rows with a null id are dropped and the rest are
    deduplicated by id. Empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    unique_docs = deduplicate_by_id(docs)
    temp_col = unique_column_name(docs, "repeats")
    text_bytes = count_text_bytes(unique_docs)
    seeds = store(
        match_keys(
            select_id_and_text(unique_docs),
            _SeedFinder(min_words, frequency_threshold),
            text_bytes / _BYTES_PER_WORD,
        )
    )
    unique_docs = bucket_by_id(unique_docs, text_bytes)
    spans = _collect_seeds(
        _extend_seeds(select_id_and_text(unique_docs), seeds, min_words),
        "doc_id",
        "start",
        "end",
    ).toDF("doc_id", temp_col)
    schema = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start bigint, end bigint>>"
    remove_spans_udf = arrow_udf(_remove_spans, schema).asNondeterministic()
    return (
        unique_docs.join(spans, "doc_id", "left")
        .withColumns(
            {
                "doc_id": col("doc_id").cast(docs.schema["doc_id"].dataType),
                temp_col: remove_spans_udf("text", temp_col),
            }
        )
        .withColumns(
            {
                name: col(temp_col)[name]
                for name in ("text", "n_words", "n_removed", "removed_spans")
            }
        )
        .drop(temp_col)
    )


def _extend_seeds(texts: DataFrame, seeds: DataFrame, min_words: int) -> DataFrame:
    """Return duplicate spans as `doc_id`, `start` and `end`. Spans matching different earlier documents may overlap."""
    is_frequent = col("earlier_id") == col("doc_id")
    pairwise_seeds = _collect_seeds(
        seeds.filter(~is_frequent), "earlier_id", "doc_id", "shift", "start", "end"
    )
    excerpts = texts.join(pairwise_seeds, "doc_id").mapInArrow(
        _extract_excerpts, "doc_id bigint, start bigint, excerpt binary"
    )
    candidates = texts.join(
        _collect_seeds(excerpts, "doc_id", "start", "excerpt"), "doc_id"
    )
    pairwise_spans = candidates.mapInArrow(partial(_extend, min_words), _SPAN_SCHEMA)

    frequent_seeds = seeds.filter(is_frequent)
    n_words = frequent_seeds.agg(F.sum(col("end") - col("start"))).first()[0] or 0
    frequent_spans = match_keys(
        texts.join(_collect_seeds(frequent_seeds, "doc_id", "start", "end"), "doc_id"),
        _FrequentBlockExtender(min_words),
        n_words,
    )
    return store(pairwise_spans.unionByName(frequent_spans))


def _collect_seeds(df: DataFrame, id_col: str, *fields: str) -> DataFrame:
    """Group by the document id in `id_col` and collect `fields` into a `seeds` array of structs."""
    return df.groupBy(id_col).agg(collect_list(struct(*fields))).toDF("doc_id", "seeds")


@dataclass(frozen=True)
class _SeedFinder(KeyMatcher):
    """Probes the block index with every window. A seed is the candidate span that adjacent hits could extend over.

    Word i of a seed aligns with word i + `shift` of document `earlier_id`. A block is frequent if it occurs more than
    `crowd` times; its seeds are marked by setting `earlier_id` to their own `doc_id`.
    """

    min_words: int
    crowd: int

    WINDOW, BLOCK, CROWD = range(3)
    entry = np.dtype([("key", "u8"), ("doc_id", "i8"), ("place", "i4"), ("role", "i4")])
    finding = np.dtype(
        [("doc_id", "i8"), ("earlier_id", "i8"), ("shift", "i4"), ("place", "i4")]
    )
    schema = "doc_id bigint, earlier_id bigint, shift int, start bigint, end bigint"

    @property
    def block(self) -> int:
        return (self.min_words + 1) // 2

    def scan(self, docs: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words = Words(docs["text"])
        window_counts = np.maximum(words.counts - self.block + 1, 0)
        starts = ranges(words.first[:-1], window_counts)
        positions = ranges(0, window_counts)
        key = RollingHash(words.fingerprints()).of(starts, starts + self.block)
        role = np.where(positions % self.block, self.WINDOW, self.BLOCK)
        doc_id = np.repeat(docs["doc_id"].to_numpy(), window_counts)
        yield records(
            self.entry, key=key, doc_id=doc_id, place=positions, role=role
        ), np.empty(0, self.finding)

    def settle(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Match windows of infrequent keys to earlier blocks. Reduce each frequent key to one marker entry."""
        entries = entries.take(np.argsort(entries["key"]))
        group_starts = _run_starts(entries["key"])
        group_sizes = np.diff(group_starts, append=len(entries))
        is_frequent = (group_sizes > self.crowd) | (
            np.maximum.reduceat(entries["role"], group_starts) == self.CROWD
        )
        group_idx = np.repeat(np.arange(len(group_starts)), group_sizes)

        block_idx = np.flatnonzero(
            (entries["role"] == self.BLOCK) & ~is_frequent[group_idx]
        )
        probe_idx = ranges(
            group_starts[group_idx[block_idx]], group_sizes[group_idx[block_idx]]
        )
        block_idx = np.repeat(block_idx, group_sizes[group_idx[block_idx]])
        is_hit = entries["doc_id"][block_idx] < entries["doc_id"][probe_idx]
        frequent_idx = np.flatnonzero(
            is_frequent[group_idx] & (entries["role"] != self.CROWD)
        )
        later, earlier = (
            entries.take(np.append(idx[is_hit], frequent_idx))
            for idx in (probe_idx, block_idx)
        )
        matches = records(
            self.finding,
            doc_id=later["doc_id"],
            earlier_id=earlier["doc_id"],
            shift=earlier["place"] - later["place"],
            place=later["place"],
        )
        markers = entries.take(group_starts[is_frequent])
        markers["role"] = self.CROWD
        return (
            np.concatenate([entries.compress(~is_frequent[group_idx]), markers]),
            matches,
        )

    def report(self, matches: np.ndarray) -> pa.RecordBatch:
        """Merge hits into seeds. A minimum-length span starts less than one block before its first full block."""
        positions = matches["place"].astype(np.int64)
        alignment_keys = {
            name: matches[name] for name in ("doc_id", "earlier_id", "shift")
        }
        return pa.record_batch(
            _merge_intervals(
                alignment_keys,
                np.maximum(positions - self.block + 1, 0),
                positions + self.min_words,
            )
        )


def _extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each seed's aligned excerpt from the earlier document, with its starting word position in the later one."""
    for docs in text_chunks(batches):
        words, (doc_idx, seeds) = Words(docs["text"]), _flatten_lists(docs["seeds"])
        shift = seeds.field("shift").to_numpy()
        start = np.maximum(seeds.field("start").to_numpy() + shift, 0)
        end = np.minimum(seeds.field("end").to_numpy() + shift, words.counts[doc_idx])
        byte_ranges = zip(
            words.starts[words.first[doc_idx] + start],
            words.ends[words.first[doc_idx] + end - 1],
        )
        excerpt = pa.array(
            [words.data[low:high].tobytes() for low, high in byte_ranges], pa.binary()
        )
        yield pa.record_batch(
            {
                "doc_id": seeds.field("doc_id"),
                "start": start - shift,
                "excerpt": excerpt,
            }
        )


def _extend(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each excerpt with the document word by word and yield maximal matches of at least `min_words` words."""
    for docs in text_chunks(batches):
        words, (seed_doc_idx, seeds) = Words(docs["text"]), _flatten_lists(
            docs["seeds"]
        )
        fingerprints = words.fingerprints()
        for chunk in text_slices(seeds.field("excerpt")):
            excerpt_words = Words(seeds.field("excerpt")[chunk])
            doc_idx = seed_doc_idx[chunk]
            start = seeds.field("start")[chunk]
            lengths = np.minimum(
                excerpt_words.counts, words.counts[doc_idx] - start.to_numpy()
            )
            positions = ranges(start.to_numpy(), lengths)
            seed_idx = np.repeat(np.arange(len(doc_idx)), lengths)
            excerpt_fingerprints = excerpt_words.fingerprints()[
                ranges(excerpt_words.first[:-1], lengths)
            ]
            is_match = (
                fingerprints[words.first[doc_idx[seed_idx]] + positions]
                == excerpt_fingerprints
            )
            run_starts = _run_starts(seed_idx, is_match)
            run_lengths = np.diff(run_starts, append=len(is_match))
            is_duplicate = is_match[run_starts] & (run_lengths >= min_words)
            doc_id = docs["doc_id"].to_numpy()[
                doc_idx[seed_idx[run_starts[is_duplicate]]]
            ]
            span_start = positions[run_starts[is_duplicate]]
            yield pa.record_batch(
                {
                    "doc_id": doc_id,
                    "start": span_start,
                    "end": span_start + run_lengths[is_duplicate],
                }
            )


@dataclass(frozen=True)
class _FrequentBlockExtender(KeyMatcher):
    """Extends frequent blocks to minimum-length windows and merges those that also occur in an earlier document."""

    min_words: int

    entry = np.dtype(
        [("key", "u8"), ("second_key", "u8"), ("doc_id", "i8"), ("place", "i8")]
    )
    finding = np.dtype([("doc_id", "i8"), ("place", "i8")])
    schema = _SPAN_SCHEMA

    def scan(self, docs: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words, (doc_idx, seeds) = Words(docs["text"]), _flatten_lists(docs["seeds"])
        start = seeds.field("start").to_numpy()
        end = np.minimum(seeds.field("end").to_numpy(), words.counts[doc_idx])
        window_counts = np.maximum(end - start - self.min_words + 1, 0)
        positions = ranges(start, window_counts)
        doc_idx = np.repeat(doc_idx, window_counts)
        fingerprints = words.fingerprints()
        offsets = words.first[doc_idx] + positions
        entries = records(
            self.entry,
            key=RollingHash(fingerprints).of(offsets, offsets + self.min_words),
            second_key=RollingHash(fingerprints.byteswap(), base=0xD1342543DE82EF95).of(
                offsets, offsets + self.min_words
            ),
            doc_id=docs["doc_id"].to_numpy()[doc_idx],
            place=positions,
        )
        yield entries, np.empty(0, self.finding)

    def settle(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entries = entries.take(np.lexsort((entries["second_key"], entries["key"])))
        group_starts = _run_starts(entries["key"], entries["second_key"])
        min_doc_id = np.repeat(
            np.minimum.reduceat(entries["doc_id"], group_starts),
            np.diff(group_starts, append=len(entries)),
        )
        duplicates = entries.compress(entries["doc_id"] > min_doc_id)
        matches = records(
            self.finding, doc_id=duplicates["doc_id"], place=duplicates["place"]
        )
        return entries.compress(entries["doc_id"] == min_doc_id), matches

    def report(self, matches: np.ndarray) -> pa.RecordBatch:
        positions = matches["place"]
        return pa.record_batch(
            _merge_intervals(
                {"doc_id": matches["doc_id"]}, positions, positions + self.min_words
            )
        )


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_in_chunk(texts[chunk], repeats[chunk])
            for chunk in text_slices(texts)
        ]
    )


def _remove_spans_in_chunk(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    words, (doc_idx, spans) = Words(texts), _flatten_lists(repeats)
    doc_idx, start, end = _merge_intervals(
        {"owner": doc_idx},
        spans.field("start").to_numpy(),
        spans.field("end").to_numpy(),
    ).values()
    byte_start = words.starts[words.first[doc_idx] + start]
    byte_end = np.minimum(
        np.append(words.starts, len(words.data))[words.first[doc_idx] + end],
        words.offsets[doc_idx + 1] - 1,
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.offsets[1:] - 1] = keep_mask[
        ranges(byte_start, byte_end - byte_start)
    ] = False

    def sum_by_doc(weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(doc_idx, weights, len(texts)).astype(np.int64)

    cleaned_texts = to_binary_array(
        words.data[keep_mask],
        counts_to_offsets(
            np.diff(words.offsets) - 1 - sum_by_doc(byte_end - byte_start)
        ),
    ).view(pa.string())
    removed_spans = pa.ListArray.from_arrays(
        counts_to_offsets(sum_by_doc()),
        pa.StructArray.from_arrays([start, end], ["start", "end"]),
    )
    columns = [
        pc.if_else(texts.is_valid(), cleaned_texts, None),
        words.counts,
        sum_by_doc(end - start),
        removed_spans,
    ]
    return pa.StructArray.from_arrays(
        columns, ["text", "n_words", "n_removed", "removed_spans"]
    )


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, pa.StructArray]:
    """Flatten a list array, returning each element's parent index and the elements."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including index 0."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def _merge_intervals(
    keys: dict[str, np.ndarray], start: np.ndarray, end: np.ndarray
) -> dict[str, np.ndarray]:
    """Merge overlapping or adjacent intervals with equal keys. Bounds must be between 0 and 2^32."""
    order = np.lexsort((start, *reversed(keys.values())))
    keys, start, end = (
        {name: key[order] for name, key in keys.items()},
        start[order],
        end[order],
    )
    group_offset = np.zeros(len(start), np.int64)
    group_offset[_run_starts(*keys.values())] = 1 << 32
    group_offset = np.cumsum(group_offset)
    first_idx = np.flatnonzero(
        start + group_offset
        > np.append(0, np.maximum.accumulate(end + group_offset))[:-1]
    )
    return {name: key[first_idx] for name, key in keys.items()} | {
        "start": start[first_idx],
        "end": np.maximum.reduceat(end, first_idx),
    }
