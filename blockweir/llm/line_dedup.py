"""Remove duplicate and near-duplicate lines with a deletion-neighbourhood join (FastSS; Bocek et al., 2007)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import factorial
from typing import Literal, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    isnotnull,
    lit,
    octet_length,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from blockweir.functions.common import array_size_or_zero
from blockweir.llm.corpus import (
    WORD_PATTERN,
    bucket_by_id,
    get_first_row_per_key,
    select_id_and_text,
    join_wide,
    disable_broadcast,
    deduplicate_by_id,
    store,
    count_text_bytes,
    unique_column_name,
)
from blockweir.llm.key_matching import KeyMatcher, distinct_rows, match_keys, records
from blockweir.llm.words import (
    RollingHash,
    Words,
    distinct,
    mix64,
    ranges,
    slices_by_weight,
)

_VARIANTS_PER_CHUNK = 1_000_000
_BYTES_PER_UNIT = {"word": 6, "character": 1}
_LINE_FEED = ord("\n")
_LINE_KEY = ["doc_id", "line_no"]
_EARLIER_LINE_KEY = ["earlier_id", "earlier_line_no"]


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = 1,
    unit: Literal["word", "character"] = "word",
    min_units: int = 5,
    count_column: str = "n_lines_removed",
) -> DataFrame:
    """Remove every line that matches an earlier line in the corpus, ordered by `doc_id` and line number.

    Two lines match if their units are identical, or if both have at least `min_units` units and their Levenshtein
    distance is at most `max_edits`. Word-level matching ignores whitespace and catches notices that differ only in a
    date or name. Lines are compared against the original input, including removed lines, and are never truncated.
    A line of n units has about n^max_edits variants, so keep `max_edits` small for long lines.

    Returns the columns of `docs`, with the remaining lines in `text` and the number of removed lines in `count_column`,
    overwriting any column of that name. Lines are split on line feeds, and blank lines are always kept. Null and empty
    texts are unchanged; a document with every line removed gets an empty string. Rows with a null id are dropped and
    the rest are deduplicated by id. Empty input produces empty output.
    """
    if max_edits < 0 or unit not in _BYTES_PER_UNIT:
        raise ValueError(
            "max_edits must not be negative, and the unit is word or character"
        )
    matcher = _Neighbourhoods(max_edits, unit, min_units)
    deduped = deduplicate_by_id(docs)
    texts = select_id_and_text(deduped)
    candidates = store(match_keys(texts, matcher, matcher.expected_keys(texts)))
    deduped = bucket_by_id(deduped, count_text_bytes(deduped))
    removed_col = unique_column_name(docs, "gone")
    duplicates = _verify_candidates(select_id_and_text(deduped), candidates, matcher)

    def remove_lines(lines: Column) -> Column:
        kept_line_nos = array_except(sequence(lit(0), size(lines) - 1), removed_col)
        return array_join(
            transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    cleaned_text = when(
        isnotnull(removed_col), transform(array(split("text", "\n")), remove_lines)[0]
    )
    output_columns = {
        "doc_id": col("doc_id").cast(docs.schema["doc_id"].dataType),
        "text": coalesce(cleaned_text, "text"),
        count_column: array_size_or_zero(removed_col),
    }
    removed_line_nos = duplicates.groupBy("doc_id").agg(
        collect_list("line_no").alias(removed_col)
    )
    return (
        deduped.join(removed_line_nos, "doc_id", "left")
        .withColumns(output_columns)
        .drop(removed_col)
    )


def restore_original_lines(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return each document's `doc_id` and `text` from `originals`, as it was before any lines were removed.

    An original matches only if it contains every remaining line of the document, so an accidental id collision between
    the two tables restores nothing. Documents with no words or no matching original are dropped.
    """
    hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    current = (
        select_id_and_text(docs)
        .where(col("text").rlike(WORD_PATTERN))
        .select("doc_id", hashes.alias("lines"))
    )
    joined = disable_broadcast(select_id_and_text(originals)).join(current, "doc_id")
    return joined.where(size(array_except("lines", hashes)) == 0).drop("lines")


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, matcher: "_Neighbourhoods"
) -> DataFrame:
    """Return the candidate lines confirmed to match one of the earlier lines they were paired with.

    Each pass compares a line with its earliest candidate only. One pass is enough unless fingerprints collide, in which
    case the next candidate is checked in another pass.
    """
    verify = arrow_udf(
        lambda lines, others: matcher.are_alike(lines, others), "boolean"
    ).asNondeterministic()
    confirmed = []
    while True:
        batch = store(get_first_row_per_key(candidates, _LINE_KEY, _EARLIER_LINE_KEY))
        earlier = _lookup_lines(
            texts, batch.select(_EARLIER_LINE_KEY).toDF(*_LINE_KEY)
        ).toDF(*_EARLIER_LINE_KEY, "earlier_line")
        pairs = _lookup_lines(texts, batch).join(
            join_wide(batch, earlier, _EARLIER_LINE_KEY, deal_by="doc_id"), _LINE_KEY
        )
        results = store(
            pairs.select(*_LINE_KEY, verify("line", "earlier_line").alias("is_alike"))
        )
        confirmed.append(results.where("is_alike"))
        if (rejected := results.where("NOT is_alike")).isEmpty():
            return reduce(DataFrame.union, confirmed)
        candidates = store(
            candidates.join(rejected, _LINE_KEY, "left_semi").join(
                batch, batch.columns, "left_anti"
            )
        )


def _lookup_lines(texts: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Look up the `line` for each distinct `doc_id` and `line_no` in `line_keys`."""

    def select_lines(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda line_no: struct(
                line_no.alias("line_no"), lines[line_no].alias("line")
            ),
        )

    joined = texts.join(
        line_keys.groupBy("doc_id").agg(collect_set("line_no").alias("numbers")),
        "doc_id",
    )
    return disable_broadcast(
        joined.select(
            "doc_id", inline(transform(array(split("text", "\n")), select_lines)[0])
        )
    )


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_edits`."""
    if left == right:
        return True
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return False
    mismatch = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    return mismatch is None or any(
        is_within_edit_distance(
            left[mismatch + skip_left :], right[mismatch + skip_right :], max_edits - 1
        )
        for skip_left, skip_right in ((1, 1), (1, 0), (0, 1))
    )


class _DeletionVariants(NamedTuple):
    """Lines with some units deleted. `gaps` holds 1-based deletion positions in the variant; unused slots are 0."""

    line: np.ndarray
    hash: np.ndarray
    gaps: np.ndarray


@dataclass(frozen=True)
class _Neighbourhoods(KeyMatcher):
    """Indexes each line by all its deletion variants and matches it to earlier lines that share a variant."""

    max_edits: int
    unit: str
    min_units: int

    finding = np.dtype(
        [
            ("doc_id", "i8"),
            ("line_no", "i4"),
            ("earlier_id", "i8"),
            ("earlier_line_no", "i4"),
        ]
    )
    schema = "doc_id bigint, line_no int, earlier_id bigint, earlier_line_no int"

    @property
    def entry(self) -> np.dtype:
        return np.dtype(
            [
                ("key", "u8"),
                ("doc_id", "i8"),
                ("line_no", "i4"),
                ("gaps", "i4", (self.max_edits,)),
            ]
        )

    def expected_keys(self, texts: DataFrame) -> float:
        units = octet_length("line") / _BYTES_PER_UNIT[self.unit] + 1
        lines = texts.select(explode(split("text", "\n")).alias("line"))
        return (
            lines.agg(F.sum(F.pow(units, self.max_edits))).first()[0] or 0
        ) / factorial(self.max_edits)

    def scan(self, docs: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words = Words(docs["text"])
        newlines = np.flatnonzero(words.data == _LINE_FEED)
        lines_per_doc = np.diff(np.searchsorted(newlines, words.offsets))
        doc_id = np.repeat(docs["doc_id"].to_numpy(), lines_per_doc)
        line_no = ranges(0, lines_per_doc)
        ends = np.searchsorted(words.starts, newlines)
        non_blank = np.flatnonzero(np.diff(ends, prepend=0))
        if self.unit == "word":
            symbols = words.fingerprints()
            starts = np.append(0, ends[:-1])
        else:
            code_points = np.frombuffer(
                words.data.tobytes().decode(errors="replace").encode("utf-32-le"), "<u4"
            )
            ends = np.flatnonzero(code_points == _LINE_FEED)
            symbols = mix64(code_points + 1)
            starts = np.append(0, ends[:-1] + 1)
        for line, hashes, gaps in self._variants(
            RollingHash(symbols), starts, ends, non_blank
        ):
            entries = records(
                self.entry,
                key=mix64(hashes),
                doc_id=doc_id[line],
                line_no=line_no[line],
                gaps=gaps,
            )
            yield entries, np.empty(0, self.finding)

    def _variants(
        self,
        rolling_hash: RollingHash,
        starts: np.ndarray,
        ends: np.ndarray,
        lines: np.ndarray,
    ) -> Iterator[_DeletionVariants]:
        sums = rolling_hash.sums
        inverse = rolling_hash.inverse_powers

        def expand_variants(
            parents: _DeletionVariants, min_pos: np.ndarray, depth: int
        ) -> Iterator[_DeletionVariants]:
            """Recursively delete a unit at or after `min_pos`, removing its hash term and shifting later terms down."""
            if depth == self.max_edits:
                return
            counts = ends[parents.line] - min_pos
            for chunk in slices_by_weight(counts, _VARIANTS_PER_CHUNK):
                line, hashes, gaps = (
                    np.repeat(field[chunk], counts[chunk], axis=0) for field in parents
                )
                pos = ranges(min_pos[chunk], counts[chunk])
                origin = starts[line] + depth
                total = sums[ends][line]
                hashes += (total - sums[pos + 1]) * inverse[origin + 1] - (
                    total - sums[pos]
                ) * inverse[origin]
                gaps[:, depth] = pos - origin + 1
                yield (variants := _DeletionVariants(line, hashes, gaps))
                yield from expand_variants(variants, pos + 1, depth + 1)

        # Offset the hashes of short lines so that they only match exact duplicates.
        is_short = (ends - starts)[lines] < self.min_units
        hashes = ((sums[ends] - sums[starts]) * inverse[starts])[lines] + is_short
        yield (
            full_lines := _DeletionVariants(
                lines, hashes, np.zeros((len(lines), self.max_edits), np.int32)
            )
        )
        unique_idx = distinct(hashes)[0]
        parents = _DeletionVariants(
            *(field[unique_idx[~is_short[unique_idx]]] for field in full_lines)
        )
        yield from expand_variants(parents, starts[parents.line], 0)

    def settle(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find each entry's earliest match within `max_edits`, without enumerating all pairs for a key.

        A gap shared by two entries is a substitution; any other gap is an insertion or deletion. Each entry is
        therefore indexed by every subset of its gaps plus the count of remaining gaps, and probes the index for the
        counts that fit its edit budget.
        """
        entries = entries.take(np.lexsort((entries["line_no"], entries["doc_id"])))
        n_deleted = np.count_nonzero(entries["gaps"], axis=1)
        entry_idx = np.repeat(np.arange(len(entries)), 1 << n_deleted)
        subset_mask = ranges(0, 1 << n_deleted)
        subset_hash = entries["key"][entry_idx]
        n_unshared = n_deleted[entry_idx] - np.bitwise_count(subset_mask)
        for slot, gaps in enumerate(entries["gaps"].T):
            subset_hash += mix64(gaps[entry_idx] * (subset_mask >> slot & 1))
        index_keys = subset_hash + n_unshared.view(np.uint64)
        first_seen = distinct(index_keys)[0]
        index = pd.Index(index_keys[first_seen])

        earliest = np.arange(len(entries))
        for other_unshared in range(self.max_edits + 1):
            probes = np.flatnonzero(
                n_deleted[entry_idx] + other_unshared <= self.max_edits
            )
            hits = index.get_indexer(subset_hash[probes] + np.uint64(other_unshared))
            np.minimum.at(
                earliest,
                entry_idx[probes[hits >= 0]],
                entry_idx[first_seen[hits[hits >= 0]]],
            )

        doc_id = entries["doc_id"]
        line_no = entries["line_no"]
        duplicate_idx = np.flatnonzero(
            (doc_id[earliest] != doc_id) | (line_no[earliest] != line_no)
        )
        matches = records(
            self.finding,
            doc_id=doc_id[duplicate_idx],
            line_no=line_no[duplicate_idx],
            earlier_id=doc_id[earliest[duplicate_idx]],
            earlier_line_no=line_no[earliest[duplicate_idx]],
        )
        return entries.take(entry_idx[first_seen[n_unshared[first_seen] == 0]]), matches

    def report(self, matches: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(distinct_rows(matches))

    def are_alike(self, lines: pa.Array, others: pa.Array) -> pa.Array:
        """Verify pairs of lines by their edit distance."""
        is_match = pc.equal(lines, others).to_numpy(zero_copy_only=False)
        unequal = (
            side.cast(pa.binary()).filter(~is_match).to_pylist()
            for side in (lines, others)
        )
        is_match[~is_match] = list(map(self._alike, *unequal))
        return pa.array(is_match)

    def _alike(self, line: bytes, other: bytes) -> bool:
        left, right = (
            text.split() if self.unit == "word" else text.decode(errors="replace")
            for text in (line, other)
        )
        return is_within_edit_distance(
            left,
            right,
            self.max_edits if min(len(left), len(right)) >= self.min_units else 0,
        )
