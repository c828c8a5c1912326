"""Distributed matching of hashed keys, at the scale of one key per word in a corpus.

One Spark row per key would be several times larger than the text. Instead, keys are shuffled as compressed NumPy
blocks, one row per sender and bucket, and each task processes its buckets one at a time. The bucket count scales with
the number of keys, which bounds the bucket size.

Each sender first combines its duplicate keys map-side, so even a hot key that makes up a third of the corpus produces
only a few entries per sender. When there are so many buckets that blocks would become tiny, keys are routed through a
multi-stage shuffle, where each stage narrows the bucket range and combines duplicates again.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blockweir.llm.words import mix64, counts_to_offsets, text_chunks
from blockweir.workspace import task_count

KEYS_PER_BUCKET = 1_000_000
PARCELS_PER_SENDER = 1024

LEAST_KEYS_PER_TASK = 20_000
_PACKED_RECORDS_SCHEMA = "bucket int, is_finding boolean, size int, records binary"


class KeyMatcher(ABC):
    """Interface for operator-specific key matching logic. Records are NumPy structured arrays."""

    entry: np.dtype
    """Record type for one occurrence of a key. Must include a uniformly distributed uint64 `key`."""

    finding: np.dtype
    """Record type for a partial result about the document `doc_id`."""

    schema: str
    """Output schema of `report`."""

    @abstractmethod
    def scan(self, docs: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a document batch's entries and any findings that need no matching, in chunks of bounded size."""

    @abstractmethod
    def settle(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Combine a subset of the entries with duplicate keys. Return the entries still to be matched and the findings."""

    @abstractmethod
    def report(self, findings: np.ndarray) -> pa.RecordBatch:
        """Build result rows from all findings for a group of documents. The findings may contain duplicates."""


def records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from columns. Omitted fields default to zero."""
    result = np.zeros(len(fields["doc_id"]), dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def distinct_rows(findings: np.ndarray) -> dict[str, np.ndarray]:
    """Deduplicate the records, sort them by all fields in order and return them as columns."""
    names = list(findings.dtype.names)
    table = (
        pa.table({name: findings[name] for name in names})
        .group_by(names, use_threads=False)
        .aggregate([])
    )
    table = table.sort_by([(name, "ascending") for name in names])
    return {name: table[name].to_numpy() for name in names}


def match_keys(docs: DataFrame, matcher: KeyMatcher, expected_keys: float) -> DataFrame:
    """Run `matcher` over documents with `doc_id` and `text`. `expected_keys` is used only to size the buckets."""
    num_tasks = max(
        1, min(task_count(docs.sparkSession), ceil(expected_keys / LEAST_KEYS_PER_TASK))
    )
    hops = _plan_shuffle_stages(
        num_tasks * max(1, ceil(expected_keys / KEYS_PER_BUCKET / num_tasks))
    )

    def shuffle_by_bucket(blocks: DataFrame) -> DataFrame:
        return blocks.repartitionById(num_tasks, "bucket").sortWithinPartitions(
            "bucket"
        )

    # Sort for determinism, so a retried task combines the same keys and emits the same blocks as the failed attempt.
    blocks = docs.sortWithinPartitions("doc_id").mapInArrow(
        partial(_scan, matcher, hops[0]), _PACKED_RECORDS_SCHEMA
    )
    for hop in hops[1:]:
        blocks = shuffle_by_bucket(blocks).mapInArrow(
            partial(_forward_entries, matcher, hop), _PACKED_RECORDS_SCHEMA
        )
    for hop in hops:
        blocks = shuffle_by_bucket(blocks).mapInArrow(
            partial(_forward_findings, matcher, hop), _PACKED_RECORDS_SCHEMA
        )
    return shuffle_by_bucket(blocks).mapInArrow(
        partial(_report_findings, matcher), matcher.schema
    )


@dataclass(frozen=True)
class _ShuffleStage:
    """A shuffle stage that routes each record to the aligned range of `span` buckets containing its target bucket."""

    buckets: int
    span: int

    def send(
        self, payload: np.ndarray, keys: np.ndarray, sender: int, is_finding: bool
    ) -> pa.RecordBatch:
        range_ids = (
            (keys >> np.uint64(32)) * np.uint64(self.buckets // self.span)
            >> np.uint64(32)
        ).view(np.int64)
        min_range_id = range_ids.min(initial=self.buckets)
        relative_ids = (range_ids - min_range_id).astype(np.uint16)
        sizes = np.bincount(relative_ids)
        parts = np.split(
            payload.take(np.argsort(relative_ids, kind="stable")),
            counts_to_offsets(sizes)[1:-1],
        )
        return _pack_records(
            (min_range_id + np.arange(len(sizes))) * self.span + sender % self.span,
            parts,
            is_finding,
        )


def _plan_shuffle_stages(min_buckets: int) -> list[_ShuffleStage]:
    num_stages = 1
    while PARCELS_PER_SENDER**num_stages < min_buckets:
        num_stages += 1
    fanout = ceil(min_buckets ** (1 / num_stages))
    return [
        _ShuffleStage(fanout**num_stages, fanout**remaining)
        for remaining in reversed(range(num_stages))
    ]


def _scan(
    matcher: KeyMatcher, hop: _ShuffleStage, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in text_chunks(batches):
        for chunk_id, (entries, known) in enumerate(
            matcher.scan(docs), int(mix64(docs["doc_id"].to_numpy()[:1])[0])
        ):
            sender = chunk_id % hop.buckets
            entries, findings = _resolve_duplicate_keys(matcher, entries, known)
            yield hop.send(entries, entries["key"], sender, is_finding=False)
            yield _pack_records([sender], [findings], is_finding=True)


def _forward_entries(
    matcher: KeyMatcher, hop: _ShuffleStage, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bucket, entries, findings in _iter_buckets(matcher, batches):
        yield hop.send(entries, entries["key"], bucket, is_finding=False)
        yield _pack_records([bucket], [findings], is_finding=True)


def _forward_findings(
    matcher: KeyMatcher, hop: _ShuffleStage, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bucket, _, findings in _iter_buckets(matcher, batches):
        yield hop.send(findings, mix64(findings["doc_id"]), bucket, is_finding=True)


def _report_findings(
    matcher: KeyMatcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, _, findings in _iter_buckets(matcher, batches):
        yield matcher.report(findings)


def _iter_buckets(
    matcher: KeyMatcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (bucket, entries, findings) for each bucket in a partition, after resolving duplicate keys."""
    blocks = (block for batch in batches for block in zip(*batch.to_pydict().values()))
    for bucket, bucket_blocks in groupby(blocks, itemgetter(0)):
        packed = {False: [], True: []}
        for _, is_finding, size, content in bucket_blocks:
            packed[is_finding].append((size, content))
        yield bucket, *_resolve_duplicate_keys(
            matcher,
            _unpack_records(packed[False], matcher.entry),
            _unpack_records(packed[True], matcher.finding),
        )


def _resolve_duplicate_keys(
    matcher: KeyMatcher, entries: np.ndarray, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    duplicate_mask = _flag_possible_duplicates(entries["key"])
    if not duplicate_mask.any():
        return entries, known
    pending, findings = matcher.settle(entries.compress(duplicate_mask))
    return np.concatenate([entries.compress(~duplicate_mask), pending]), np.concatenate(
        [known, findings]
    )


def _flag_possible_duplicates(keys: np.ndarray) -> np.ndarray:
    """Return a mask of all duplicate keys, with rare false positives.

    To avoid an argsort, each key's index is packed into its bucket-selection bits, which carry little information here.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    sorted_keys = np.sort(
        keys.byteswap() & ~index_mask | np.arange(len(keys), dtype=np.uint64)
    )
    match_idx = np.flatnonzero(sorted_keys[1:] ^ sorted_keys[:-1] <= index_mask)
    duplicate_mask = np.zeros(len(keys), bool)
    duplicate_mask[sorted_keys[match_idx] & index_mask] = duplicate_mask[
        sorted_keys[match_idx + 1] & index_mask
    ] = True
    return duplicate_mask


def _pack_records(
    buckets: Iterable[int], loads: Iterable[np.ndarray], is_finding: bool
) -> pa.RecordBatch:
    """Serialize each bucket's records as byte planes, so the high bytes of ids and positions compress well."""
    payloads = {
        int(bucket): payload for bucket, payload in zip(buckets, loads) if len(payload)
    }
    planes = (
        payload.view(np.uint8).reshape(len(payload), -1).T.copy()
        for payload in payloads.values()
    )
    return pa.record_batch(
        {
            "bucket": pa.array(payloads.keys(), pa.int32()),
            "is_finding": pa.array([is_finding] * len(payloads), pa.bool_()),
            "size": pa.array(map(len, payloads.values()), pa.int32()),
            "records": pa.array(
                (pa.compress(plane, "zstd", asbytes=True) for plane in planes),
                pa.binary(),
            ),
        }
    )


def _unpack_records(blocks: list[tuple[int, bytes]], dtype: np.dtype) -> np.ndarray:
    offsets = counts_to_offsets([size for size, _ in blocks])
    raw = np.empty((offsets[-1], dtype.itemsize), np.uint8)
    for start, (size, content) in zip(offsets, blocks):
        planes = np.frombuffer(
            pa.decompress(content, size * dtype.itemsize, "zstd"), np.uint8
        )
        raw[start : start + size] = planes.reshape(-1, size).T
    return raw.reshape(-1).view(dtype)
