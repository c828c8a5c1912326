"""Spark data sources for nodes: a stream of block ranges to download, and a batch scan of block numbers.

Spark plans a source's offsets and partitions in one process, so both readers keep one small entry per job there.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualNullSafe,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from blockweir.functions.common import job_size_setting
from blockweir.operators.ranges import NO_UPPER_BOUND
from blockweir.sources.nodes import NodeClient
from blockweir.workspace import task_count

RANGES_PER_PARTITION = 256

_JOBS_PER_PARTITION = 64
_RANGES_SCHEMA = """
    job_id bigint, chain_id bigint, chain_latest bigint, round_no bigint, turn bigint, first_block bigint,
    last_block bigint"""
_NUMBER_KEYS = ["job_id", "chain_id", "block_number", "first_block", "last_block"]
_NUMBERS_SCHEMA = f"{', '.join(f'{name} bigint' for name in _NUMBER_KEYS)}, block_text string, logs_text string"

# An inclusive (low, high) interval of integers.
Span = tuple[int, int]

_UNBOUNDED_SPANS = [(-NO_UPPER_BOUND - 1, NO_UPPER_BOUND)]


class JobScanSpec(NamedTuple):
    """The block range that a job's nodes can currently serve, and the job's batching settings."""

    job_id: int
    chain_id: int
    start_block: int
    end_block: int
    chain_latest: int
    batch_size: int
    task_limit: int


def collect_scan_specs(jobs: DataFrame) -> list[JobScanSpec]:
    """Collect a scan spec for each job with a non-empty block range. `jobs` must come from `with_end_block`."""
    jobs_with_sizes = jobs.withColumns(
        {name: job_size_setting(name) for name in ("batch_size", "task_limit")}
    )
    return sorted(
        map(
            JobScanSpec._make,
            jobs_with_sizes.filter("start_block <= end_block")
            .select(*JobScanSpec._fields)
            .collect(),
        )
    )


def stream_ranges(
    spark: SparkSession, specs: Sequence[JobScanSpec], rounds_per_batch: int
) -> DataFrame:
    """Stream the ranges to download, with up to `rounds_per_batch` rounds per job in each micro-batch.

    The offset stores every job's next block, so a query can resume from its checkpoint alone, even with different specs.
    Spark does not support `availableNow` for this kind of source; use `processAllAvailable`.
    """
    if rounds_per_batch < 1:
        raise ValueError("a batch must take at least one round")
    return spark.readStream.format(
        _register_data_source(
            spark, _RangeStreamReader(specs, rounds_per_batch), _RANGES_SCHEMA
        )
    ).load()


def scan_block_numbers(
    spark: SparkSession,
    spans_by_spec: dict[JobScanSpec, list[Span]],
    client: NodeClient | None = None,
    light: bool = False,
) -> DataFrame:
    """Return one row per spec and block number in `spans_by_spec`, with the range that contains it.

    If a `client` is given, it fetches these ranges, and each row includes the block and, unless `light`, its logs as
    JSON. Comparisons of `block_number`, `job_id` or `chain_id` with literals are pushed down, so pruned ranges are never
    fetched.

    Spark caches the most recently planned partitions on the source. Load it separately for each branch of a query that
    filters it differently; separate queries can share it.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    source = _register_data_source(
        spark,
        _BlockNumberReader(spans_by_spec, client, light, task_count(spark)),
        _NUMBERS_SCHEMA,
    )
    # Always apply a filter: an unfiltered query would reuse the previous query's partitions.
    return spark.read.format(source).load().filter("block_number >= 0")


def _register_data_source(
    spark: SparkSession, reader: DataSourceReader | DataSourceStreamReader, schema: str
) -> str:
    """Register a data source backed by `reader` and return its format name."""
    name = f"nodes_{uuid.uuid4().hex}"

    class NodeSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return schema

        def reader(self, schema):
            return reader

        streamReader = reader

    spark.dataSource.register(NodeSource)
    return name


class _JobOffset(NamedTuple):
    """A job's entry in the stream offset. Holds everything needed to replan the job's latest batch."""

    next_block: int
    next_round: int
    first_block: int
    first_round: int
    chain_id: int
    chain_latest: int
    batch_size: int
    task_limit: int


class _RangeStreamReader(DataSourceStreamReader):
    def __init__(self, specs: Sequence[JobScanSpec], rounds_per_batch: int):
        self._offers = specs
        self._rounds_per_batch = rounds_per_batch
        self._planned: dict[str, dict] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        offset = dict(self._planned)
        for spec in self._offers:
            previous = offset.get(
                str(spec.job_id), {"next_block": spec.start_block, "next_round": 0}
            )
            first_block = previous["next_block"]
            first_round = previous["next_round"]
            round_size = spec.batch_size * spec.task_limit
            block_count = min(
                spec.end_block + 1 - first_block, self._rounds_per_batch * round_size
            )
            if block_count > 0:
                next_position = first_block + block_count, first_round + len(
                    range(0, block_count, round_size)
                )
                settings = (
                    spec.chain_id,
                    spec.chain_latest,
                    spec.batch_size,
                    spec.task_limit,
                )
                offset[str(spec.job_id)] = _JobOffset(
                    *next_position, first_block, first_round, *settings
                )._asdict()
        return offset

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Plan a micro-batch. Spark also calls this for the last batch on restart, which restores the reader's position."""
        self._planned = end
        changed_offsets = [
            (int(job_id), _JobOffset(**job_offset))
            for job_id, job_offset in end.items()
            if job_offset != start.get(job_id)
        ]
        return list(
            map(InputPartition, batched(changed_offsets, _JOBS_PER_PARTITION))
        ) or [InputPartition(())]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for job_id, job_offset in partition.value:
            range_starts = range(
                job_offset.first_block, job_offset.next_block, job_offset.batch_size
            )
            for turn, first in enumerate(
                range_starts, job_offset.first_round * job_offset.task_limit
            ):
                last = min(first + job_offset.batch_size, job_offset.next_block) - 1
                yield job_id, job_offset.chain_id, job_offset.chain_latest, turn // job_offset.task_limit, turn, first, last


class _BlockNumberReader(DataSourceReader):
    def __init__(
        self,
        spans_by_spec: dict[JobScanSpec, list[Span]],
        client: NodeClient | None,
        light: bool,
        tasks: int,
    ):
        self._wanted = spans_by_spec
        self._client = client
        self._light = light
        self._tasks = tasks
        self._allowed = dict.fromkeys(
            ["job_id", "chain_id", "block_number"], _UNBOUNDED_SPANS
        )

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            match condition:
                case EqualTo((name,), int(value)) | EqualNullSafe((name,), int(value)):
                    spans = [(value, value)]
                case In((name,), values):
                    spans = sorted(
                        (value, value)
                        for value in set(values)
                        if isinstance(value, int)
                    )
                case GreaterThan((name,), int(value)) | GreaterThanOrEqual(
                    (name,), int(value)
                ):
                    spans = [
                        (value + isinstance(condition, GreaterThan), NO_UPPER_BOUND)
                    ]
                case LessThan((name,), int(value)) | LessThanOrEqual(
                    (name,), int(value)
                ):
                    spans = [
                        (-NO_UPPER_BOUND - 1, value - isinstance(condition, LessThan))
                    ]
                case _:
                    name = None
            if name in self._allowed:
                self._allowed[name] = _intersect_spans(self._allowed[name], spans)
            else:
                yield condition

    def partitions(self) -> list[InputPartition]:
        """Distribute whole ranges evenly. Each partition carries its own spans, to avoid sending all spans to every task."""
        spans_by_spec, self._wanted = self._wanted, {}
        runs = [
            run
            for spec, spans in spans_by_spec.items()
            for run in self._runs(spec, spans)
        ]
        range_count = sum(len(range_starts) for _, range_starts, _ in runs)
        partition_size = min(range_count // self._tasks + 1, RANGES_PER_PARTITION)
        partitions, free_slots = [[]], partition_size
        for spec, range_starts, spans in runs:
            while range_starts:
                if not free_slots:
                    partitions.append([])
                    free_slots = partition_size
                chunk, range_starts = (
                    range_starts[:free_slots],
                    range_starts[free_slots:],
                )
                partitions[-1].append(
                    (
                        spec,
                        chunk,
                        _intersect_spans(
                            spans, [(chunk[0], chunk[-1] + spec.batch_size - 1)]
                        ),
                    )
                )
                free_slots -= len(chunk)
        return list(map(InputPartition, partitions))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for spec, range_starts, spans in partition.value:
            for first in range_starts:
                last = min(first + spec.batch_size - 1, spec.end_block)
                block_numbers = [
                    number
                    for low, high in _intersect_spans(spans, [(first, last)])
                    for number in range(low, high + 1)
                ]
                keys = zip(
                    *(
                        (spec.job_id, spec.chain_id, number, first, last)
                        for number in block_numbers
                    )
                )
                texts = zip(*self._texts(spec.chain_id, first, last, block_numbers))
                columns = [pa.array(key, pa.int64()) for key in keys] + [
                    pa.array(text, pa.string()) for text in texts
                ]
                yield pa.record_batch(
                    columns, [*_NUMBER_KEYS, "block_text", "logs_text"]
                )

    def _runs(
        self, spec: JobScanSpec, spans: list[Span]
    ) -> list[tuple[JobScanSpec, range, list[Span]]]:
        """Apply the pushed filters to `spans` and group the result into runs of adjacent ranges.

        Each range is identified by its first block.
        """
        if not all(
            _intersect_spans(self._allowed[name], [(getattr(spec, name),) * 2])
            for name in ("job_id", "chain_id")
        ):
            return []
        runs = []
        for low, high in _intersect_spans(spans, self._allowed["block_number"]):
            first = low - (low - spec.start_block) % spec.batch_size
            run_spans = []
            if runs and first <= runs[-1][1][-1]:
                _, previous_starts, run_spans = runs.pop()
                first = previous_starts[0]
            run_spans.append((low, high))
            runs.append((spec, range(first, high + 1, spec.batch_size), run_spans))
        return runs

    def _texts(
        self, chain_id: int, first: int, last: int, block_numbers: Iterable[int]
    ) -> Iterator[tuple]:
        """Yield the block and logs for each block number as JSON, with None for anything not requested or unanswered."""
        method = "get_light_blocks" if self._light else "get_blocks"
        blocks = self._client and self._client.results(chain_id, method, first, last)
        log_results = (
            blocks
            and not self._light
            and self._client.results(chain_id, "get_logs", first, last)
        )
        logs_by_hash = defaultdict(list)
        for log in (
            log
            for block_logs in log_results or ()
            for log in block_logs
            if isinstance(log, dict)
        ):
            logs_by_hash[str(log.get("blockHash")).lower()].append(log)
        for number in block_numbers:
            block = blocks and blocks[number - first]
            yield block and json.dumps(block), (
                json.dumps(logs_by_hash[block["hash"].lower()]) if log_results else None
            )


def _intersect_spans(left: list[Span], right: list[Span]) -> list[Span]:
    """Return the intersection of two ascending lists of disjoint spans."""
    intersection, left_index, right_index = [], 0, 0
    while left_index < len(left) and right_index < len(right):
        (low, high), (other_low, other_high) = left[left_index], right[right_index]
        if max(low, other_low) <= min(high, other_high):
            intersection.append((max(low, other_low), min(high, other_high)))
        left_index = left_index + (high <= other_high)
        right_index = right_index + (high > other_high)
    return intersection
