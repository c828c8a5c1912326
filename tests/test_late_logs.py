"""Tests for logs that arrive after their block is published, including logs with a wrong block number."""

import pytest

from blockweir.blocks.payloads import with_payload_counts
from blockweir.sinks.table import Table, partition_of
from blockweir.sources.log_index import BLOCKS_PER_INDEX_PARTITION, PUSHED_KEYS_LIMIT
from blockweir.streaming.complete_blocks import CompleteBlockPublisher
from tests.support import (
    LandingFolder,
    Stop,
    block_hash,
    make_raw_blocks,
    make_raw_log,
    inject_commit_failure,
    tuples,
)

DISTANT_BLOCK = 50 * BLOCKS_PER_INDEX_PARTITION

pytestmark = pytest.mark.overlapping


class PublisherHarness:
    """Test harness for a publisher and the landing folders it streams from."""

    def __init__(self, spark, folder, **settings):
        table_names = "raw_blocks", "raw_logs", "rpc_calls"
        self.blocks, self.logs, self.calls = (
            LandingFolder(spark, folder, name) for name in table_names
        )
        self.job = CompleteBlockPublisher(spark, str(folder), **settings)
        self.calls.add(
            [
                {
                    "job_id": 1,
                    "round_no": 0,
                    "rpc_method": "get_logs",
                    "first_block": 0,
                    "block_count": 10**6,
                }
            ]
        )

    def land(self, logs: list[dict]) -> None:
        self.logs.add(logs)
        self.job.start(
            self.blocks.stream, self.logs.stream, self.calls.stream
        ).awaitTermination()

    def versions(self) -> list[tuple]:
        rows = tuples(
            with_payload_counts(self.job.table.read()),
            "publish_seq",
            "block_number",
            "log_count",
        )
        return [row[1:] for row in rows]


def make_log_with_block_number(
    reported_number: int, log_id: int, actual_number: int, index: int = 0
) -> dict:
    return make_raw_log(log_id, actual_number, index) | {
        "block_number": hex(reported_number)
    }


def partitions_read(table: Table) -> set[str]:
    """Patch `table.scan` and return a set that accumulates the partitions read by subsequent scans."""
    scanned_partitions = set()
    original_scan = table.scan

    def record_scan(staged):
        scanned_partitions.update(map(partition_of, staged.folders))
        return original_scan(staged)

    table.scan = record_scan
    return scanned_partitions


def test_large_late_log_batch_prunes_old_partitions_and_does_not_rewrite_state(
    spark, tmp_path
):
    harness = PublisherHarness(spark, tmp_path)
    recent_numbers = range(DISTANT_BLOCK, DISTANT_BLOCK + PUSHED_KEYS_LIMIT + 1)
    harness.blocks.add(
        make_raw_blocks(0, [1, BLOCKS_PER_INDEX_PARTITION, *recent_numbers])
    )
    harness.land(
        [
            make_log_with_block_number(number, number, number)
            for number in (1, BLOCKS_PER_INDEX_PARTITION, DISTANT_BLOCK)
        ]
    )

    number_partitions, log_partitions, current_partitions = map(
        partitions_read, (harness.job._numbers, harness.job._logs, harness.job.current)
    )
    harness.land(
        [
            make_log_with_block_number(number, 2 * number, number, index=1)
            for number in recent_numbers
        ]
    )
    assert (number_partitions, log_partitions, current_partitions) == (
        {"50"},
        {"-1", "50"},
        {"4"},
    )
    assert (
        harness.job.current.head().retired == []
        and harness.job._logs.partitions() == ["0", "1", "50"]
    )
    assert harness.versions()[2 + len(recent_numbers) :] == [
        (number, 1 + (number == DISTANT_BLOCK)) for number in recent_numbers
    ]


def test_sweep_handles_wrong_block_numbers_and_duplicate_hashes_idempotently(
    spark, tmp_path
):
    harness = PublisherHarness(spark, tmp_path)
    *blocks, duplicate_hash_block = make_raw_blocks(0, [1, 2, DISTANT_BLOCK])
    harness.blocks.add([*blocks, duplicate_hash_block | {"block_hash": block_hash(2)}])
    harness.land([])
    harness.land(
        [
            make_log_with_block_number(2 * DISTANT_BLOCK, 1, 1),
            make_log_with_block_number(2 * DISTANT_BLOCK, 3, 77),
        ]
    )
    harness.job.sweep()
    assert harness.versions() == [(1, 0), (2, 0), (DISTANT_BLOCK, 0), (1, 1)]

    harness.land([make_log_with_block_number(2, 2, 2)])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        inject_commit_failure(patch, harness.job.current)
        harness.job.sweep()
    for _ in range(2):
        harness.job.sweep()
        assert harness.versions()[4:] == [(2, 1), (DISTANT_BLOCK, 1)]
    assert tuples(harness.job.metrics.read(), "batch_no", "blocks_published") == [
        (0, 3),
        (2, 1),
        (None, 1),
        (None, 1),
    ]


def test_running_stream_sweeps_automatically(spark, tmp_path):
    harness = PublisherHarness(spark, tmp_path, batches_per_sweep=2)
    harness.blocks.add(make_raw_blocks(0, [1]))
    harness.land([make_log_with_block_number(DISTANT_BLOCK, 1, 1)])
    harness.land([make_log_with_block_number(DISTANT_BLOCK, 2, 1, index=1)])
    assert harness.versions() == [(1, 1), (1, 2)]
