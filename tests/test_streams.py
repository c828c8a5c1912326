import json
import random
import time
from datetime import timedelta
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, monotonically_increasing_id

from blockweir.blocks.payloads import with_payload_counts
from blockweir.sinks.checkpoints import to_resume_points
from blockweir.sources.replay import Replay, run_replays
from blockweir.sources.tables import read_tables
from blockweir.statements import load_statements
from blockweir.streaming import changefeed
from blockweir.streaming.changefeed import ReorgFeed
from blockweir.streaming.complete_blocks import CompleteBlockPublisher
from blockweir.streaming.dry_run import DryRun
from blockweir.streaming.finality import FinalBlocks
from blockweir.streaming.formats import EvmBlockFormat, IndexedLogReader
from blockweir.streaming.health import EndpointHealth
from blockweir.streaming.ingest import LiveIngest
from blockweir.streaming.log_events import LogEvents
from blockweir.streaming.log_join import BlockLogJoin
from blockweir.streaming.totals import CanonicalTotals
from tests import brute_force
from tests.support import (
    NOON,
    LandingFolder,
    Stop,
    assert_same_rows,
    block_hash,
    make_raw_blocks,
    make_df,
    job,
    make_raw_log,
    make_published_blocks,
    collect_rows,
    inject_commit_failure,
    tuples,
)


def run_with_commit_failures(streaming_job, table, monkeypatch, *streams):
    """Fail the job just before it commits to `table`, then just after, then run it to completion."""
    for after_commit in (False, True):
        inject_commit_failure(monkeypatch, table, after_commit)
        with pytest.raises(StreamingQueryException, match="Stop"):
            streaming_job.start(*streams).awaitTermination()
    streaming_job.start(*streams).awaitTermination()


@pytest.fixture
def ingest(spark, tmp_path):
    jobs_df = make_df(spark, "ingest_jobs", [job(1), job(2, reorg_threshold=1)])
    return LiveIngest(
        spark,
        str(tmp_path),
        EvmBlockFormat(lambda: jobs_df, lambda _: make_df(spark, "raw_logs", [])),
    )


def test_ingest_processes_rounds_exactly_once_across_commit_failures(
    spark, tmp_path, ingest, monkeypatch
):
    reorg_rows = (
        make_raw_blocks(1, [8, 9], (5,))
        + make_raw_blocks(2, [4, 5, 6, 7], (5,), is_light=True)
        + make_raw_blocks(3, [7, 6, 5], (5,))
    )
    too_deep_rows = (
        make_raw_blocks(0, [50], job_id=2)
        + make_raw_blocks(1, [51], (50,), job_id=2)
        + make_raw_blocks(2, [51], job_id=2)
    )
    stream = LandingFolder(spark, tmp_path, "raw_blocks").add(
        make_raw_blocks(0, range(8)) + reorg_rows + too_deep_rows
    )
    for table, after_commit in [
        (table, after_commit)
        for table in ingest.tables
        for after_commit in (False, True)
    ]:
        inject_commit_failure(monkeypatch, table, after_commit)
        with pytest.raises(Stop):
            ingest.run(stream)
    ingest.run(stream)

    published_hashes = [
        row[1] for row in tuples(ingest.table.read(), "publish_seq", "hash")
    ]
    assert published_hashes == [
        *map(block_hash, range(8)),
        *(block_hash(number, (5,)) for number in (5, 6, 7)),
        block_hash(50),
    ]
    resume_points = tuples(
        to_resume_points(ingest.checkpoints.read()), "job_id", "block_number"
    )
    assert resume_points == [(1, 3), (1, 4), (1, 5), (1, 6), (1, 7), (2, 50)]
    assert tuples(ingest.ended_jobs()) == [(2, 1)]
    assert tuples(ingest.batch_metrics().drop("publish_ms")) == [(0, 6, 1, 0, 15, 12)]


def test_ingest_publishes_multi_file_rounds_in_full_and_quarantines_late_rows(
    spark, tmp_path, ingest
):
    landing = LandingFolder(spark, tmp_path, "raw_blocks", files_per_batch=1)
    rows = make_raw_blocks(0, range(6)) + make_raw_blocks(1, [6, 7])
    start_time = int(time.time())
    for file_rows in (rows[::2], rows[1::2]):
        landing.add(file_rows)
    ingest.run(landing.stream)
    ingest.run(landing.add(make_raw_blocks(1, [8]) + make_raw_blocks(2, [8, 9])))
    assert tuples(ingest.table.read(), "publish_seq", "block_number") == [
        (number + 1, number) for number in range(10)
    ]
    assert all(
        start_time <= created_at <= time.time()
        for (created_at,) in tuples(ingest.table.read(), "created_at")
    )
    assert tuples(ingest.late.read(), "round_no", "block_number") == [(1, 8)]
    assert tuples(
        ingest.publishes().filter("duration_ms > 0"), "first_block", "last_block"
    ) == [(0, 5), (6, 7), (8, 9)]


def test_continuous_ingest_buffers_round_until_its_rows_stop_arriving(
    spark, tmp_path, ingest
):
    landing = LandingFolder(spark, tmp_path, "raw_blocks")
    rows = make_raw_blocks(0, range(4))
    published_counts = []
    arrivals = [rows[2:], make_raw_blocks(1, [4]), None]

    class ScriptedStopEvent(Event):
        def wait(self, timeout=None) -> bool:
            published_counts.append(ingest.table.read().count())
            if (
                len(published_counts) <= len(arrivals)
                and arrivals[len(published_counts) - 1]
            ):
                landing.add(arrivals[len(published_counts) - 1])
            return len(published_counts) > len(arrivals)

    ingest.run(landing.add(rows[:2]), every_s=1, stop=ScriptedStopEvent())
    assert published_counts == [0, 0, 4, 5] and not ingest.late.exists()


def test_log_files_read_per_batch_do_not_grow_with_history(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, "raw_logs")
    read_logs = IndexedLogReader(landing.stream, str(tmp_path))
    blocks_df = make_df(spark, "raw_blocks", make_raw_blocks(0, [7]))
    landing.add([make_raw_log(1, 7, 0), make_raw_log(2, 8, 0)])
    for log_id in range(10, 14):
        landing.add([make_raw_log(log_id, log_id, 0)])
        assert len(read_logs(blocks_df).inputFiles()) == 1
    late_df = make_df(
        spark,
        "raw_logs",
        [
            make_raw_log(99, 7, 1)
            | {"block_number": "0x5", "block_hash": block_hash(7).upper()}
        ],
    )
    late_df.coalesce(1).write.parquet(str(landing.path / "late [100%]"))
    assert tuples(read_logs(blocks_df).filter("log_id <> 2"), "log_id") == [(1,), (99,)]
    assert len(read_logs(blocks_df).inputFiles()) == 2


def test_dry_run_prints_each_round_once_and_rejects_unknown_sinks(
    spark, tmp_path, capsys
):
    with pytest.raises(ValueError, match="unknown sink"):
        DryRun(spark, "printer")
    landing = LandingFolder(spark, tmp_path, "raw_blocks")
    for rows in (make_raw_blocks(0, [1, 2]), make_raw_blocks(1, [3, 5])):
        DryRun(spark, "console", str(tmp_path / "progress")).run(landing.add(rows))
    summaries = map(json.loads, capsys.readouterr().out.splitlines())
    assert [(summary["round_no"], summary["continuous"]) for summary in summaries] == [
        (0, True),
        (1, False),
    ]


def test_totals_retract_replaced_versions_and_ignore_late_stale_versions(
    spark, tmp_path, monkeypatch
):
    landing = LandingFolder(spark, tmp_path, "published_blocks")
    totals = CanonicalTotals(spark, str(tmp_path))
    encoded_transaction = b"\x32\x00"
    totals.start(
        landing.add(make_published_blocks(5, [1, 2], block_data=encoded_transaction))
    ).awaitTermination()
    late_rows = make_published_blocks(
        1, [1], block_data=encoded_transaction * 9
    ) + make_published_blocks(9, [2], block_data=encoded_transaction * 3)
    run_with_commit_failures(totals, totals.totals, monkeypatch, landing.add(late_rows))
    assert tuples(totals.totals.read()) == [(1, 0, 2, 2, 8, 4, 0, 0)]


def test_reorg_feed_handles_out_of_order_block_numbers(spark, tmp_path, monkeypatch):
    rng, rows = random.Random(3), []
    while len(rows) < 150:
        start = rng.randrange(99_990, 100_010)
        block_numbers = [
            number * rng.choice([1] * 20 + [3])
            for number in range(start, start + rng.randrange(9))
        ]
        rows += make_published_blocks(
            len(rows),
            block_numbers,
            rng.choice([(), (99_999,)]),
            job_id=rng.randrange(2),
        )
    landing = LandingFolder(spark, tmp_path, "published_blocks")
    feed = ReorgFeed(spark, str(tmp_path))
    feed.start(landing.add(rows[:70])).awaitTermination()
    run_with_commit_failures(feed, feed.feed, monkeypatch, landing.add(rows[70:76]))
    feed.start(landing.add(rows[76:])).awaitTermination()
    assert_same_rows(
        tuples(feed.feed.read().drop("block_partition")), brute_force.feed_events(rows)
    )


@pytest.mark.parametrize(
    ("stretch_rows", "most_passes"), [(changefeed.SEGMENT_ROWS, 1), (700, 4)]
)
def test_long_sequence_of_reapplied_blocks_needs_few_passes(
    spark, monkeypatch, stretch_rows, most_passes
):
    rows = make_published_blocks(0, [1, 2]) + make_published_blocks(2, [1], forks=(1,))
    rows += make_published_blocks(
        3, [number for height in range(3, 1003) for number in (height, height - 1)]
    )
    rng = random.Random(stretch_rows)
    rows += [
        make_published_blocks(
            seq, [rng.randrange(9)], rng.choice([(), (), (4,)]), job_id=2
        )[0]
        for seq in range(3000, 4000)
    ]
    passes, original_fold = [], changefeed._folded
    monkeypatch.setattr(
        changefeed,
        "_folded",
        lambda segments: passes.append(1) or original_fold(segments),
    )

    intervals = tuples(
        changefeed.compute_validity_intervals(
            make_df(spark, "published_blocks", rows), stretch_rows
        )
    )
    events = [
        (seq, "APPLY", number, job_id, hash_value)
        for job_id, number, hash_value, seq, _ in intervals
    ]
    events += [
        (retract_seq, "RETRACT", number, job_id, hash_value)
        for job_id, number, hash_value, _, retract_seq in intervals
        if retract_seq is not None
    ]
    assert_same_rows(events, brute_force.feed_events(rows))
    assert len(passes) <= most_passes


def test_finalized_block_is_emitted_once_and_rewrite_is_reported(
    spark, tmp_path, monkeypatch
):
    landing = LandingFolder(spark, tmp_path, "published_blocks")
    finality = FinalBlocks(
        spark, str(tmp_path), make_df(spark, "ingest_jobs", [job(reorg_threshold=2)])
    )
    finality.start(landing.add(make_published_blocks(1, [1, 2, 3]))).awaitTermination()
    run_with_commit_failures(
        finality,
        finality.rewrites,
        monkeypatch,
        landing.add(make_published_blocks(4, [1, 2, 3, 4], forks=(1,))),
    )
    assert tuples(
        finality.final.read(), "block_number", "publish_seq", "finalized_by_seq"
    ) == [(1, 1, 3), (2, 5, 7)]
    assert tuples(finality.rewrites.read()) == [
        (1, 1, 4, block_hash(1, (1,)), block_hash(1))
    ]


def test_log_and_its_removal_are_emitted_exactly_once_across_restarts(
    spark, tmp_path, monkeypatch
):
    landing = LandingFolder(spark, tmp_path, "raw_logs")
    events = LogEvents(spark, str(tmp_path))
    log = {
        "log_id": 1,
        "chain_id": 1,
        "block_hash": "0xa",
        "log_index": "0x0",
        "address": "0xC",
    }
    events.start(landing.add([log, log])).awaitTermination()
    redelivered_logs = [
        log | {"log_id": 2, "block_hash": "0xA", "log_index": "0x00", "removed": False},
        log | {"log_id": 3, "removed": True},
    ]
    run_with_commit_failures(
        events, events.events, monkeypatch, landing.add(redelivered_logs)
    )
    events.start(landing.add(redelivered_logs)).awaitTermination()
    assert tuples(events.events.read()) == [
        (1, "0xa", 0, False, 1, "0xc"),
        (1, "0xa", 0, True, 3, "0xc"),
    ]


def test_block_log_join_matches_late_data_incrementally(spark, tmp_path, monkeypatch):
    blocks, logs = (
        LandingFolder(spark, tmp_path, name) for name in ("raw_blocks", "raw_logs")
    )
    join = BlockLogJoin(spark, str(tmp_path))

    def make_log(block_number: int, log_index: int, offset_minutes: float) -> dict:
        fetched_at = NOON + timedelta(minutes=offset_minutes)
        return {
            "chain_id": 1,
            "block_hash": block_hash(block_number),
            "log_index": hex(log_index),
            "fetched_at": fetched_at,
        }

    join.start(
        blocks.add(make_raw_blocks(0, [1])),
        logs.add([make_log(1, 0, 0), make_log(2, 0, -10)]),
    ).awaitTermination()
    new_blocks = make_raw_blocks(1, [2]) + make_raw_blocks(
        2, [3], fetched_at=NOON + timedelta(hours=5)
    )
    new_logs = [
        make_log(1, 0, 1),
        make_log(1, 1, 10),
        make_log(1, 2, 10.01),
        make_log(9, 0, 300),
    ]
    run_with_commit_failures(
        join, join.seen, monkeypatch, blocks.add(new_blocks), logs.add(new_logs)
    )
    assert tuples(join.blocks(), "block_number", "log_count") == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]

    match_count_before = join.matches.read().count()
    for late_log in (make_log(9, 0, 50_000), make_log(2, 1, 3)):
        join.start(blocks.stream, logs.add([late_log])).awaitTermination()
    assert tuples(join.blocks(), "block_number", "log_count") == [
        (1, 2),
        (2, 2),
        (3, 0),
    ]
    assert join.matches.read().count() == match_count_before + 1


@pytest.mark.parametrize(
    "order", ["place", "-place", "hash(place)"], ids=["stored", "reversed", "shuffled"]
)
def test_block_log_join_is_independent_of_arrival_order(
    spark, tmp_path, disordered_dataset, order
):
    join = BlockLogJoin(spark, str(tmp_path))
    tables = read_tables(
        spark, str(disordered_dataset.folder), "raw_blocks", "raw_logs"
    )
    indexed_dfs = (
        df.withColumn("place", monotonically_increasing_id()) for df in tables
    )
    run_replays(
        join.start,
        *(Replay(df.withColumn("place", expr(order)), "place") for df in indexed_dfs),
    )
    assert_same_rows(
        collect_rows(join.blocks()),
        disordered_dataset.sql(load_statements()["stream_block_log_join"]),
    )


def test_block_waits_for_log_request_and_is_republished_only_on_change(
    spark, tmp_path, monkeypatch
):
    blocks, logs, calls = (
        LandingFolder(spark, tmp_path, name)
        for name in ("raw_blocks", "raw_logs", "rpc_calls")
    )
    streams = (blocks.stream, logs.stream, calls.stream)
    call = {"job_id": 1, "round_no": 0, "rpc_method": "get_logs"}
    publisher = CompleteBlockPublisher(spark, str(tmp_path))

    def get_published_versions() -> list[tuple]:
        rows = tuples(
            with_payload_counts(publisher.table.read()),
            "publish_seq",
            "block_number",
            "log_count",
        )
        return [row[1:] for row in rows]

    blocks.add(make_raw_blocks(0, [1, 2, 3]) * 2)
    logs.add([make_raw_log(1, 1, 0)])
    calls.add([call | {"first_block": 1, "block_count": 2}])
    calls.add([call | {"first_block": 3, "block_count": 1, "failure": "rpc"}])
    publisher.start(*streams).awaitTermination()
    assert get_published_versions() == [(1, 1), (2, 0)] and tuples(
        publisher.waiting.read(), "block_number"
    ) == [(3,)]

    logs.add([make_raw_log(2, 1, 0), make_raw_log(3, 2, 0), make_raw_log(4, 3, 0)])
    calls.add([call | {"first_block": 3, "block_count": 1}])
    run_with_commit_failures(publisher, publisher.current, monkeypatch, *streams)
    assert (
        get_published_versions() == [(1, 1), (2, 0), (2, 1), (3, 1)]
        and publisher.waiting.read().isEmpty()
    )
    assert tuples(publisher.metrics.read(), "highest_landed", "blocks_published") == [
        (3, 2),
        (None, 2),
    ]


def test_endpoint_health_counts_late_calls_and_ignores_duplicates(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, "rpc_calls")
    health = EndpointHealth(spark, str(tmp_path))
    call = {"call_id": 1, "endpoint_id": 1, "started_at": NOON, "duration_ms": 30}
    newer_call = call | {
        "call_id": 9,
        "endpoint_id": 2,
        "started_at": NOON + timedelta(days=20),
    }
    for rows in (
        [call, newer_call],
        [call, call | {"call_id": 2, "failure": "http", "error_code": 429}],
    ):
        health.start(landing.add(rows)).awaitTermination()
    assert (
        tuples(health.windows().filter("endpoint_id = 1").drop("window_start"))
        == [(1, 2, 1, 1, 0.5, 30.0)] * 4
    )
