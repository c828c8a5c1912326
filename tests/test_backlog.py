"""Tests for backlog admission control, observed streaming metrics and the log index."""

from threading import Event

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from blockweir.blocks.payloads import with_payload_counts
from blockweir.monitoring.observed import ObservedBatches
from blockweir.sources.log_index import (
    BLOCKS_PER_INDEX_PARTITION,
    LogIndex,
    coalesce_spans,
    lookup_by_block_key,
    read_file_ranges,
)
from blockweir.streaming.backlog import Backlog
from blockweir.streaming.formats import EvmBlockFormat, IndexedLogReader
from blockweir.streaming.ingest import LiveIngest
from blockweir.streaming.runner import run_batches
from tests.support import (
    LandingFolder,
    Stop,
    make_raw_blocks,
    make_df,
    job,
    make_raw_log,
    inject_commit_failure,
    tuples,
)

pytestmark = pytest.mark.overlapping


class BatchRecorder:
    """Wraps a backlog and only records the job and round of each row in each batch."""

    def __init__(self, spark, folder, jobs: list[dict], releases_per_batch: int):
        self.jobs = jobs
        self.batches = []
        self.after_batch = lambda batch_no: None
        block_format = EvmBlockFormat(
            lambda: make_df(spark, "ingest_jobs", self.jobs), read_logs=None
        )
        self.backlog = Backlog(
            spark,
            str(folder),
            block_format,
            self.take,
            releases_per_batch=releases_per_batch,
        )

    def take(self, batch_df, batch):
        self.batches.append((batch.number, tuples(batch_df, "job_id", "round_no")))
        self.after_batch(batch.number)

    def rounds(self) -> list[tuple]:
        return [
            (batch_no, sorted({round_no for _, round_no in rows}))
            for batch_no, rows in self.batches
        ]


def test_rows_split_across_files_are_published_in_bounded_commits(spark, tmp_path):
    blocks = LandingFolder(spark, tmp_path, "raw_blocks", files_per_batch=4)
    logs = LandingFolder(spark, tmp_path, "raw_logs")
    rows = (
        make_raw_blocks(0, [0, 1])
        + make_raw_blocks(1, [2, 3])
        + make_raw_blocks(2, range(4, 10), transactions=[{"tx_hash": "0x1"}])
    )
    rows += (
        make_raw_blocks(3, [9, 10], forks=(9,))
        + make_raw_blocks(4, [9, 10, 11], forks=(9,))
        + make_raw_blocks(0, [50], job_id=2)
    )
    for file_index in range(6):
        blocks.add(rows[file_index::6])
    logs.add([make_raw_log(1, 1, 0), make_raw_log(2, 8, 0), make_raw_log(3, 8, 1)])
    jobs_df = make_df(
        spark, "ingest_jobs", [job(1), job(2, batch_size=0, task_limit=-3)]
    )
    block_format = EvmBlockFormat(
        lambda: jobs_df, IndexedLogReader(logs.stream, str(tmp_path / "logs"))
    )
    ingest = LiveIngest(spark, str(tmp_path), block_format, releases_per_batch=3)
    ingest.run(blocks.stream)

    published = tuples(
        with_payload_counts(ingest.table.read()),
        "publish_seq",
        "block_number",
        "log_count",
    )
    assert [row[1:] for row in published] == [
        (n, {1: 1, 8: 2}.get(n, 0)) for n in (*range(10), 50, 9, 10, 11)
    ]
    assert len(ingest.table.versions()) == 2
    assert tuples(ingest.backlog.releases()) == [
        (1, 0, 0, 1, 4, 0, 3, 2, 2, 0),
        (1, 1, 2, 2, 6, 6, 9, 2, 2, 0),
        (1, 2, 3, 3, 2, 0, 10, 2, 2, 0),
        (1, 3, 4, 4, 3, 0, 11, 2, 2, 1),
        (2, 0, 0, 0, 1, 0, 50, 1, 1, 0),
    ]
    counts = tuples(
        ingest.batch_metrics(), "batch_no", "blocks_downloaded", "blocks_published"
    )
    assert counts == [(0, 13, 11), (1, 3, 3)]
    totals_df = ingest.backlog.arrivals.table.read().agg(
        count("*"), F.sum("block_count"), F.sum("tx_count")
    )
    assert tuple(totals_df.first()) == (2, 16, 6)
    assert (
        "transactions" not in ingest.backlog.held.read().columns
        and not ingest.backlog.held.folders()
    )


def test_batch_skips_log_index_entries_of_later_batches(spark, tmp_path):
    blocks = LandingFolder(spark, tmp_path, "raw_blocks")
    logs = LandingFolder(spark, tmp_path, "raw_logs")
    entries_read = []
    numbers = range(BLOCKS_PER_INDEX_PARTITION - 4, BLOCKS_PER_INDEX_PARTITION + 4)
    blocks.add(make_raw_blocks(0, numbers[:4]) + make_raw_blocks(1, numbers[4:]))
    logs.add([make_raw_log(number, number, 0) for number in numbers])

    class CountingLogReader(IndexedLogReader):
        def __call__(self, blocks_df):
            logs_df = super().__call__(blocks_df)
            entries_read.append(self.index.shelves_of(blocks_df).count())
            logs.add([make_raw_log(2 * BLOCKS_PER_INDEX_PARTITION, numbers[-1], 1)])
            return logs_df

    block_format = EvmBlockFormat(
        lambda: make_df(spark, "ingest_jobs", [job()]),
        CountingLogReader(logs.stream, f"{tmp_path}/logs"),
    )
    ingest = LiveIngest(spark, str(tmp_path), block_format, releases_per_batch=1)
    ingest.run(blocks.stream)
    # The second batch also finds the log that landed during the first.
    assert entries_read == [4, 5]
    published = tuples(
        with_payload_counts(ingest.table.read()), "block_number", "log_count"
    )
    assert published == [(number, 1 + (number == numbers[-1])) for number in numbers]


def test_restart_replays_only_failed_batch_before_applying_new_settings(
    spark, tmp_path
):
    recorder = BatchRecorder(
        spark, tmp_path, [job(batch_size=1, task_limit=2)], releases_per_batch=1
    )
    stream = LandingFolder(spark, tmp_path, "raw_blocks").add(
        [row for n in range(16) for row in make_raw_blocks(10 * n, [n])]
    )

    def fail_on_second_batch(batch_no: int) -> None:
        if len(recorder.batches) == 2:
            recorder.jobs = [job(batch_size=3, task_limit=3)]
            raise Stop

    recorder.after_batch = fail_on_second_batch
    with pytest.raises(Stop):
        recorder.backlog.run(stream)
    pending_folders = recorder.backlog.held.folders(range(3, 8))
    assert (
        len(pending_folders) == 5
        and len({folder.partition("/")[0] for folder in pending_folders}) == 1
    )
    recorder.backlog.run(stream)
    expected = [
        (0, [0, 10]),
        (1, [20, 30]),
        (1, [20, 30]),
        (2, [*range(40, 130, 10)]),
        (3, [130, 140, 150]),
    ]
    assert recorder.rounds() == expected
    assert tuples(recorder.backlog.releases(), "release_no", "batch_size") == [
        (0, 1),
        (1, 1),
        (2, 3),
        (3, 3),
    ]


def test_unknown_job_stays_pending_and_run_can_stop_between_batches(spark, tmp_path):
    recorder = BatchRecorder(
        spark, tmp_path, [job(batch_size=1, task_limit=1)], releases_per_batch=1
    )
    stop_event = Event()
    stream = LandingFolder(spark, tmp_path, "raw_blocks").add(
        make_raw_blocks(0, [1])
        + make_raw_blocks(1, [2])
        + make_raw_blocks(0, [7], job_id=2)
    )
    recorder.after_batch = lambda batch_no: stop_event.set()
    recorder.backlog.run(stream, stop=stop_event)
    assert recorder.batches == [(0, [(1, 0)])]
    recorder.backlog.run(stream)
    recorder.jobs = [job(2)]
    recorder.backlog.run(stream)
    assert recorder.batches == [(0, [(1, 0)]), (1, [(1, 1)]), (2, [(2, 0)])]


def test_observed_metrics_add_no_scan_and_write_failures_propagate(
    spark, tmp_path, monkeypatch
):
    landing = LandingFolder(spark, tmp_path, "raw_blocks", files_per_batch=1)
    queries = []
    observed = ObservedBatches(
        spark, str(tmp_path / "metrics"), blocks=count("*"), top=F.max("block_number")
    )

    def start_query(stream):
        queries.append(
            run_batches(
                stream,
                lambda batch_df, batch: batch_df.count(),
                str(tmp_path / "progress"),
            )
        )
        return queries[-1]

    landing.add(make_raw_blocks(0, [1, 2, 3]))
    observed.run(landing.add(make_raw_blocks(1, [9])), start_query)
    assert tuples(observed.table.read(), "batch_no", "blocks", "top") == [
        (0, 3, 3),
        (1, 1, 9),
    ]
    assert [progress.numInputRows for progress in queries[0].recentProgress] == [3, 1]

    inject_commit_failure(monkeypatch, observed.table)
    with pytest.raises(ExceptionGroup, match="could not be recorded"):
        observed.run(landing.add(make_raw_blocks(2, [10])), start_query)


def test_log_index_scan_stays_bounded_as_history_grows(spark, tmp_path):
    index = LogIndex(spark, str(tmp_path))
    batch_size = 10_000
    entries_read = []

    def make_blocks_df(batch_no: int):
        numbers_df = spark.range(batch_no * batch_size, (batch_no + 1) * batch_size)
        return numbers_df.selectExpr(
            "1L AS chain_id",
            "id AS block_number",
            "hex(id) AS block_hash",
            "id AS log_id",
        )

    for batch_no in range(5):
        index.add(make_blocks_df(batch_no).withColumn("file", lit(f"file-{batch_no}")))
        index.note_numbers(make_blocks_df(batch_no))
        entries_read.append(index.shelves_of(make_blocks_df(batch_no)).count())
    assert (
        max(entries_read) < batch_size + BLOCKS_PER_INDEX_PARTITION
        and index.read().count() == 5 * batch_size
    )

    index.add(make_blocks_df(0).limit(1).withColumn("file", lit("late")))
    matched_df = lookup_by_block_key(
        index.shelves_of(make_blocks_df(0)), make_blocks_df(0)
    )
    assert tuples(matched_df.groupBy("file").count()) == [
        ("file-0", batch_size),
        ("late", 1),
    ]


def test_late_log_is_partitioned_with_its_block_unless_block_number_is_wrong(
    spark, tmp_path
):
    index = LogIndex(spark, str(tmp_path))

    def make_logs_df(file_name: str, block_number_expr: str):
        columns = [
            "1L AS chain_id",
            "hex(id) AS block_hash",
            "id AS log_id",
            f"'{file_name}' AS file",
        ]
        return spark.range(3).selectExpr(
            *columns, f"{block_number_expr} AS block_number"
        )

    on_time_df = make_logs_df("timely", "id")
    late_df = make_logs_df(
        "late", f"array(0L, {BLOCKS_PER_INDEX_PARTITION}L, NULL)[int(id)]"
    )
    index.note_numbers(on_time_df)
    index.add(on_time_df)
    index.note_claims(late_df)
    index.add(late_df)
    assert tuples(index.read().filter("file = 'late'"), "first_id", "shelf") == [
        (0, 0),
        (1, -1),
        (2, -1),
    ]
    assert lookup_by_block_key(index.shelves_of(on_time_df), on_time_df).count() == 6


def test_late_row_lookup_reads_only_requested_ranges(spark, tmp_path):
    spark.range(0, 3000, numPartitions=3).write.parquet(f"{tmp_path}/landed")
    first_file, _, last_file = sorted(
        spark.read.parquet(f"{tmp_path}/landed").inputFiles()
    )
    ranges_df = spark.createDataFrame(
        [(first_file, 5, 7), (last_file, 2990, 2990)],
        "file string, first_id long, last_id long",
    )
    assert tuples(read_file_ranges(ranges_df, "id bigint", "id")) == [
        (5,),
        (6,),
        (7,),
        (2990,),
    ]

    spans = [(50, 60), (0, 9), (2, 3), (10, 12), (20, 21), (55, 70)]
    assert [coalesce_spans(spans, max_spans) for max_spans in (1, 2)] == [
        [(0, 70)],
        [(0, 21), (50, 70)],
    ]
    assert coalesce_spans(spans, 9) == [(0, 12), (20, 21), (50, 70)]
