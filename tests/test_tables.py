import json
import time
from datetime import timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from blockweir.chain.hash_index import HashIndex
from blockweir.files import HadoopFileSystem
from blockweir.sinks import maintenance
from blockweir.sinks.block_table import BlockTable
from blockweir.sinks.checkpoints import Checkpoints, to_resume_points, build_checkpoints
from blockweir.sinks.recovery import recover_checkpoints
from blockweir.sinks.snapshot import export_snapshot
from blockweir.sinks.table import COMMITS_PER_FULL_LIST, Batch, StagedWrite, Table
from blockweir.sources import appends
from blockweir.streaming.runner import run_batches
from blockweir.workspace import materialize, get_shared_folder, temporary_steps
from tests.support import (
    Stop,
    block_hash,
    make_raw_blocks,
    make_df,
    job,
    make_published_blocks,
    inject_commit_failure,
    tuples,
)

SECONDS_PER_DAY = timedelta(days=1).total_seconds()


@pytest.fixture
def table(spark, tmp_path):
    """Create a block table from three appends, with two files in partition 0 and one in partition 1."""
    table = BlockTable(spark, str(tmp_path / "blocks"))
    for rows in (
        make_published_blocks(1, [5, 6]),
        make_published_blocks(3, [6, 2], forks=(6,)),
        make_published_blocks(5, [100_000]),
    ):
        table.append(make_df(spark, "published_blocks", rows))
    return table


def test_materialize_writes_to_shared_folder(spark):
    root = HadoopFileSystem(spark, get_shared_folder(spark)).root.removeprefix("file:")
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())


def test_temporary_steps_cleans_up_only_its_own_temporary_files(spark):
    existing_df = materialize(spark.range(1))
    with temporary_steps():
        temporary_df = materialize(existing_df)
        retained_df = materialize(existing_df, keep=True)
    fs = HadoopFileSystem(spark, get_shared_folder(spark))
    assert [
        fs.exists(df.inputFiles()[0]) for df in (existing_df, temporary_df, retained_df)
    ] == [True, False, True]


def test_table_ignores_uncommitted_rows_and_duplicate_batches(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(2), Batch("a", 0))
    table.stage(spark.range(10, 12))
    table.append(spark.range(20, 22), Batch("a", 0))
    table.append(spark.range(2, 3), Batch("b", 0))
    assert tuples(Table(spark, str(tmp_path)).read()) == [(0,), (1,), (2,)]


def test_commit_fails_on_concurrent_write_conflict(spark, tmp_path):
    stale_writer, concurrent_writer = (Table(spark, str(tmp_path)) for _ in range(2))
    base_commit = stale_writer.head()
    staged = stale_writer.stage(spark.range(1))
    concurrent_writer.append(spark.range(5, 6))
    with pytest.raises(FileExistsError):
        stale_writer.commit(base_commit, "append", staged)
    assert tuples(stale_writer.read()) == [(5,)]


def test_block_table_is_append_only_and_enforces_schema_and_partition_size(
    spark, tmp_path, table
):
    with pytest.raises(PermissionError):
        table.replace(table.read())
    with pytest.raises(PermissionError):
        table.upsert(table.read(), ["publish_seq"])
    with pytest.raises(AnalysisException, match="hash"):
        table.append(table.read().withColumnRenamed("hash", "digest"))
    with pytest.raises(AnalysisException):
        table.append(table.read().drop("block_data"))
    with pytest.raises(ValueError, match="schema"):
        table.append(table.read().withColumn("created_at", lit(0.5)))
    with pytest.raises(ValueError, match="partitions of 100000"):
        BlockTable(spark, table.files.root, partition_size=10)
    Table(spark, str(tmp_path / "other")).append(spark.range(1))
    with pytest.raises(ValueError, match="schema"):
        BlockTable(spark, str(tmp_path / "other"))


def test_compaction_rewrites_only_fragmented_partitions_into_sorted_lz4_files(table):
    expected_rows = tuples(table.read())
    unchanged_folders = table.folders([1])
    maintenance.compact(table)
    assert (
        tuples(table.read()) == expected_rows
        and table.folders([1]) == unchanged_folders
    )
    (file,) = (
        pq.ParquetFile(path.removeprefix("file:"))
        for path in table.read([0]).inputFiles()
    )
    assert file.read()["block_number"].to_pylist() == [2, 5, 6, 6]
    assert file.metadata.row_group(0).column(0).compression.startswith("LZ4")


def test_compaction_does_not_commit_on_data_mismatch(table, monkeypatch):
    original_head = table.head()
    original_stage = table.stage
    monkeypatch.setattr(
        table,
        "stage",
        lambda df, rebalance: original_stage(df.filter("publish_seq > 1")),
    )
    with pytest.raises(RuntimeError, match="differ"):
        maintenance.compact(table)
    assert table.head() == original_head


def test_expiry_respects_retention_periods_and_file_ownership(spark, tmp_path, table):
    expected_rows = tuples(table.read())
    table.stage(table.read([1]))
    maintenance.compact(table)

    def expire_and_count(target_table: Table, elapsed_days: float) -> dict[tuple, int]:
        report = maintenance.expire(
            target_table, time.time() + elapsed_days * SECONDS_PER_DAY
        ).collect()
        assert all(
            (tmp_path / "blocks" / row.path).exists() == (row.action != "REMOVED")
            for row in report
        )
        expired = [(row.kind, row.action) for row in report if row.action != "KEPT"]
        return {entry: expired.count(entry) for entry in expired}

    non_owner = Table(spark, table.files.root)
    assert expire_and_count(non_owner, 8) == {
        ("HISTORY", "DUE"): 3,
        ("REPLACED", "DUE"): 2,
        ("UNCOMMITTED", "DUE"): 1,
    }
    assert expire_and_count(table, 1.9) == {}
    assert expire_and_count(table, 2.1) == {
        ("REPLACED", "REMOVED"): 2,
        ("UNCOMMITTED", "REMOVED"): 1,
    }
    assert expire_and_count(table, 7.1) == {("HISTORY", "REMOVED"): 3}
    assert len(list((tmp_path / "blocks" / "data").glob("write=*"))) == 2
    reopened = BlockTable(spark, table.files.root)
    assert tuples(reopened.read()) == expected_rows and reopened.last_seq() == 5

    # Simulate partial output left by a writer that crashed mid-task.
    attempt_dir = (
        tmp_path / "blocks/data/write=lost/_temporary/0/task_1/block_partition=0"
    )
    attempt_dir.mkdir(parents=True)
    (attempt_dir / "part-0.parquet").write_text("cut off")
    assert (expire_and_count(reopened, 1), expire_and_count(reopened, 3)) == (
        {},
        {("UNCOMMITTED", "DUE"): 1},
    )


def test_append_commits_are_incremental_and_expiry_retains_required_history(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    num_commits = COMMITS_PER_FULL_LIST + 3
    for version in range(num_commits):
        table.commit(
            table.head(), "append", StagedWrite("id bigint", [f"write={version:03d}"])
        )
    commits = [
        json.loads(file.read_text())
        for file in sorted((tmp_path / "commits").glob("*.json"))
    ]
    assert [commit["version"] for commit in commits if commit["folders"]] == [
        0,
        COMMITS_PER_FULL_LIST,
    ]
    maintenance.expire(table, time.time() + 8 * SECONDS_PER_DAY)
    assert (
        len(table.versions()) == 3
        and len(Table(spark, str(tmp_path)).folders()) == num_commits
    )


def test_compacted_files_have_disjoint_block_ranges(spark, tmp_path):
    table = BlockTable(spark, str(tmp_path))
    for offset in range(8):
        table.append(
            make_df(
                spark,
                "published_blocks",
                make_published_blocks(1000 * offset, range(offset, 4000, 8)),
            )
        )
    (total_bytes,) = maintenance.file_statistics(table).agg(F.sum("file_bytes")).first()
    maintenance.compact(table, target_bytes=total_bytes // 3 + 1)
    block_numbers = (
        pq.ParquetFile(path.removeprefix("file:")).read()["block_number"]
        for path in table.read().inputFiles()
    )
    block_ranges = sorted(
        (column[0].as_py(), column[-1].as_py()) for column in block_numbers
    )
    assert len(block_ranges) == 3 and all(
        previous[1] < current[0] for previous, current in pairwise(block_ranges)
    )


def test_snapshot_exports_committed_rows_exactly_once_despite_interruption(
    spark, tmp_path, table, monkeypatch
):
    snapshot_dir = tmp_path / "plain"

    def read_exported_seqs() -> list[int]:
        return sorted(pq.read_table(snapshot_dir)["publish_seq"].to_pylist())

    table.stage(table.read())
    for _ in range(2):
        export_snapshot(table, str(snapshot_dir))
        maintenance.compact(table)
    assert read_exported_seqs() == [1, 2, 3, 4, 5]

    table.append(
        make_df(spark, "published_blocks", make_published_blocks(6, [7, 200_000]))
    )
    original_move = HadoopFileSystem.move
    completed_moves = []

    def fail_after_first_move(fs, source, target):
        if completed_moves:
            raise Stop
        completed_moves.append(original_move(fs, source, target))

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(HadoopFileSystem, "move", fail_after_first_move)
        export_snapshot(table, str(snapshot_dir))
    assert read_exported_seqs() == [1, 2, 3, 4, 5, 6]
    export_snapshot(table, str(snapshot_dir))
    assert read_exported_seqs() == [1, 2, 3, 4, 5, 6, 7]
    with pytest.raises(RuntimeError, match="differ"):
        export_snapshot(BlockTable(spark, str(tmp_path / "other")), str(snapshot_dir))
    assert read_exported_seqs() == [1, 2, 3, 4, 5, 6, 7] and not list(
        tmp_path.glob("plain.*")
    )


def test_recovery_rewinds_terminated_job_to_before_fork(spark, tmp_path):
    jobs_df = make_df(
        spark, "ingest_jobs", [job(1, reorg_threshold=2), job(2, start_block=40)]
    )
    blocks_df = make_df(
        spark,
        "raw_blocks",
        make_raw_blocks(0, [8, 9]) + make_raw_blocks(0, [50], job_id=2),
    )
    terminal_state = {
        "last_status": lit("TOO_DEEP"),
        "last_round": lit(6).cast("bigint"),
    }
    store = Checkpoints(spark, str(tmp_path))
    store.save(build_checkpoints(blocks_df, jobs_df).withColumns(terminal_state))

    traced_df = make_df(
        spark, "raw_blocks", make_raw_blocks(7, [3, 4], (4,), is_light=True)
    )
    resume_points_df = recover_checkpoints(
        store,
        jobs_df,
        make_df(spark, "published_blocks", make_published_blocks(1, range(10))),
        traced_df,
    )
    assert tuples(resume_points_df) == [(1, 4, 4), (2, None, 40)]
    saved_checkpoints = tuples(
        store.read(), "job_id", "blocks.block_number", "last_round", "last_status"
    )
    assert saved_checkpoints == [(1, [2, 3], 6, None), (2, [], 6, None)]


def test_periodic_maintenance_compacts_streaming_tables(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in range(
        maintenance.MAINTENANCE_INTERVAL_BATCHES - 3,
        maintenance.MAINTENANCE_INTERVAL_BATCHES,
    ):
        previous_folder_count = len(table.folders())
        table.append(spark.range(2, numPartitions=2), Batch("stream", batch_id))
        maintenance.run_periodic_maintenance(Batch("stream", batch_id), table)
    assert (
        previous_folder_count,
        len(table.read().inputFiles()),
        table.read().count(),
    ) == (2, 1, 6)
    assert table.head().includes(Batch("stream", batch_id))


def test_append_stream_skips_failed_writes_and_compactions(
    spark, tmp_path, table, monkeypatch
):
    monkeypatch.setattr(appends, "COMMITS_PER_BATCH", 2)
    sink_table = Table(spark, str(tmp_path / "copy"))
    table.stage(table.read())
    maintenance.compact(table)
    for new_rows in ([], make_published_blocks(6, [7])):
        table.append(make_df(spark, "published_blocks", new_rows))
        run_batches(
            table, sink_table.append, str(tmp_path / "progress")
        ).awaitTermination()
        assert tuples(sink_table.read()) == tuples(table.read())


def test_hash_index_updates_incrementally_and_prunes_partitions_on_read(
    spark, tmp_path, table, monkeypatch
):
    HashIndex(spark, str(tmp_path)).catch_up(table.read().filter("publish_seq < 3"))
    index = HashIndex(spark, str(tmp_path))
    for _ in range(2):
        index.catch_up(table.read())
    assert (index.entries.read().count(), index.entries.versions()) == (5, [0, 1])
    assert tuples(index.heads.read()) == [(1, 100_000)]

    scanned_folders = []
    original_scan = index.entries.scan
    monkeypatch.setattr(
        index.entries,
        "scan",
        lambda staged: scanned_folders.extend(staged.folders) or original_scan(staged),
    )
    request = {
        "request_id": 1,
        "chain_id": 1,
        "kind": "range",
        "from_block": 6,
        "to_block": 99,
    }
    assert tuples(index.serve(make_df(spark, "read_requests", [request]))) == [
        (1, 6, "OK", block_hash(6, (6,)))
    ]
    assert scanned_folders and all(
        folder.endswith("block_partition=0") for folder in scanned_folders
    )


def test_checkpoint_replacement_is_atomic(spark, tmp_path, monkeypatch):
    store = Checkpoints(spark, str(tmp_path))
    jobs_df = make_df(spark, "ingest_jobs", [job(1), job(2)])

    def save_and_read(*blocks: dict) -> list[tuple]:
        store.save(
            build_checkpoints(make_df(spark, "raw_blocks", list(blocks)), jobs_df)
        )
        return read_resume_points()

    def read_resume_points() -> list[tuple]:
        return tuples(to_resume_points(store.read()), "job_id", "block_number")

    assert save_and_read(
        *make_raw_blocks(0, [7, 8]), *make_raw_blocks(0, [3], job_id=2)
    ) == [(1, 7), (1, 8), (2, 3)]
    inject_commit_failure(monkeypatch, store)
    with pytest.raises(Stop):
        save_and_read(*make_raw_blocks(1, [4]))
    assert read_resume_points() == [(1, 7), (1, 8), (2, 3)]
    assert save_and_read(*make_raw_blocks(1, [4])) == [(1, 4), (2, 3)]
