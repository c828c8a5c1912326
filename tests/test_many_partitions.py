"""Tests for state with many small partitions: parallel writes, parallel file listing and compaction of arrivals."""

from pathlib import Path

from blockweir.sinks.table import Table
from blockweir.streaming.complete_blocks import _compact_arrivals
from tests.support import tuples


def test_small_partitions_are_written_in_parallel_and_listed_with_bounded_task_count(
    spark, tmp_path
):
    session = spark.newSession()
    sc = spark.sparkContext
    table = Table(session, str(tmp_path), "shelf")
    table.append(
        session.range(4000).selectExpr("xxhash64(id) AS key", "id % 40 AS shelf")
    )

    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    df = table.read()
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert (df.count(), len(df.inputFiles())) == (4000, 40)
    writer_task_ids = {Path(file).name.split("-")[1] for file in df.inputFiles()}
    assert len(writer_task_ids) >= min(2, sc.defaultParallelism)

    tracker = sc.statusTracker()
    (listing_job_id,) = tracker.getJobIdsForGroup(tmp_path.name)
    (stage_id,) = tracker.getJobInfo(listing_job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks <= sc.defaultParallelism


def test_compact_arrivals_keeps_first_and_last_log_per_block_and_file(spark):
    rows = [
        *((log_id, "a", "one") for log_id in range(50)),
        (7, "a", "two"),
        (None, "b", "one"),
        (None, "b", "one"),
    ]
    arrivals = spark.createDataFrame(
        rows, "log_id bigint, block_hash string, file string"
    )
    compacted_rows = tuples(_compact_arrivals(arrivals), "block_hash", "file", "log_id")
    assert compacted_rows == [
        ("a", "one", 0),
        ("a", "one", 49),
        ("a", "two", 7),
        ("b", "one", None),
    ]
