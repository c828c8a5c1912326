from hashlib import sha256

import pytest

from blockweir.llm.exact_dedup import DigestIndex, deduplicate
from tests.llm.support import documents, with_edge_case_rows
from tests.support import executed_plan, tuples

TEXTS = {
    1: "a",
    2: "a",
    9: "a",
    3: "A",
    4: "a ",
    5: None,
    6: "",
    -7: "é" * 300_000,
    8: "é" * 300_000,
    10: "é",
}


@pytest.mark.parametrize("loads", [1, 3])
def test_keeps_highest_id_among_duplicates(spark, tmp_path, loads):
    index = DigestIndex(spark, str(tmp_path / "it's new"))
    expected = []
    for doc_id, text in TEXTS.items():
        group_ids = [
            other_id for other_id in TEXTS if (TEXTS[other_id] or "") == (text or "")
        ]
        expected.append(
            (
                doc_id,
                max(group_ids),
                len(group_ids),
                doc_id == max(group_ids),
                sha256((text or "").encode()).hexdigest(),
            )
        )
    assert tuples(
        deduplicate(documents(spark, with_edge_case_rows(TEXTS)), index, loads)
    ) == sorted(expected)
    assert index.read().count() == 6


def test_index_persists_across_sessions_and_reruns_are_idempotent(spark, tmp_path):
    deduplicate(
        documents(spark, [(1, "old"), (2, "old")]),
        DigestIndex(spark, str(tmp_path), buckets=3),
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    new_session = spark.newSession()
    index = DigestIndex(new_session, str(tmp_path), buckets=7)
    for _ in range(2):
        result_df = deduplicate(
            documents(new_session, [(5, "old"), (6, "new"), (7, "new")]), index
        )
        assert tuples(result_df, "doc_id", "keep_id", "kept") == [
            (5, 2, False),
            (6, 7, False),
            (7, 7, True),
        ]
    assert (index.buckets, tuples(index.read(), "keep_id")) == (3, [(2,), (7,)])


def test_compaction_writes_one_file_per_bucket_and_preserves_entries(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "old"), buckets=2)
    deduplicate(
        documents(spark, [(doc_id, f"text {doc_id % 50}") for doc_id in range(60)]),
        index,
        loads=3,
    )
    compacted_index = index.compacted(str(tmp_path / "new"), buckets=3)
    assert [
        len(list(tmp_path.glob(f"{name}/digests/*.parquet"))) for name in ("old", "new")
    ] == [6, 3]
    assert tuples(compacted_index.read()) == tuples(index.read())


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    deduplicate(documents(spark, [(1, "a"), (2, "b")]), index)
    plan = executed_plan(
        index.unseen(
            spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
        )
    )
    final_plan = plan.partition("Initial Plan")[0]
    assert (
        "SortMergeJoin" in final_plan
        and "LeftAnti" in final_plan
        and "Bucketed: true" in final_plan
    )
    assert final_plan.count("Exchange") == 1 and "Python" not in final_plan


def test_empty_input(spark, tmp_path):
    assert (
        deduplicate(
            documents(spark, []), DigestIndex(spark, str(tmp_path)), loads=2
        ).count()
        == 0
    )
