import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from blockweir.llm import line_dedup, queries
from blockweir.llm.line_dedup import deduplicate_lines, is_within_edit_distance
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    apply_random_edits,
    get_dataset_path,
    read_table_rows,
    with_edge_case_rows,
    split_words,
)
from tests.support import collect_rows, tuples


def levenshtein(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_line_dedup(
    texts: dict, max_edits: int, unit: str, min_units: int
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            units = tuple(split_words(line) if unit == "word" else line)
            candidates = (
                other for other in seen if min(len(units), len(other)) >= min_units
            )
            is_duplicate = units in seen or any(
                levenshtein(units, other) <= max_edits for other in candidates
            )
            if not split_words(line) or not is_duplicate:
                retained_lines.append(line)
            if split_words(line):
                seen.add(units)
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@given(st.text("abc", max_size=7), st.text("abc", max_size=7), st.integers(0, 3))
def test_edit_distance_check_matches_levenshtein(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        levenshtein(left, right) <= max_edits
    )


@pytest.mark.parametrize(
    ("max_edits", "unit", "min_units"),
    [(1, "word", 5), (2, "word", 3), (1, "character", 4), (0, "word", 1)],
)
def test_line_dedup_matches_brute_force(
    spark, tiny_buckets, max_edits, unit, min_units
):
    rng = random.Random(max_edits)
    vocabulary = list("abcdé😀")
    lines = [rng.choices(vocabulary, k=rng.randrange(10)) for _ in range(40)]
    for _ in range(200):
        lines.append(
            apply_random_edits(rng.choice(lines), rng.randrange(4), rng, vocabulary)
        )
    separators = [" ", " ", "\t "] if unit == "word" else [""]
    texts = {
        doc_id: "\n".join(
            rng.choice(separators).join(line)
            for line in rng.sample(lines, rng.randrange(8))
        )
        for doc_id in rng.sample(range(-99, 99), 70)
    } | {100: None, 101: "", 102: " \n\n \n"}
    result = deduplicate_lines(
        documents(spark, with_edge_case_rows(texts)), max_edits, unit, min_units
    )
    assert tuples(
        result, "doc_id", "text", "n_lines_removed"
    ) == brute_force_line_dedup(texts, max_edits, unit, min_units)


def test_keeps_first_boilerplate_line_and_preserves_other_columns(spark):
    long_line = " ".join(f"w{i}" for i in range(50_000))
    rows = [
        (doc_id, f"posted on day {doc_id} by the editor\n\nbody{doc_id}")
        for doc_id in range(1000)
    ]
    docs = documents(
        spark,
        [
            *rows,
            (1000, f"{long_line} end"),
            (1001, f"{long_line} other\nrest"),
            (1002, f"x y {long_line} z"),
        ],
    )
    result = deduplicate_lines(docs.withColumn("n_lines_removed", docs["lang"]))
    assert result.columns == [*docs.columns, "n_lines_removed"]
    rows_by_id = {row["doc_id"]: row for row in collect_rows(result)}
    assert rows_by_id[0]["text"] == rows[0][1] and all(
        rows_by_id[n]["text"] == f"\nbody{n}" for n in range(1, 1000)
    )
    assert [rows_by_id[n]["n_lines_removed"] for n in (1000, 1001, 1002)] == [
        0,
        1,
        0,
    ] and rows_by_id[1001]["text"] == "rest"
    assert {
        row[name] for row in rows_by_id.values() for name in CONFLICTING_COLUMNS
    } == {"mine"}


def test_line_with_many_near_duplicates_is_verified_against_one_candidate(
    spark, monkeypatch
):
    words = [f"w{i}" for i in range(600)]
    candidate_dfs = []
    original_join = line_dedup.join_wide

    def spy_join(candidates_df, *args, **kwargs):
        candidate_dfs.append(candidates_df)
        return original_join(candidates_df, *args, **kwargs)

    monkeypatch.setattr(line_dedup, "join_wide", spy_join)
    rows = [
        (i, " ".join([*words[:i], "other", *words[i + 1 :]])) for i in range(0, 600, 2)
    ]
    result = deduplicate_lines(documents(spark, [*rows, (999, " ".join(words))]))
    assert tuples(result.filter("n_lines_removed > 0"), "doc_id") == [(999,)]
    assert list(map(tuples, candidate_dfs)) == [[(999, 0, 0, 0)]]


def test_rejects_false_positive_and_tries_next_candidate(spark, monkeypatch):
    docs = documents(spark, [(1, "unlike\na b c d e"), (2, "a b c d x\nstays")])
    # Simulate fingerprint collisions.
    candidates_df = spark.createDataFrame(
        [(2, 0, 1, 0), (2, 0, 1, 1), (2, 1, 1, 0)], line_dedup._Neighbourhoods.schema
    )
    monkeypatch.setattr(line_dedup, "match_keys", lambda *_: candidates_df)
    assert tuples(deduplicate_lines(docs), "doc_id", "text") == [
        (1, "unlike\na b c d e"),
        (2, "stays"),
    ]


def test_line_dedup_matches_brute_force_on_sample_corpus(spark):
    data_dir = get_dataset_path("sf0.001")
    seen_by_length = defaultdict(set)
    expected = []
    for row in sorted(
        read_table_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        doc_lines = row["text"].split("\n")
        retained_lines = []
        for line in doc_lines:
            words = tuple(split_words(line))
            candidates = (
                other
                for size in range(max(len(words) - 1, 5), len(words) + 2)
                for other in seen_by_length[size]
            )
            is_near_duplicate = len(words) >= 5 and any(
                is_within_edit_distance(words, other, 1) for other in candidates
            )
            retained_lines += [line] * (
                not words
                or not (is_near_duplicate or words in seen_by_length[len(words)])
            )
            seen_by_length[len(words)].add(words)
        expected.append(
            (
                row["doc_id"],
                "\n".join(retained_lines),
                len(doc_lines) - len(retained_lines),
            )
        )
    assert tuples(queries.deduplicated_lines(spark, data_dir)) == expected


def test_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0
