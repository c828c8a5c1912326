import random

import pytest

from blockweir.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    apply_random_edits,
    with_edge_case_rows,
    split_words,
)
from tests.support import collect_rows, tuples


def covered_words(texts: dict, min_words: int) -> dict[int, set[int]]:
    seen, covered = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        windows = [
            tuple(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        ]
        duplicate_starts = (
            start for start, window in enumerate(windows) if window in seen
        )
        covered[doc_id] = {
            start + offset for start in duplicate_starts for offset in range(min_words)
        }
        seen.update(windows)
    return covered


@pytest.mark.parametrize(("min_words", "crowd"), [(8, 4), (7, 1), (7, 10_000), (50, 4)])
def test_substring_dedup_matches_brute_force(spark, tiny_buckets, min_words, crowd):
    rng = random.Random(crowd)
    vocabulary = ["a", "A", "b", "c.", "é", "quite-a-long-word"]
    corpus = [rng.choices(vocabulary, k=6 * min_words) for _ in range(6)] + [
        ["a"] * 3 * min_words
    ] * 2
    for _ in range(70):
        spans = [rng.choices(range(3 * min_words), k=2) for _ in range(3)]
        fragments = [
            rng.choice(corpus)[start : start + length] for start, length in spans
        ]
        corpus.append(
            apply_random_edits(
                [word for fragment in fragments for word in fragment],
                rng.randrange(4),
                rng,
                vocabulary,
            )
        )
    ids = rng.sample(range(-99, 99), len(corpus))
    texts = {
        doc_id: rng.choice([" ", "\n\t"]).join(words)
        for doc_id, words in zip(ids, corpus)
    }
    texts |= {100: None, 101: "", 102: " "}

    expected = covered_words(texts, min_words)
    rows = collect_rows(
        remove_duplicate_substrings(
            documents(spark, with_edge_case_rows(texts)), min_words, crowd
        )
    )
    assert sorted(row["doc_id"] for row in rows) == sorted(texts) and any(
        expected.values()
    )
    for row in rows:
        words, removed_positions = (
            split_words(texts[row["doc_id"]]),
            expected[row["doc_id"]],
        )
        assert {
            pos
            for span in row["removed_spans"]
            for pos in range(span["start"], span["end"])
        } == removed_positions
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert split_words(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert removed_positions or row["text"] == texts[row["doc_id"]]
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"mine"}


def test_removes_all_duplicates_of_passage_at_end_of_long_text(spark):
    passage = " ".join(f"p{i}" for i in range(50))
    rows = [(0, " ".join(f"w{i}" for i in range(60_001)) + " " + passage)]
    rows += [
        (doc_id, f"{f'x{doc_id} ' * (doc_id % 30)}{passage}\ny{doc_id}")
        for doc_id in range(1, 400)
    ]
    rows += [(400, passage.partition(" ")[2])]
    result = remove_duplicate_substrings(documents(spark, rows))
    assert tuples(result, "doc_id", "n_removed") == [
        (0, 0),
        *((doc_id, 50) for doc_id in range(1, 400)),
        (400, 0),
    ]


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
