import random
from itertools import combinations

import pytest

from blockweir.llm import jaccard
from blockweir.llm.jaccard import (
    SUBSET_COST,
    find_min_cost_boundary,
    jaccard_components,
    jaccard_links,
)
from tests.llm.support import (
    documents,
    apply_random_edits,
    lower_ascii,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, tuples


def make_corpus(seed: int) -> dict[int, str | None]:
    """Generate near-duplicate texts by successive random edits, so many pairs are close to the similarity threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)]
    texts = [
        None,
        "",
        " \n",
        "",
        "one",
        "ONE",
        "one two",
        "one\ttwo ",
        "É",
        "é",
        "a a a a a a a a",
        "a a a a a",
    ]
    for length in (6, 8, 9, 12, 15, 20, 30, 45, 80, 200):
        variants = [rng.choices(vocabulary, k=length)]
        for _ in range(14):
            base_words = rng.choice(variants)
            variants.append(
                apply_random_edits(base_words, rng.randrange(3), rng, vocabulary)[
                    rng.randrange(2) :
                ]
            )
        texts += map(" ".join, variants)
    return dict(zip(rng.sample(range(-200, 200), len(texts)), texts))


def get_shingles(text: str | None, width: int) -> frozenset:
    words = split_words(lower_ascii(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(sets: dict[int, frozenset], percent: int) -> list[tuple]:
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in pairs
        if overlap and 100 * overlap >= percent * union
    ]


def find_connected_components(
    texts: dict, width: int = 5, percent: int = 75
) -> list[tuple]:
    sets = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in sets}
    for left, right, _ in find_similar_pairs(sets, percent):
        components |= dict.fromkeys(
            merged := components[left] | components[right], merged
        )
    return sorted(
        (doc_id, len(sets[doc_id]), min(members), len(members))
        for doc_id, members in components.items()
    )


@pytest.mark.parametrize("crowd", [1, 8])
def test_components_match_brute_force(spark, tiny_buckets, crowd):
    texts = make_corpus(crowd)
    assert tuples(
        jaccard_components(documents(spark, with_edge_case_rows(texts)), crowd=crowd)
    ) == find_connected_components(texts)


@pytest.mark.parametrize(
    ("width", "percent", "boundary"), [(5, 75, 0), (5, 75, 1000), (2, 60, 6)]
)
def test_finds_all_links_for_any_size_boundary(spark, width, percent, boundary):
    texts = make_corpus(boundary)
    members_df, links_df = jaccard_links(
        documents(spark, list(texts.items())), width, percent, boundary
    )
    sets = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    set_ids = {
        doc_id: (
            min(other_id for other_id in sets if sets[other_id] == sets[doc_id])
            if sets[doc_id]
            else doc_id
        )
        for doc_id in sets
    }
    assert tuples(members_df, "doc_id", "set_id") == sorted(set_ids.items())
    assert_same_rows(
        tuples(links_df),
        find_similar_pairs(
            {set_id: sets[set_id] for set_id in set_ids.values()}, percent
        ),
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(start: int, end: int) -> str:
        return " ".join(f"w{i}" for i in range(start, end))

    texts = {
        1: make_text(0, 30_004),
        2: make_text(0, 40_004),
        3: make_text(50_000, 80_003),
        4: make_text(50_000, 90_004),
    }
    texts |= {100 + i: f"{make_text(95_000, 95_060)} own{i}" for i in range(600)}
    component_ids = dict(
        tuples(
            jaccard_components(documents(spark, list(texts.items()))),
            "doc_id",
            "component_id",
        )
    )
    assert component_ids == {1: 1, 2: 1, 3: 3, 4: 4} | dict.fromkeys(
        range(100, 700), 100
    )


@pytest.fixture
def pairs(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each verification call."""
    counts, original_verify = [], jaccard._verified
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda df, *args: counts.append(df.count()) or original_verify(df, *args),
    )
    return counts


def test_large_cluster_needs_few_candidate_pairs_despite_dissimilar_center(
    spark, pairs
):
    prefix, suffix = (" ".join(f"{letter}{i}" for i in range(80)) for letter in "ab")
    texts = {doc_id: f"{prefix} own{doc_id}" for doc_id in range(800)} | dict.fromkeys(
        [900, 901], f"{prefix} {suffix}"
    )
    components_df = jaccard_components(documents(spark, list(texts.items())))
    assert tuples(
        components_df.select("component_id", "component_size").distinct()
    ) == [(0, 800), (900, 2)]
    assert sum(pairs) < 5 * len(texts)


def test_prunes_candidate_pairs_in_cluster_just_below_threshold(spark, pairs):
    rng, texts = random.Random(0), {}
    for doc_id in range(500):
        edit_positions = rng.sample(range(5, 80, 5), 2)
        texts[doc_id] = " ".join(
            f"own{doc_id}" if i in edit_positions else f"w{i}" for i in range(85)
        )
    _, links_df = jaccard_links(documents(spark, list(texts.items())))
    expected = find_similar_pairs(
        {doc_id: get_shingles(text, 5) for doc_id, text in texts.items()}, 75
    )
    assert_same_rows(tuples(links_df), expected)
    assert sum(pairs) < 0.03 * len(texts) ** 2 / 2


def test_small_vocabulary_uses_subset_enumeration_and_splits_long_posting_lists(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(jaccard, "ROWS_PER_LANE", 16)
    rng = random.Random(0)
    tags = [f"tag{i}" for i in range(24)]
    texts = {
        doc_id: " ".join(rng.sample(tags, rng.choice([6, 7, 8, 8, 20])))
        for doc_id in range(700)
    }
    sets = {doc_id: get_shingles(text, 1) for doc_id, text in texts.items()}
    distinct_sets = {
        min(doc_id for doc_id in sets if sets[doc_id] == shingles): shingles
        for shingles in sets.values()
    }
    with caplog.at_level("INFO", jaccard.__name__):
        _, links_df = jaccard_links(
            documents(spark, list(texts.items())), shingle_words=1
        )
    assert caplog.records[-1].args[0] >= 3
    assert_same_rows(tuples(links_df), find_similar_pairs(distinct_sets, 75))


def test_boundary_includes_sets_cheaper_to_enumerate_than_scan():
    assert (
        find_min_cost_boundary([])
        == find_min_cost_boundary([(2, 5, 1.0), (9, 5, 1.0)])
        == 0
    )
    assert (
        find_min_cost_boundary(
            [
                (50, 1, 100.0),
                (3, 1, 0.0),
                (4, 2, 20.0 * SUBSET_COST),
                (2, 1, 2.0 * SUBSET_COST),
            ]
        )
        == 4
    )


def test_empty_input_and_out_of_range_threshold(spark):
    assert jaccard_components(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        jaccard_components(documents(spark, []), percent=50)
