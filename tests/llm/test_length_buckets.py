import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from blockweir.llm.length_buckets import find_optimal_boundaries, pack_batches
from tests.support import make_df, collect_rows, tuples


def make_lengths_df(spark, rows: list[tuple], partitions: int = 3):
    records = [{"doc_id": doc_id, "n_tokens": tokens} for doc_id, tokens in rows]
    return make_df(
        spark, "doc_id bigint, n_tokens int, piece string, count string", records
    ).repartition(partitions)


def padded_size(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * min(bound for bound in boundaries if bound >= length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, buckets):
    boundaries = find_optimal_boundaries(histogram, buckets)
    candidates = (
        splits for size in range(buckets) for splits in combinations(histogram, size)
    )
    assert len(boundaries) <= buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*splits, max(histogram)]) for splits in candidates
    )


def test_packs_each_token_once_within_batch_budget(spark):
    rng = random.Random(0)
    rows = [(doc_id, int(rng.lognormvariate(3, 1))) for doc_id in range(600)] + [
        (n, 20) for n in range(600, 900)
    ]
    rows += [
        (5, 33),
        (5, 33),
        (None, 7),
        (None, 7),
        (-1, None),
        (-2, -4),
        (-3, 0),
        (-4, 100),
        (-5, 5001),
    ]
    packed = pack_batches(
        make_lengths_df(spark, rows), max_length=100, buckets=4, batch_tokens=250
    )
    chunks = collect_rows(packed)
    batches = defaultdict(list)
    chunks_by_copy = defaultdict(list)
    for chunk in chunks:
        batches[chunk["batch_id"]].append(chunk)
        chunks_by_copy[chunk["doc_id"], chunk["copy"]].append(chunk)

    doc_lengths = Counter(
        (doc_id, sum(chunk["n_tokens"] for chunk in group))
        for (doc_id, _), group in chunks_by_copy.items()
    )
    assert doc_lengths == Counter(
        (doc_id, max(tokens or 0, 0)) for doc_id, tokens in rows
    )
    assert all(
        sorted(c["start"] for c in group) == list(range(0, 100 * len(group), 100))
        for group in chunks_by_copy.values()
    )
    unbatched = {
        (c["n_tokens"], c["bucket"], c["padded_length"], c["slot"])
        for c in batches.pop(None)
    }
    assert unbatched == {(0, None, None, None)}

    boundaries = find_optimal_boundaries(
        Counter(chunk["n_tokens"] for chunk in chunks if chunk["n_tokens"]), 4
    )
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_bounds = []
    for batch in batches.values():
        (bound,) = {chunk["padded_length"] for chunk in batch}
        assert all(
            bound == min(other for other in boundaries if other >= chunk["n_tokens"])
            for chunk in batch
        )
        assert (
            sorted(chunk["slot"] for chunk in batch) == list(range(len(batch)))
            and bound * len(batch) <= 250
        )
        partial_batch_bounds += [bound] * (len(batch) < 250 // bound)
    assert len(partial_batch_bounds) == len(set(partial_batch_bounds))
    assert tuples(packed) == tuples(
        pack_batches(make_lengths_df(spark, rows[::-1], 2), 100, 4, 250)
    )


def test_accepts_empty_input_and_rejects_budget_below_max_length(spark):
    assert pack_batches(make_lengths_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        pack_batches(make_lengths_df(spark, []), max_length=10, batch_tokens=9)
