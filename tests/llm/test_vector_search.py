import numpy as np
import pytest
from pyspark.errors import PySparkException

from blockweir.llm.vector_search import PivotIndex, quantize
from tests.support import make_df, tuples


def make_vectors_df(spark, rows: list[tuple], id_column: str = "vec_id"):
    schema = f"{id_column} bigint, vector array<bigint>, score string, distance string, pivot string"
    return make_df(
        spark,
        schema,
        [{id_column: vec_id, "vector": vector} for vec_id, vector in rows],
    ).repartition(3)


def brute_force_knn(
    queries: list[tuple], rows: list[tuple], k: int, exclude_own_id: bool
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        candidates = (
            (vec_id, vector)
            for vec_id, vector in rows
            if not (exclude_own_id and vec_id == query_id)
        )
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def make_clustered_vectors(seed: int, count: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, 6))
    points = centroids[rng.integers(12, size=count)] + rng.normal(
        scale=0.05, size=(count, 6)
    )
    return list(
        enumerate(
            (1000 * points / np.linalg.norm(points, axis=1, keepdims=True))
            .astype(int)
            .tolist()
        )
    )


def test_search_handles_varying_norms_ties_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    points = (rng.integers(-3, 4, (700, 4)) * rng.integers(0, 5, (700, 1))).tolist() + [
        [12, 12, 12, 12]
    ] * 350
    rows = list(zip(rng.permutation(len(points)).tolist(), points))
    index = PivotIndex.build(
        make_vectors_df(spark, rows), pivots=5, sample_size=100, ring_size=200
    )
    result = index.search(
        make_vectors_df(spark, rows[::25], "query_id"), k=7, exclude_own_id=True
    )
    assert tuples(result) == brute_force_knn(rows[::25], rows, 7, exclude_own_id=True)
    assert (
        max(count for _, count in tuples(index.entries.groupBy("ring").count())) <= 200
    )


def test_search_prunes_most_rings_for_clustered_vectors(spark, monkeypatch):
    rows = make_clustered_vectors(1, 6000)
    visit_counts = []
    original_visit = PivotIndex._visit

    def spy_visit(index, visits, *args):
        visit_counts.append(visits.count())
        return original_visit(index, visits, *args)

    monkeypatch.setattr(PivotIndex, "_visit", spy_visit)
    index = PivotIndex.build(make_vectors_df(spark, rows), pivots=16, ring_size=400)
    result = index.search(make_vectors_df(spark, rows[:30], "query_id"))
    assert tuples(result) == brute_force_knn(rows[:30], rows, 10, exclude_own_id=False)
    assert (
        sum(visit_counts)
        < 0.25 * 30 * index.entries.select("pivot", "ring").distinct().count()
    )


def test_search_handles_edge_case_rows_and_fewer_than_k_vectors(spark):
    large_value = 2**30 + 1
    valid_rows = [
        (1, [large_value, large_value, 1]),
        (2, [large_value, large_value]),
        (3, []),
        (4, [-1]),
        (5, [0, 0, 2]),
    ]
    edge_case_rows = [
        (6, None),
        (7, [1, None]),
        (None, [1, 1]),
        (5, [0, 0, 2]),
        (5, [9, 9, 9]),
    ]
    queries = [*valid_rows, (9, [1, 0, 0, 77])]
    result = PivotIndex.build(
        make_vectors_df(spark, valid_rows + edge_case_rows)
    ).search(make_vectors_df(spark, queries + edge_case_rows, "query_id"))
    assert tuples(result) == brute_force_knn(
        queries, valid_rows, 10, exclude_own_id=False
    )


def test_search_accepts_any_magnitude_and_raises_only_on_result_overflow(spark):
    embeddings = [[1, 0], [4e6, 0], [0.5, 0], [2**-10, 2.0**120], [-(2.0**100), 0]]
    df = make_df(
        spark,
        "vec_id bigint, x array<float>",
        [{"vec_id": i, "x": x} for i, x in enumerate(embeddings)],
    )
    vectors = df.select("vec_id", quantize("x").alias("vector"))
    index = PivotIndex.build(vectors)
    queries = vectors.withColumnRenamed("vec_id", "query_id")
    result = index.search(queries.filter("query_id = 0"), k=3, exclude_own_id=True)
    assert tuples(result) == [
        (0, 1, 1, 4_000_000 << 20),
        (0, 2, 2, 1 << 19),
        (0, 3, 3, 1024),
    ]
    with pytest.raises(PySparkException, match="does not fit a bigint"):
        index.search(queries.filter("query_id = 1"), k=1).collect()


def test_quantize_floors_and_maps_non_finite_values_to_null(spark):
    values = [0.5, -0.0001, None, float("nan"), float("-inf"), 3e38]
    result = make_df(spark, "x array<float>", [{"x": values}]).select(quantize("x"))
    assert result.first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        1024 * float(np.float32(3e38)),
    ]


@pytest.mark.parametrize(("rows", "queries"), [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_index_or_empty_queries(spark, rows, queries):
    assert (
        PivotIndex.build(make_vectors_df(spark, rows))
        .search(make_vectors_df(spark, queries, "query_id"))
        .count()
        == 0
    )
