import numpy as np
import pyarrow.parquet as pq
import pytest

from blockweir.llm import queries
from blockweir.llm.corpus import SCHEMAS
from blockweir.llm.eigen import compute_eigenpairs, pivoted_cholesky
from blockweir.llm.whitening import Centre, Whitening, fit_whitening, identity_error
from tests.llm.support import get_dataset_path, read_table_rows
from tests.support import make_arrow_table, make_df, collect_rows, tuples


def make_vectors_df(spark, vectors: list, element_type: str = "double"):
    schema = f"vec_id bigint, vector array<{element_type}>, pos string, col string, whitened string, `a.b` string"
    return make_df(
        spark,
        schema,
        [{"vec_id": i, "vector": vector} for i, vector in enumerate(vectors)],
    ).repartition(3)


@pytest.mark.parametrize(
    ("size", "rank"), [(1, 1), (7, 7), (64, 64), (64, 9), (30, 29), (5, 0)]
)
def test_eigenpairs_match_numpy_up_to_matrix_rank(size, rank):
    root = np.random.default_rng(size).normal(size=(size, rank))
    matrix = root @ root.T
    factor, (values, vectors) = pivoted_cholesky(matrix), compute_eigenpairs(matrix)
    assert np.allclose(factor @ factor.T, matrix)
    assert np.count_nonzero(factor, axis=0).tolist() == list(
        range(size, size - rank, -1)
    )
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11)
    assert np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-14)


def test_small_eigenvalues_are_accurate_for_badly_scaled_matrix():
    points = np.random.default_rng(0).normal(size=(200, 9))
    scales = 10.0 ** np.arange(-12, 15, 3)
    gram_matrix = points.T @ points
    scaling = np.outer(scales, scales)
    values, _ = compute_eigenpairs(gram_matrix * scaling)
    assert values[-1] * np.linalg.eigvalsh(np.linalg.inv(gram_matrix) / scaling)[
        -1
    ] == pytest.approx(1, rel=1e-13)
    assert values.prod() == pytest.approx(np.linalg.det(gram_matrix), rel=1e-13)


def test_whitening_matches_numpy_on_sample_embeddings(spark):
    rows = sorted(
        read_table_rows(get_dataset_path("sf0.01"), "embeddings"),
        key=lambda row: row["vec_id"],
    )
    points = (
        np.floor(64 * np.array([row["embedding"] for row in rows])).astype(np.int64)
        + 1_000_000
    )
    scaled = len(points) * points - points.sum(axis=0)
    centred = scaled / len(points)
    values, vectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / len(points))
    )
    expected = (centred @ vectors / np.sqrt(values))[:, :32]

    result = (
        queries.whitened_embeddings(spark, get_dataset_path("sf0.01"))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(points), 32)
        for name in result.column_names
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(points)
    ).all()
    assert (actual["deviation"].T == (scaled**2).sum(axis=1)).all()
    assert np.allclose(
        actual["whitened"],
        expected * np.sign(actual["whitened"][0] * expected[0]),
        atol=1e-10,
        rtol=0,
    )
    assert np.allclose(actual["explained"], values[:32] / values.sum(), rtol=1e-12)
    assert 0 < actual["identity_error"].max() < 1e-12


def test_drops_invalid_vectors_and_keeps_short_and_duplicate_vectors(spark):
    valid_vectors = [[1.0, 0.0, 5.0], [-1.0, 0.0, 5.0], [0.0, 1.0], [0.0, 1.0], []]
    df = make_vectors_df(
        spark, [*valid_vectors, None, [1.0, None], [float("nan")], [2.0, float("-inf")]]
    )
    model = fit_whitening(df)
    padded = np.array([vector + [0.0] * (3 - len(vector)) for vector in valid_vectors])
    assert np.allclose(
        model.variances, np.linalg.eigvalsh(np.cov(padded.T, bias=True))[::-1]
    )
    whitened = model.apply(df)
    assert whitened.columns == df.columns and tuples(whitened, "vec_id") == [
        (i,) for i in range(5)
    ]
    assert identity_error(whitened) < 1e-12 and sum(model.explained()) == pytest.approx(
        1
    )


def test_equal_variances_with_large_mean_offset(spark):
    corners = [[2**50 + x, 2**50 + y, 7] for x in (0, 1) for y in (0, 1)] * 3
    df = make_vectors_df(spark, corners, "bigint")
    model = fit_whitening(df, components=5)
    assert (
        model.variances.tolist() == [0.25, 0.25]
        and identity_error(model.apply(df)) < 1e-15
    )
    assert tuples(df.select(model.centre.scaled_deviation("vector"))) == [(72,)] * 12


def test_scaled_deviation_is_exact_for_large_counts_and_null_on_decimal_overflow(spark):
    count, sums = 10**12, (10**19 + 1, 7)
    df = make_vectors_df(spark, [[10**7 + 40], [2**40]], "bigint")
    deviations = tuples(
        df.select("vec_id", Centre(count, sums).scaled_deviation("vector"))
    )
    assert deviations == [(0, (40 * count - 1) ** 2 + 49), (1, None)]


def test_loaded_model_matches_original_and_restores_vectors(spark, tmp_path):
    points = np.random.default_rng(3).normal(100, size=(12, 4))
    path = str(tmp_path / "fit.json")
    df = make_vectors_df(spark, [*points.tolist(), None])
    model = fit_whitening(df)
    model.save(spark, path)
    loaded = Whitening.load(spark, path)
    assert loaded.centre == model.centre and loaded.explained() == model.explained()
    assert np.array_equal(loaded.components, model.components)
    restored = tuples(
        loaded.restore(model.apply(df).drop("vector")), "vec_id", "vector"
    )
    assert np.allclose([vector for _, vector in restored], points, atol=1e-12, rtol=0)
    with pytest.raises(FileExistsError):
        model.save(spark, path)


@pytest.mark.parametrize(
    "embeddings", [[], [None], [[]], [[0.5, 1.0]], [[0.1, 0.3]] * 7]
)
def test_zero_variance_yields_no_components(spark, tmp_path, embeddings):
    rows = [
        {"vec_id": i, "embedding": embedding} for i, embedding in enumerate(embeddings)
    ]
    pq.write_table(
        make_arrow_table(SCHEMAS["embeddings"], rows), tmp_path / "embeddings.parquet"
    )
    assert collect_rows(queries.whitened_embeddings(spark, str(tmp_path))) == []
