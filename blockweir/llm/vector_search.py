"""Exact top-k inner product search on a pivot-distance index (iDistance; Jagadish et al., 2005).

An extra coordinate lifts all vectors onto a sphere (Bachrach et al., 2014), where maximizing the inner product is
equivalent to minimizing Euclidean distance. By the triangle inequality, a vector at distance d from a pivot is at least
|d - e| from a query at distance e. Distances are used only for pruning; scores are exact integers.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrow_udf,
    col,
    collect_set,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    raise_error,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from blockweir.llm.corpus import get_first_row_per_key, disable_broadcast, store
from blockweir.llm.words import ranges
from blockweir.workspace import task_count

_VECTORS_PER_ANNULUS = 128
_QUERIES_PER_BLOCK = 4096
_NEAR_PIVOTS = 3
_LLOYD_STEPS = 5
_RING_KEY = ["pivot", "ring"]
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_HIT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(embedding: Column | str, scale: int = 1024) -> Column:
    """Quantize each component x to floor(scale * x), as an exact double of any size. Non-finite values become null."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**52, floor(scaled)).when(
            F.abs(scaled) < float("inf"), scaled
        )

    return transform(embedding, quantize_component)


@dataclass(frozen=True)
class _PivotSpace:
    """The sphere radius and the pivots in the lifted space. Shorter vectors are zero-padded."""

    radius: float
    pivots: np.ndarray

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to matrix rows, dropping dimensions beyond the index's, which cannot affect scores."""
        lengths = pc.list_value_length(vectors).to_numpy()
        dim = self.pivots.shape[1] - 1
        components = pc.list_flatten(vectors).to_numpy()
        rows = np.zeros((len(vectors), lengths.max(initial=dim)), components.dtype)
        rows[np.repeat(np.arange(len(vectors)), lengths), ranges(0, lengths)] = (
            components
        )
        return rows[:, :dim]

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [rows, np.sqrt(np.maximum(self.radius**2 - _squared_norms(rows), 0))]
        )

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return point-to-pivot distances. Queries are not lifted: their last coordinate is 0 and may be omitted."""
        products = points.astype(float) @ self.pivots[:, : points.shape[1]].T
        return np.sqrt(
            np.maximum(
                _squared_norms(points)[:, None]
                + _squared_norms(self.pivots)
                - 2 * products,
                0,
            )
        )

    def reach[Number: (np.ndarray, Column)](
        self, squared_norm: Number, min_score: Number
    ) -> Number:
        """Return the search radius covering all vectors that score at least `min_score`, with a rounding margin."""
        squared_norm_sum = squared_norm + self.radius**2
        return (
            squared_norm_sum * (1 + 1e-9) - 2 * min_score
        ) ** 0.5 + 1e-5 * squared_norm_sum**0.5


@dataclass(frozen=True)
class PivotIndex:
    """An index of vectors sorted by nearest pivot and distance to it, and partitioned into rings of bounded size."""

    space: _PivotSpace
    entries: DataFrame
    rings: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int | None = None,
        sample_size: int = 8192,
        ring_size: int = 8192,
    ) -> "PivotIndex":
        """Index rows of `vec_id` and an integer `vector`. Pivots are fitted on `sample_size` rows; all are indexed.

        `pivots` defaults to sqrt(row count) / 4, capped at `sample_size` / 8. Components may be integers of any size
        stored as doubles. Rows are dropped if their id, their vector or any component is null or non-finite. For
        duplicate ids, the vector that sorts first is kept.
        """
        valid_df = store(_select_valid_vectors(vectors, "vec_id"))
        count, squared_radius, dim = valid_df.agg(
            F.count("*"), F.max("squared_norm"), F.max(size("vector"))
        ).first()
        space = _PivotSpace((squared_radius or 0) ** 0.5, np.zeros((1, (dim or 0) + 1)))
        if count:
            sample = (
                valid_df.orderBy(xxhash64("vec_id"))
                .limit(sample_size)
                .toArrow()["vector"]
            )
            pivots = pivots or min(isqrt(count) // 4, sample_size // 8) or 1
            space = _fit_pivots(space, space.lifted(space.matrix(sample)), pivots)

        sort_key = ["pivot", "distance", "vec_id"]
        schema = f"pivot int, distance double, vec_id bigint, vector {dict(valid_df.dtypes)['vector']}"
        sorted_df = (
            valid_df.mapInArrow(partial(_assign_pivots, space), schema)
            .repartitionByRange(*sort_key)
            .sortWithinPartitions(*sort_key)
        )
        entries = store(
            sorted_df.withColumn(
                "ring", expr(f"monotonically_increasing_id() div {ring_size:d}")
            )
        )
        rings = entries.groupBy(_RING_KEY).agg(
            F.min("distance").alias("inner"), F.max("distance").alias("outer")
        )
        return cls(space, entries, store(rings))

    def search(
        self, queries: DataFrame, k: int = 10, exclude_own_id: bool = False
    ) -> DataFrame:
        """Return the top `k` inner products per query (`query_id`, `vector`) as `query_id`, `rank`, `vec_id`, `score`.

        The search runs in three passes: the query's nearest ring, the other rings of its nearest pivots, and all
        remaining rings. Each pass probes only the rings that could match or beat the current k-th best score, scanning
        away from the query's own pivot distance until the bound prunes the rest.

        Ties go to the smaller id, and a query gets all vectors if there are fewer than k. Queries are validated and
        deduplicated as in `build`. Other columns are ignored. The result is empty if the index or `queries` is empty.
        The job fails if a score in the result is at or beyond the limits of bigint.
        """
        if k < 1:
            raise ValueError("k must be positive")
        space = self.space
        valid_df = store(_select_valid_vectors(queries, "query_id"))
        num_blocks = valid_df.count() // _QUERIES_PER_BLOCK + 1
        distances_udf = arrow_udf(
            lambda vectors: pa.array(list(space.distances(space.matrix(vectors)))),
            "array<double>",
        )
        with_distances = store(
            valid_df.withColumn("distances", distances_udf("vector"))
        )
        lower_bound = greatest(
            col("inner") - col("distance"), col("distance") - col("outer")
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )

        def find_top_k(probes: DataFrame, *previous_hits: DataFrame) -> DataFrame:
            hits = self._visit(
                probes, num_blocks, partial(_search_ring, space, k, exclude_own_id)
            )
            hits = reduce(
                DataFrame.union, (df.drop("rank") for df in previous_hits), hits
            )
            return store(
                hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                    col("rank") <= k
                )
            )

        nearest_pivots = with_distances.withColumn(
            "distance", array_min("distances")
        ).selectExpr(
            *valid_df.columns,
            "distance",
            "int(array_position(distances, distance) - 1) AS pivot",
        )
        # Break ties between equally near rings by hash, to avoid skew when many vectors are identical.
        first_probes = store(
            get_first_row_per_key(
                nearest_pivots.join(self.rings, "pivot"),
                ["query_id"],
                [lower_bound, xxhash64("query_id", "ring")],
            )
        )
        top_k = find_top_k(first_probes.withColumn("floor", lit(None).cast("bigint")))

        first_rings = first_probes.select("query_id", struct(_RING_KEY).alias("home"))
        near_cutoff = array_max(
            F.slice(sort_array("distances"), 1, _NEAR_PIVOTS)
        ).alias("near")
        within_radius = isnull("floor") | (
            lower_bound <= space.reach(col("squared_norm"), col("floor").cast("double"))
        )
        for pivot_filter in ("distance <= near", "distance > near"):
            min_scores = top_k.filter(f"rank = {k:d} AND score > {_LOWEST}").selectExpr(
                "query_id", "score AS floor"
            )
            candidates = (
                with_distances.join(first_rings, "query_id")
                .join(min_scores, "query_id", "left")
                .select(*valid_df.columns, "floor", "home", "distances", near_cutoff)
            )
            candidates = candidates.select(
                "*", posexplode("distances").alias("pivot", "distance")
            ).filter(pivot_filter)
            top_k = find_top_k(
                candidates.join(self.rings, "pivot").filter(
                    within_radius & (struct(_RING_KEY) != col("home"))
                ),
                top_k,
            )
        overflow = when(
            col("score").isin(_LOWEST, _HIGHEST),
            raise_error(lit("a score does not fit a bigint")),
        )
        return top_k.withColumn("score", overflow.otherwise(col("score")))

    def _visit(
        self,
        probes: DataFrame,
        num_blocks: int,
        search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    ) -> DataFrame:
        """Run `search_fn` on each ring with each block of queries that probes it. Unprobed rings are filtered out."""
        group_key = [*_RING_KEY, "block"]
        num_partitions = task_count(probes.sparkSession)
        query_blocks = probes.withColumn(
            "block", pmod(xxhash64("query_id"), lit(num_blocks))
        )
        probed_rings = store(
            query_blocks.groupBy(_RING_KEY).agg(collect_set("block").alias("blocks"))
        )
        ring_entries = (
            disable_broadcast(self.entries)
            .join(probed_rings, _RING_KEY)
            .select(
                *_RING_KEY,
                explode("blocks").alias("block"),
                "vec_id",
                "vector",
                "distance",
            )
        )
        sides = (
            query_blocks.select(*group_key, "query_id", "vector", "distance", "floor"),
            ring_entries,
        )
        left, right = (
            side.repartition(num_partitions, *group_key).groupBy(*group_key)
            for side in sides
        )
        return left.cogroup(right).applyInArrow(
            lambda queries, ring: search_fn(queries, ring),
            "query_id bigint, vec_id bigint, score bigint",
        )


def _select_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    is_integral = isinstance(df.schema["vector"].dataType.elementType, IntegralType)
    vector = col("vector").cast("array<bigint>" if is_integral else "array<double>")
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed_df = df.select(col(id_column).cast("bigint"), vector).withColumn(
        "squared_norm", squared_norm
    )
    valid_df = typed_df.filter(
        isnotnull(id_column) & (col("squared_norm") < float("inf"))
    )
    return get_first_row_per_key(valid_df, [id_column], ["vector"])


def _inner_products(
    query_vectors: np.ndarray, vectors: np.ndarray, bound: float
) -> np.ndarray:
    """Compute exact inner products, clamped to the bigint range. No partial sum may exceed `bound` in magnitude."""
    if bound < 2.0**52:
        return (
            query_vectors.astype(float, copy=False)
            @ vectors.T.astype(float, copy=False)
        ).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return np.clip(
        to_python_int(query_vectors) @ to_python_int(vectors).T, _LOWEST, _HIGHEST
    ).astype(np.int64)


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.square(rows, dtype=float).sum(axis=1)


def _fit_pivots(space: _PivotSpace, points: np.ndarray, num_pivots: int) -> _PivotSpace:
    """Fit pivots with a few k-means iterations. Pivot quality affects performance, not correctness."""
    space = _PivotSpace(space.radius, np.unique(points[:num_pivots], axis=0))
    for _ in range(_LLOYD_STEPS):
        nearest = space.distances(points).argmin(axis=1)
        space = _PivotSpace(
            space.radius,
            np.array(
                [points[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
            ),
        )
    return space


def _assign_pivots(
    space: _PivotSpace, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distances = space.distances(space.lifted(space.matrix(batch["vector"])))
        keys = {
            "pivot": distances.argmin(axis=1).astype(np.int32),
            "distance": distances.min(axis=1),
        }
        yield pa.record_batch(
            keys | {"vec_id": batch["vec_id"], "vector": batch["vector"]}
        )


def _search_ring(
    space: _PivotSpace, k: int, exclude_own_id: bool, queries: pa.Table, ring: pa.Table
) -> pa.Table:
    """Return each query's top `k` hits in one ring that meet its minimum score, `floor`."""
    ring = ring.sort_by("distance")
    vec_ids = ring["vec_id"].to_numpy()
    vectors = space.matrix(ring["vector"])
    distances = ring["distance"].to_numpy()
    query_ids = queries["query_id"].to_numpy()
    query_vectors = space.matrix(queries["vector"])
    query_distances = queries["distance"].to_numpy()
    squared_norms = _squared_norms(query_vectors)
    min_scores = queries["floor"].fill_null(_LOWEST).to_numpy().copy()
    vector_norms = _squared_norms(vectors) ** 0.5

    annuli = [
        slice(start, end)
        for start, end in pairwise(
            [*range(0, len(ring), _VECTORS_PER_ANNULUS), len(ring)]
        )
    ]
    outward_scan = [
        (annulus, query_distances <= distances[annulus][-1]) for annulus in annuli
    ]
    inward_scan = [
        (annulus, ~outward_mask) for annulus, outward_mask in reversed(outward_scan)
    ]
    query_idx, hit_ids, hit_scores = (np.empty(0, np.int64) for _ in range(3))
    for annulus, query_mask in outward_scan + inward_scan:
        lower_bound = np.maximum(
            distances[annulus][0] - query_distances,
            query_distances - distances[annulus][-1],
        )
        search_radius = space.reach(
            squared_norms, np.where(min_scores > _LOWEST, min_scores, -np.inf)
        )
        active = np.flatnonzero(query_mask & (lower_bound <= search_radius))
        score_bound = (
            vector_norms[annulus].max() * squared_norms[active].max(initial=0) ** 0.5
        )
        scores = _inner_products(query_vectors[active], vectors[annulus], score_bound)
        is_candidate = scores >= min_scores[active, None]
        if exclude_own_id:
            is_candidate &= query_ids[active, None] != vec_ids[annulus]
        rows, columns = np.nonzero(is_candidate)
        if len(rows):
            query_idx, hit_ids = np.append(query_idx, active[rows]), np.append(
                hit_ids, vec_ids[annulus][columns]
            )
            hit_scores = np.append(hit_scores, scores[rows, columns])
            order, rank = np.lexsort((hit_ids, ~hit_scores, query_idx)), ranges(
                1, np.bincount(query_idx)
            )
            min_scores[query_idx[order[rank == k]]] = hit_scores[order[rank == k]]
            query_idx, hit_ids, hit_scores = (
                column[order[rank <= k]] for column in (query_idx, hit_ids, hit_scores)
            )
    return pa.table([query_ids[query_idx], hit_ids, hit_scores], schema=_HIT_SCHEMA)
