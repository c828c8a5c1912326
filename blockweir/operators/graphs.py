"""Connected components and PageRank over edge lists with bigint vertex IDs."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    lit,
    pmod,
    sequence,
    transform,
)

from blockweir.functions.common import collect_sorted_list
from blockweir.functions.quantities import div
from blockweir.operators.keyed import join_lookup
from blockweir.workspace import materialize, new_folder

EDGES_PER_CHUNK = 2_000_000
EDGES_PER_SHARD = 10_000

_RECEIVER_KEY = ["vertex", "graph", "shards"]


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each `vertex` of the undirected edges (`src`, `dst`) with the `label` of its connected component.

    Each iteration shuffles the edges by vertex and contracts each chunk to one leader per local component.
    A vertex that appears in several chunks links their leaders, and these links form the next, smaller graph.
    Leaders are chosen at random, so the expected number of iterations is logarithmic for any graph topology.
    Edges of high-degree vertices are split across chunks like any others. Once the graph fits in a quarter of a
    chunk, it is solved in a single task.
    """
    label_maps = []
    while 4 * edges.count() > edges_per_chunk:
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
        )
        contract = partial(
            _contract_chunks, limit=edges_per_chunk, seed=len(label_maps)
        )
        leaders = materialize(
            symmetric_edges.hint("rebalance", "src")
            # A total order makes chunking deterministic, so a retried task's output matches the lost attempt's.
            .sortWithinPartitions("src", "dst")
            .mapInArrow(contract, "vertex bigint, leader bigint")
            .groupBy("vertex")
            .agg(
                F.min("leader").alias("label"),
                collect_set("leader").alias("leader_per_chunk"),
            )
        )
        label_maps.append(leaders.select("vertex", "label"))
        edges = (
            leaders.selectExpr("label AS src", "explode(leader_per_chunk) AS dst")
            .filter("src <> dst")
            .distinct()
        )

    contract_final = partial(
        _contract_chunks, limit=edges_per_chunk, seed=len(label_maps)
    )
    final_leaders = (
        edges.select("src", "dst")
        .repartition(1)
        .mapInArrow(contract_final, "vertex bigint, leader bigint")
    )
    labels = materialize(final_leaders.withColumnRenamed("leader", "label"))
    for label_map in reversed(label_maps):
        resolved = labels.selectExpr("vertex AS label", "label AS final")
        labels = join_lookup(label_map, resolved, "label").select(
            "vertex", coalesce("final", "label").alias("label")
        )
    return labels


def _contract_chunks(
    batches: Iterator[pa.RecordBatch], limit: int, seed: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for offset in range(0, batch.num_rows, limit):
            buffer.append(batch.slice(offset, limit))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= limit:
                yield _contract(pa.Table.from_batches(buffer), seed)
                buffer, buffered_rows = [], 0
    if buffer:
        yield _contract(pa.Table.from_batches(buffer), seed)


def _contract(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Map each vertex in the chunk to its local component's leader: the first vertex in a seeded random order."""
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    odd_factor = np.random.default_rng(seed).integers(
        1 << 62, 1 << 63, dtype=np.uint64
    ) | np.uint64(1)
    _, first_indexes, ranks = np.unique(
        endpoints.view(np.uint64) * odd_factor, return_index=True, return_inverse=True
    )
    left, right = np.split(ranks, 2)
    leader = np.arange(len(first_indexes))
    while len(left):
        np.minimum.at(leader, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_leader := leader[leader], leader):
            leader = next_leader
        unmerged = leader[left] != leader[right]
        left = leader[left[unmerged]]
        right = leader[right[unmerged]]
    vertices = endpoints[first_indexes]
    return pa.record_batch({"vertex": vertices, "leader": vertices[leader]})


def page_rank(
    vertices: DataFrame,
    edges: DataFrame,
    steps: int,
    damping: float = 0.85,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute the PageRank `score` of each `vertex` per `graph`, running `steps` iterations from uniform scores.

    `vertices` has `vertex`, `graph` and `out_weight`, the total `weight` of its outgoing edges (`src`, `dst`).

    Each iteration propagates damped scores along the edges and redistributes the remaining mass uniformly so that
    scores sum to 1. This is linear, so the result is a weighted sum of terms, where term k is an all-ones vector
    propagated k times. Terms need no per-graph total and omit the vertices they no longer reach. The edges are
    partitioned once, with high-degree vertices split into shards, so each iteration shuffles only its own term.
    """
    spark = vertices.sparkSession
    sharded = vertices.withColumn(
        "shards", (div("out_weight", edges_per_shard) + 1).cast("int")
    )
    links = (
        materialize(_build_weighted_links(sharded, edges, damping))
        .repartition("src", "shard")
        .persist()
    )
    term = sharded.select(*_RECEIVER_KEY, lit(1.0).alias("amount"))
    terms_dir = new_folder(spark, "waves")
    reader = spark.read.schema(term.schema)
    try:
        for step in range(steps + 1):
            term.write.parquet(f"{terms_dir}/step={step}")
            term = _propagate_scores(reader.parquet(f"{terms_dir}/step={step}"), links)
    finally:
        links.unpersist()
    all_terms = reader.parquet(terms_dir)
    score = F.sum(col("amount") * get("weights", "step")).alias("score")
    weights = materialize(_iteration_weights(all_terms, steps))
    return all_terms.join(weights, "graph").groupBy("vertex").agg(score)


def _build_weighted_links(
    vertices: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return each edge with its source `shard`, damped transition probability (`share`) and destination keys."""
    transitions = join_lookup(
        edges, vertices.withColumnRenamed("vertex", "src"), "src", "inner"
    ).select(
        "src",
        pmod(F.hash("dst"), "shards").alias("shard"),
        (damping * col("weight") / col("out_weight")).alias("share"),
        col("dst").alias("vertex"),
    )
    return join_lookup(transitions, vertices.select(_RECEIVER_KEY), "vertex", "inner")


def _propagate_scores(scores: DataFrame, links: DataFrame) -> DataFrame:
    replicated = scores.selectExpr(
        "vertex AS src", "explode(sequence(0, shards - 1)) AS shard", "amount"
    )
    return (
        replicated.join(links, ["src", "shard"])
        .groupBy(*_RECEIVER_KEY)
        .agg(expr("sum(amount * share) AS amount"))
    )


def _iteration_weights(terms: DataFrame, steps: int) -> DataFrame:
    """Compute each graph's term weights.

    The weight of term k is the uniform score added k iterations before the end to make the scores sum to 1.
    """
    totals = terms.groupBy("graph", "step").agg(F.sum("amount").alias("mass"))
    masses = totals.groupBy("graph").agg(
        collect_sorted_list("mass", by=["step"]).alias("masses")
    )

    def prepend_weight(prev_weights: Column, _: Column) -> Column:
        propagated = transform(
            prev_weights,
            lambda weight, i: weight * coalesce(get("masses", i + 1), lit(0.0)),
        )
        residual_mass = aggregate(propagated, lit(1.0), lambda acc, x: acc - x)
        return array_prepend(prev_weights, residual_mass / get("masses", 0))

    weights = aggregate(
        sequence(lit(0), lit(steps)), array().cast("array<double>"), prepend_weight
    )
    return masses.select("graph", weights.alias("weights"))
