import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_and,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
)

from blockweir.operators import running
from blockweir.operators.crossings import find_next_crossing
from blockweir.operators.forests import Forest
from blockweir.operators.graphs import connected_components, page_rank
from blockweir.operators.keyed import join_lookup, latest
from blockweir.operators.quantiles import exact_quantiles
from blockweir.operators.ranges import NO_UPPER_BOUND, aggregate_points, join_points
from blockweir.plans.packing import GroupLimits, pack_groups
from tests import brute_force
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_df,
    make_published_blocks,
    tuples,
)


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def uncoalesced(spark):
    """Return a session that simulates large data: no auto-broadcast, no AQE coalescing, and a low skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


def test_latest_applies_partial_group_limit_before_shuffle(spark):
    latest_df = latest(
        spark.range(1000, numPartitions=4).selectExpr("id % 3 AS key", "id"),
        ["key"],
        "id",
    )
    assert tuples(latest_df) == [(0, 999), (1, 997), (2, 998)]
    assert "row_number(), 1, Partial" in executed_plan(latest_df)


def test_join_lookup_uses_skew_join_when_too_large_to_broadcast(uncoalesced):
    df = uncoalesced.range(60_000, numPartitions=8).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    assert "skew=true" in executed_plan(
        join_lookup(df, df.groupBy("key").count(), "key")
    )


@pytest.mark.parametrize(
    "scan, direction", [(running.over_earlier, asc), (running.over_later, desc)]
)
def test_running_aggregates_match_window_functions(spark, draw, scan, direction):
    positions = draw.sample(range(-20_000, 40_000), 400)
    rows = [
        {"key": draw.choice("aab"), "at": pos, "value": draw.choice([None, pos % 17])}
        for pos in positions
    ]
    df = make_df(spark, "key string, at bigint, value bigint", rows)
    aggregates = {
        "sum": running.total("value"),
        "max": running.highest("value"),
        "min": running.lowest("value"),
    }
    window_spec = (
        Window.partitionBy("key")
        .orderBy(direction("at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumns(
        {
            name: agg.aggregate("value").over(window_spec)
            for name, agg in aggregates.items()
        }
    )
    assert tuples(scan(df, ["key"], ["at"], **aggregates)) == tuples(
        expected_df.fillna(0, "sum")
    )


def test_running_aggregate_distributes_single_key_across_partitions(uncoalesced):
    df = (
        uncoalesced.range(200_000)
        .withColumn("key", col("id") - col("id"))
        .repartition("key")
    )
    result_df = running.over_earlier(df, ["key"], ["id"], place=running.row_count())
    stats_df = result_df.groupBy(spark_partition_id()).agg(
        count("*"), bool_and(col("place") == col("id"))
    )
    assert all(
        row_count < 40_000 and is_correct
        for _, row_count, is_correct in stats_df.collect()
    )


def test_row_numbers_are_contiguous_across_partitions(uncoalesced):
    df = uncoalesced.range(5000).selectExpr("id * 7919 % 5000 AS value")
    assert tuples(running.with_row_numbers(df, ["value"], "place")) == [
        (value, value) for value in range(5000)
    ]
    assert running.with_row_numbers(df.limit(0), ["value"], "place").isEmpty()


def test_range_join_and_aggregation_match_points_within_bounds(spark, draw):
    boundary_points = [
        max(0, 16**digits * factor + offset)
        for digits in range(16)
        for factor in (1, 2)
        for offset in (-2, -1, 0, 1)
    ]
    points = sorted({*range(50), *boundary_points, NO_UPPER_BOUND - 1, NO_UPPER_BOUND})
    bounds = [
        (draw.choice([None, -9, *points]), draw.choice([None, -1, *points]))
        for _ in range(400)
    ]
    bounds += [
        (0, NO_UPPER_BOUND),
        (0, 30),
        (1, 30),
        (16, 31),
        (NO_UPPER_BOUND, NO_UPPER_BOUND),
    ]
    ranges_df = make_df(
        spark,
        "id int, low bigint, high bigint",
        [
            {"id": range_id, "low": low, "high": high}
            for range_id, (low, high) in enumerate(bounds)
        ],
    )
    args = (
        ranges_df,
        col("low"),
        col("high"),
        make_df(spark, "at bigint", [{"at": point} for point in points]),
        "at",
        [],
    )
    points_by_range = [
        [point for point in points if None not in pair and pair[0] <= point <= pair[1]]
        for pair in bounds
    ]
    assert tuples(join_points(*args), "id", "at") == [
        (range_id, point)
        for range_id, matches in enumerate(points_by_range)
        for point in matches
    ]
    totals_df = aggregate_points(*args, hits=(F.sum, lit(1)), top=(F.max, "at"))
    assert tuples(totals_df, "id", "hits", "top") == [
        (range_id, len(matches) or None, max(matches, default=None))
        for range_id, matches in enumerate(points_by_range)
    ]


@pytest.mark.parametrize("rising", [True, False])
def test_find_next_crossing_handles_large_value_jumps(spark, draw, rising):
    values = [draw.choice([0, 250, 2**40]) + draw.randrange(3, 20) for _ in range(150)]
    sign = 1 if rising else -1
    series = [
        {"key": 1, "at": 1000 * index, "value": value}
        for index, value in enumerate(values)
    ]
    df = make_df(spark, "key int, at bigint, value bigint", series)
    crossings_df = find_next_crossing(
        df, df, ["key"], "at", "value", col("value") + 3 * sign, rising
    )

    def find_expected_crossing(row: dict) -> int | None:
        later_rows = (other for other in series if other["at"] > row["at"])
        return next(
            (
                other["at"]
                for other in later_rows
                if sign * (other["value"] - row["value"]) >= 3
            ),
            None,
        )

    assert tuples(crossings_df, "at", "reached_at") == [
        (row["at"], find_expected_crossing(row)) for row in series
    ]


def test_quantiles_are_exact(spark, draw):
    groups = [
        [5],
        [-3, 0, 0, 4],
        [10**12 + draw.randrange(50) for _ in range(101)],
        [draw.randrange(-999, 9999) for _ in range(200)],
    ]
    rows = [
        {"key": key, "value": value}
        for key, group in enumerate(groups)
        for value in [*group, None]
    ]
    counts_df = (
        make_df(spark, "key int, value bigint", rows).groupBy("key", "value").count()
    )
    expected = [
        (
            key,
            *(
                sorted(group)[math.ceil(len(group) * percentile / 100) - 1]
                for percentile in (1, 50, 100)
            ),
        )
        for key, group in enumerate(groups)
    ]
    assert (
        tuples(exact_quantiles(counts_df, ["key"], "value", low=1, median=50, top=100))
        == expected
    )


def test_forest_finds_roots_and_ancestors_at_any_depth(spark):
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 20)},
        50: 7,
        51: 50,
        90: None,
    }
    forest = Forest(
        make_df(
            spark,
            "node bigint, parent bigint",
            [{"node": node, "parent": parent} for node, parent in parents.items()],
        )
    )
    assert tuples(forest.roots()) == [
        (node, 90 if node == 90 else 0) for node in parents
    ]
    assert tuples(forest.lineage(make_df(spark, "node bigint", [{"node": 51}]))) == [
        (node,) for node in [*range(8), 50, 51]
    ]


def test_connected_components_merge_across_chunks(spark, draw):
    path = draw.sample(range(1000), 1000)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(5001, 5400)),
        (7000, 7000),
        (-1, 2**62),
        (2**62, -1),
    ]
    edges_df = make_df(
        spark,
        "src bigint, dst bigint",
        [{"src": src, "dst": dst} for src, dst in edges],
    )
    components_df = (
        connected_components(edges_df, edges_per_chunk=64)
        .groupBy("label")
        .agg(F.min("vertex"), F.max("vertex"), count("*"))
    )
    assert tuples(components_df.drop("label")) == [
        (-1, 2**62, 2),
        (0, 999, 1000),
        (5000, 5399, 400),
        (7000, 7000, 1),
    ]


def test_page_rank_is_unchanged_by_sharding_high_degree_vertex(spark):
    weights = np.zeros((30, 30), int)
    weights[0, 1:], weights[1:9, 0], weights[3, 3] = 1, 2, 5
    out_weights = weights.sum(axis=1)
    scores = np.full(30, 1 / 30)
    for _ in range(3):
        scores = 0.15 / 30 + 0.85 * (
            scores / np.maximum(out_weights, 1) @ weights
            + scores[out_weights == 0].sum() / 30
        )
    vertices = [
        {"vertex": vertex, "graph": 1, "out_weight": weight}
        for vertex, weight in enumerate(out_weights)
    ]
    edges = [
        {"src": src, "dst": dst, "weight": weights[src, dst]}
        for src, dst in np.argwhere(weights)
    ]
    ranks_df = page_rank(
        make_df(spark, "vertex bigint, graph int, out_weight bigint", vertices),
        make_df(spark, "src bigint, dst bigint, weight bigint", edges),
        steps=3,
        edges_per_shard=4,
    )
    assert_same_rows(tuples(ranks_df), list(enumerate(scores.tolist())))


def test_paged_packing_matches_sequential_packing(spark, draw):
    rows = [
        row | {"block_data": bytes(draw.choice([0, 1, 5, 9, 20, 21, 50]))}
        for row in make_published_blocks(1, range(99_853, 100_049))
    ]
    limits = [GroupLimits(20, 4), GroupLimits(1000, 7), GroupLimits(0, 1)]
    packed_df = pack_groups(
        make_df(spark, "published_blocks", rows), limits, page_rows=7
    )
    assert_same_rows(
        tuples(packed_df),
        [
            group
            for limit in limits
            for group in brute_force.packed_groups(rows, *limit)
        ],
    )
