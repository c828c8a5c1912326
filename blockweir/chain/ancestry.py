"""Resolve chain branches of any depth from parent hash links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, struct, when

from blockweir.blocks.selection import BLOCK_NUMBER_KEYS, get_current_blocks
from blockweir.functions.common import is_true, lowercase_columns
from blockweir.operators.forests import Forest
from blockweir.operators.keyed import join_lookup, latest
from blockweir.operators.running import highest, over_earlier, with_run_id
from blockweir.workspace import materialize

VERSION_KEYS = [*BLOCK_NUMBER_KEYS, "block_hash"]


def _with_parent(
    versions: DataFrame, candidates: DataFrame, *parent_columns: str
) -> DataFrame:
    """Join each block version to its parent and add the `parent_columns` SQL expressions, evaluated on the parent.

    The parent is the candidate at the previous block number whose hash matches the version's `parent_hash`.
    """
    parents = candidates.selectExpr(
        "chain_id",
        "block_number AS below",
        "block_hash AS parent_hash",
        *parent_columns,
    )
    children = versions.withColumn("below", col("block_number") - 1)
    return join_lookup(children, parents, ["chain_id", "below", "parent_hash"]).drop(
        "below"
    )


def find_fork_points(raw_blocks: DataFrame) -> DataFrame:
    """Find the first block of each replaced block's stale branch and whether its parent is on the current chain."""
    fetched = raw_blocks.select(
        col("fetch_id").alias("node"),
        *BLOCK_NUMBER_KEYS,
        *lowercase_columns("block_hash", "parent_hash"),
    )
    current = get_current_blocks(raw_blocks, *lowercase_columns("block_hash")).drop(
        "fetch_id"
    )
    stale = (
        join_lookup(
            latest(fetched, VERSION_KEYS, "node"),
            current.withColumnRenamed("block_hash", "winner"),
            BLOCK_NUMBER_KEYS,
        )
        .filter("block_hash <> winner")
        .transform(_with_parent, current, "true AS rejoins")
        .transform(materialize)
    )
    roots = Forest(_with_parent(stale, stale, "node AS parent")).roots()
    forks = stale.selectExpr(
        "node AS root",
        "block_number AS fork_number",
        "parent_hash AS ancestor_hash",
        "rejoins",
    )
    return join_lookup(
        stale.drop("rejoins").join(roots, "node"), forks, "root"
    ).selectExpr(
        *VERSION_KEYS,
        "fork_number",
        "ancestor_hash",
        "block_number - fork_number + 1 AS depth",
        "rejoins IS NOT NULL AS rejoins",
    )


def find_main_branches(published: DataFrame) -> DataFrame:
    """Return the root and tip of each block version's tree and whether the version is on the path between them.

    The tip is the version with the highest block number. Ties are broken by the latest `publish_seq`.
    """
    versions = _with_chain_segments(published)
    segments = materialize(
        _with_parent(
            versions.filter("node = publish_seq"), versions, "node AS parent"
        ).select("node", "parent", "block_number", "block_hash")
    )
    forest = Forest(segments)
    segment_tip = F.max(
        struct("block_number", "publish_seq", "block_hash", "node")
    ).alias("tip")
    trees = materialize(
        versions.groupBy("node")
        .agg(segment_tip)
        .join(forest.roots(), "node")
        .groupBy("root")
        .agg(F.max("tip").alias("tip"))
        .join(
            segments.selectExpr(
                "node AS root", "block_number AS root_number", "block_hash AS root_hash"
            ),
            "root",
        )
    )

    # Within a segment, the main branch ends at the tip or where the next main-branch segment forks off.
    tips = trees.selectExpr("tip.node", "tip.block_number AS main_until")
    branch_points = segments.join(forest.lineage(tips), "node").selectExpr(
        "parent AS node", "block_number - 1 AS main_until"
    )
    main_branch_bounds = tips.unionByName(branch_points.dropna(subset="node"))
    segment_metadata = join_lookup(
        forest.roots().join(main_branch_bounds, "node", "left"), trees, "root"
    )
    return join_lookup(versions, segment_metadata, "node").select(
        *BLOCK_NUMBER_KEYS,
        col("block_hash").alias("hash"),
        "root_number",
        "root_hash",
        col("tip.block_number").alias("tip_number"),
        col("tip.block_hash").alias("tip_hash"),
        is_true(col("block_number") <= col("main_until")).alias("on_main_branch"),
    )


def compute_fork_tip_heights(blocks: DataFrame) -> DataFrame:
    """Compute `reach` for each competing block version: the highest block number among it and its descendants.

    Duplicates of a version may reference different parents, and all of those edges are followed. Linear segments
    (one version per block number, each the child of the previous one) are first collapsed to a single edge. Heights
    are then propagated to ancestors by pointer jumping, so the iteration count is logarithmic in the number of forks
    and independent of chain length.
    """
    edges = materialize(blocks.select(*VERSION_KEYS, "parent_hash").distinct())
    conflict_flags = edges.groupBy(BLOCK_NUMBER_KEYS).agg(
        (count("*") > 1).alias("is_contested")
    )
    edges = materialize(join_lookup(edges, conflict_flags, BLOCK_NUMBER_KEYS))
    uncontested_edges = edges.filter("NOT is_contested")
    linear_edges = materialize(
        _with_parent(uncontested_edges, uncontested_edges, "true AS linked").filter(
            "linked"
        )
    )

    def build_node_key(number_sql: str, hash_sql: str) -> Column:
        return expr(
            f"struct(chain_id, {number_sql} AS block_number, {hash_sql} AS block_hash)"
        )

    child = build_node_key("block_number", "block_hash")
    parent = build_node_key("block_number - 1", "parent_hash")
    segments = with_run_id(linear_edges, ["chain_id"], "block_number").groupBy(
        "chain_id", "run"
    )
    collapsed_edges = segments.agg(
        F.max(child).alias("node"), F.min(parent).alias("ancestor")
    ).select("node", "ancestor")
    remaining_edges = edges.join(linear_edges, BLOCK_NUMBER_KEYS, "left_anti").select(
        child.alias("node"), parent.alias("ancestor")
    )
    pointers = materialize(collapsed_edges.union(remaining_edges))
    tip_heights = pointers.select(
        "node", col("node.block_number").alias("reach")
    ).distinct()
    while not pointers.isEmpty():
        propagated = pointers.join(tip_heights, "node").select(
            col("ancestor").alias("node"), "reach"
        )
        tip_heights = materialize(
            tip_heights.union(propagated)
            .groupBy("node")
            .agg(F.max("reach").alias("reach"))
        )
        next_pointers = pointers.toDF("node", "via").join(
            pointers.toDF("via", "ancestor"), "via"
        )
        pointers = materialize(next_pointers.select("node", "ancestor").distinct())
    return tip_heights.select("node.*", "reach").join(
        edges.filter("is_contested"), VERSION_KEYS, "left_semi"
    )


def _with_chain_segments(published: DataFrame) -> DataFrame:
    """Return block versions with their segment ID as `node`: the `publish_seq` of the segment's lowest block.

    A segment is a linked run of canonical blocks or a single replaced block. This reduces a chain of millions of
    blocks to a few segments, and pointer jumping only runs on those.
    """
    rows = published.selectExpr(
        "publish_seq", *BLOCK_NUMBER_KEYS, "hash AS block_hash", "parent_hash"
    )
    latest_publishes = rows.groupBy(*BLOCK_NUMBER_KEYS).agg(
        F.max("publish_seq").alias("publish_seq")
    )
    versions = materialize(
        latest(rows, VERSION_KEYS, "publish_seq").join(
            latest_publishes.selectExpr("publish_seq", "true AS canonical"),
            "publish_seq",
            "left",
        )
    )
    canonical = versions.filter("canonical")
    segment_start = when(isnull("linked"), struct("block_number", "publish_seq"))
    runs = over_earlier(
        _with_parent(canonical, canonical, "true AS linked"),
        ["chain_id"],
        ["block_number"],
        start=highest(segment_start),
    )
    output_columns = ["publish_seq", *VERSION_KEYS, "parent_hash"]
    return materialize(
        runs.select(
            *output_columns,
            coalesce(segment_start, "start")["publish_seq"].alias("node"),
        ).unionByName(
            versions.filter("canonical IS NULL").selectExpr(
                *output_columns, "publish_seq AS node"
            )
        )
    )
