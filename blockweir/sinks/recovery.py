"""Rebuild checkpoints from the block table after checkpoint loss or a reorg deeper than the checkpoint window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col

from blockweir.blocks.selection import BLOCK_NUMBER_KEYS
from blockweir.functions.common import lowercase_columns, job_size_setting
from blockweir.operators.keyed import join_lookup, latest, spread
from blockweir.sinks.checkpoints import Checkpoints, checkpoint_heads, build_checkpoints
from blockweir.workspace import materialize

_BLOCK_KEY = ["job_id", "block_number"]


def recover_checkpoints(
    store: Checkpoints, jobs: DataFrame, published: DataFrame, raw_blocks: DataFrame
) -> DataFrame:
    """Replace each job's checkpoint with its latest hash-linked blocks below the fork point.

    The canonical chain is the latest fetch of each block number, including light blocks. A job with no remaining blocks
    gets an empty checkpoint, and a job halted by a deep reorg can resume. All jobs are updated in a single commit, and
    the block table is not modified. Returns each job's `fork_block` (null if there is no fork) and the
    `next_block` to resume from.
    """
    latest_published = latest(
        published.select(
            *_BLOCK_KEY, "publish_seq", *lowercase_columns("hash", "parent_hash")
        ),
        _BLOCK_KEY,
        "publish_seq",
    )
    canonical = latest(
        raw_blocks.select(
            *BLOCK_NUMBER_KEYS, "fetch_id", *lowercase_columns("block_hash")
        ),
        BLOCK_NUMBER_KEYS,
        "fetch_id",
    )
    job_blocks = join_lookup(
        latest_published, jobs.select("job_id", "chain_id"), "job_id", "inner"
    )
    compared = materialize(
        join_lookup(job_blocks, canonical, BLOCK_NUMBER_KEYS).selectExpr(
            *_BLOCK_KEY,
            "hash AS block_hash",
            "parent_hash",
            "hash <> block_hash AS is_stale"
        )
    )
    forks = materialize(
        compared.filter("is_stale")
        .groupBy("job_id")
        .agg(F.min("block_number").alias("fork_block"))
    )
    pre_fork_blocks = join_lookup(compared, forks, "job_id").filter(
        "fork_block IS NULL OR block_number < fork_block"
    )

    rebuilt = build_checkpoints(
        _get_linked_head_blocks(spread(pre_fork_blocks), jobs), jobs
    ).drop("last_round")
    last_rounds = store.saved().select("job_id", "last_round")
    recovered = (
        jobs.select("job_id")
        .join(rebuilt, "job_id", "left")
        .join(last_rounds, "job_id", "left")
    )
    store.save(
        materialize(
            recovered.withColumn("blocks", coalesce("blocks", array())).select(
                store.saved().columns
            )
        )
    )
    return (
        jobs.join(forks, "job_id", "left")
        .join(checkpoint_heads(store.saved()), "job_id", "left")
        .selectExpr(
            "job_id",
            "fork_block",
            "coalesce(block_number + 1, start_block) AS next_block",
        )
    )


def _get_linked_head_blocks(blocks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the contiguous hash-linked blocks ending at each job's highest block, limited to its reorg window."""
    heads = (
        blocks.groupBy("job_id")
        .agg(F.max("block_number").alias("top"))
        .join(jobs, "job_id")
    )
    lower_bounds = heads.select(
        "job_id", (col("top") - job_size_setting("reorg_threshold")).alias("floor")
    )
    in_window = materialize(
        join_lookup(blocks, lower_bounds, "job_id", "inner").filter(
            "block_number > floor"
        )
    )
    parents = in_window.selectExpr(
        "job_id",
        "try_add(block_number, 1) AS block_number",
        "block_hash AS parent_hash",
    )
    unlinked = in_window.join(parents, [*_BLOCK_KEY, "parent_hash"], "left_anti")
    segment_starts = unlinked.groupBy("job_id").agg(F.max("block_number").alias("tail"))
    return join_lookup(in_window, segment_starts, "job_id", "inner").filter(
        "block_number >= tail"
    )
