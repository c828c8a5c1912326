"""Job checkpoints: each job's latest accepted blocks, used to resume processing and detect reorgs.

The store keeps one row per job. Checkpoints are exchanged as resume points, with one row per job and block number.
Each has a `hash_pair` of the form `<block hash>:<previous block's hash>`. The second part is empty if the previous
block is not in the checkpoint.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat,
    element_at,
    get,
    inline,
    lit,
    pmod,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from blockweir.chain.window import CHECKPOINT_FIELDS
from blockweir.functions.common import lowercase_columns, job_size_setting
from blockweir.functions.quantities import div
from blockweir.operators.keyed import join_lookup, spread
from blockweir.operators.running import over_later, row_count
from blockweir.sinks.table import Batch, Table
from blockweir.workspace import materialize, create_empty_df

_SCHEMA = f"job_id bigint, {CHECKPOINT_FIELDS}"
_ADJACENT_JOBS_PER_BUCKET = 256
_NUM_BUCKETS = 256


class Checkpoints(Table):
    """Checkpoint store at `path`. Reads return no rows until the first save.

    Jobs with adjacent IDs share a `job_bucket`, and a save rewrites only the buckets of the jobs being saved.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "job_bucket", schema=f"{_SCHEMA}, job_bucket bigint"
        )

    def saved(self) -> DataFrame:
        """Return the saved checkpoint for each job."""
        return self.read().drop("job_bucket")

    def save(self, checkpoints: DataFrame, batch: Batch | None = None) -> None:
        """Upsert whole checkpoints by `job_id`. The previous ones stay readable until the write commits."""
        bucket = pmod(div("job_id", _ADJACENT_JOBS_PER_BUCKET), lit(_NUM_BUCKETS))
        self.upsert(checkpoints.withColumn("job_bucket", bucket), ["job_id"], batch)


def build_checkpoints(
    blocks: DataFrame, jobs: DataFrame, lower: bool = True
) -> DataFrame:
    """Build each job's checkpoint from its highest `reorg_threshold` blocks.

    `blocks` must have one row per job and block number.
    """
    block_keys = blocks.select(
        "job_id",
        "block_number",
        *lowercase_columns("block_hash") if lower else ["block_hash"],
    )
    ranked = over_later(block_keys, ["job_id"], ["block_number"], newer=row_count())
    window_sizes = jobs.select(
        "job_id", job_size_setting("reorg_threshold").alias("window_size")
    )
    return (
        join_lookup(ranked, window_sizes, "job_id", "inner")
        .filter("newer < window_size")
        .transform(spread)
        .groupBy("job_id")
        .agg(
            sort_array(collect_list(struct("block_number", "block_hash"))).alias(
                "blocks"
            )
        )
        .unionByName(
            create_empty_df(jobs.sparkSession, _SCHEMA), allowMissingColumns=True
        )
    )


def checkpoint_heads(checkpoints: DataFrame) -> DataFrame:
    """Return the `block_number` and `block_hash` of the highest block in each non-empty checkpoint."""
    heads = checkpoints.filter("size(blocks) > 0").select(
        "job_id", element_at("blocks", -1).alias("head")
    )
    return heads.select("job_id", "head.*")


def extend_checkpoints(
    checkpoints: DataFrame, blocks: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Extend each job's checkpoint with the `blocks` above its head, returning only jobs with new blocks."""
    heads = checkpoint_heads(checkpoints).selectExpr(
        "job_id", "block_number AS saved_head"
    )
    new_blocks = join_lookup(blocks, heads, "job_id").filter(
        "saved_head IS NULL OR block_number > saved_head"
    )
    affected_checkpoints = checkpoints.join(
        new_blocks.select("job_id").distinct(), "job_id", "left_semi"
    )
    saved_blocks = affected_checkpoints.select("job_id", inline("blocks"))
    return materialize(
        build_checkpoints(
            saved_blocks.unionByName(new_blocks.select(saved_blocks.columns)), jobs
        )
    )


def parse_resume_points(resume_points: DataFrame) -> DataFrame:
    """Parse resume points into minimal block rows.

    If `hash_pair` has no colon, the whole value is the block hash and `parent_hash` is null.
    """
    hashes = split("hash_pair", ":")
    return resume_points.select(
        "job_id",
        "block_number",
        get(hashes, 0).alias("block_hash"),
        get(hashes, 1).alias("parent_hash"),
    )


def to_resume_points(checkpoints: DataFrame) -> DataFrame:
    """Convert checkpoints to resume points."""

    def build_resume_point(block: Column, index: Column) -> Column:
        previous = get("blocks", index - 1)
        parent_hash = when(
            previous["block_number"] == block["block_number"] - 1,
            previous["block_hash"],
        ).otherwise("")
        hash_pair = concat(block["block_hash"], lit(":"), parent_hash)
        return struct(
            block["block_number"].alias("block_number"), hash_pair.alias("hash_pair")
        )

    return checkpoints.select("job_id", inline(transform("blocks", build_resume_point)))


def saved_bounds(resume_points: DataFrame) -> DataFrame:
    """Return each job's highest and lowest saved block numbers as `saved_head` and `saved_tail`."""
    return resume_points.groupBy("job_id").agg(
        F.max("block_number").alias("saved_head"),
        F.min("block_number").alias("saved_tail"),
    )
