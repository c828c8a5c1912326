"""Validate saved checkpoints before jobs resume from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from blockweir.functions.common import is_true
from blockweir.operators.keyed import join_lookup, latest
from blockweir.sinks.checkpoints import parse_resume_points, saved_bounds

_BLOCK_KEY = ["job_id", "block_number"]


def audit_checkpoints(resume_points: DataFrame, published: DataFrame) -> DataFrame:
    """Return each checkpointed block's status and how many blocks the checkpoint lags the job's published head.

    The status is MALFORMED, BROKEN_LINK (to the previous entry), UNPUBLISHED, STALE (republished with another hash) or OK.
    """
    entries = parse_resume_points(resume_points)
    previous_hashes = entries.selectExpr(
        "job_id", "try_add(block_number, 1) AS block_number", "block_hash AS hash_below"
    )
    latest_published = latest(
        published.select(*_BLOCK_KEY, "publish_seq", "hash"), _BLOCK_KEY, "publish_seq"
    )
    published_heads = published.groupBy("job_id").agg(
        F.max("block_number").alias("published_head")
    )
    joined = entries.join(previous_hashes, _BLOCK_KEY, "left").join(
        latest_published, _BLOCK_KEY, "left"
    )
    return join_lookup(
        joined,
        saved_bounds(resume_points).join(published_heads, "job_id", "left"),
        "job_id",
    ).selectExpr(
        *entries.columns,
        """CASE WHEN parent_hash IS NULL THEN 'MALFORMED'
                WHEN block_number > saved_tail AND hash_below IS DISTINCT FROM parent_hash THEN 'BROKEN_LINK'
                WHEN hash IS NULL THEN 'UNPUBLISHED'
                WHEN hash <> block_hash THEN 'STALE'
                ELSE 'OK' END AS status""",
        "published_head - saved_head AS blocks_behind",
    )


def membership_flags(raw_blocks: DataFrame, resume_points: DataFrame) -> DataFrame:
    """Flag whether each fetched block and its parent are present in the job's checkpoint."""
    entries = parse_resume_points(resume_points)
    # Key each entry by its own block number and, as a parent, by the next, so one join provides both flags.
    block_hashes = entries.selectExpr(*_BLOCK_KEY, "lower(block_hash) AS saved_hash")
    parent_hashes = block_hashes.selectExpr(
        "job_id",
        "try_add(block_number, 1) AS block_number",
        "saved_hash AS saved_parent",
    )
    expected_hashes = block_hashes.join(parent_hashes, _BLOCK_KEY, "full")
    return join_lookup(
        join_lookup(raw_blocks, expected_hashes, _BLOCK_KEY),
        saved_bounds(resume_points),
        "job_id",
    ).select(
        "fetch_id",
        *_BLOCK_KEY,
        is_true(lower("block_hash") == col("saved_hash")).alias("on_chain"),
        is_true(lower("parent_hash") == col("saved_parent")).alias("parent_on_chain"),
        "saved_head",
        "saved_tail",
    )
