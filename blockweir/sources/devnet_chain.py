"""Simulate devnet nodes by replaying their recorded history. Each network is treated as one chain."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from blockweir.blocks.selection import BLOCK_NUMBER_KEYS
from blockweir.functions.encoding import with_encoded_message
from blockweir.functions.messages import DEVNET_BLOCK
from blockweir.functions.quantities import div
from blockweir.operators.as_of import join_as_of
from blockweir.operators.keyed import join_lookup, latest
from blockweir.operators.running import highest, lowest, over_earlier, row_count
from blockweir.sources.chains import POLL_KEYS
from blockweir.workspace import materialize, task_count

SEGMENT_ROWS = 65_536

_SEGMENT_KEYS = ["chain_id", "segment"]


def select_mined_keys(mined_blocks: DataFrame) -> DataFrame:
    """Select the key columns of `devnet_blocks`, dropping the block contents."""
    return mined_blocks.selectExpr(
        "net_id AS chain_id", "mined_seq", "block_number", "block_hash", "parent_hash"
    )


class LastMinedNodes:
    """Nodes that serve the most recently mined block for each block number."""

    def __init__(self, mined_blocks: DataFrame):
        self._hashes = materialize(
            latest(
                select_mined_keys(mined_blocks), BLOCK_NUMBER_KEYS, "mined_seq"
            ).select(*BLOCK_NUMBER_KEYS, "block_hash")
        )

    def headers(self, ranges: DataFrame) -> DataFrame:
        """See `Chain`."""
        return join_lookup(_numbers(ranges), self._hashes, BLOCK_NUMBER_KEYS).select(
            *POLL_KEYS, "block_number", "block_hash"
        )


class DevnetChain:
    """A `Chain` that replays `mined_blocks` in order, with a poll after every `rows_per_poll` rows and after the last.

    A node accepts its first row, then every new child of a block on its canonical chain, at any depth. That child
    replaces all blocks at or above its block number.
    """

    def __init__(
        self,
        mined_blocks: DataFrame,
        rows_per_poll: int = 5,
        segment_rows: int = SEGMENT_ROWS,
    ):
        self._mined = mined_blocks
        rows = materialize(
            over_earlier(
                select_mined_keys(mined_blocks),
                ["chain_id"],
                ["mined_seq"],
                row_no=row_count(),
            )
        )
        rows = _with_acceptance_flag(rows, segment_rows).withColumn(
            "poll_no", div("row_no", rows_per_poll) + 1
        )
        accepted = latest(
            rows.filter("is_taken"), [*BLOCK_NUMBER_KEYS, "poll_no"], "row_no"
        )
        self._versions = materialize(
            accepted.select(*BLOCK_NUMBER_KEYS, "poll_no", "mined_seq", "block_hash")
        )

        accepted_position = when(col("is_taken"), struct("row_no", "block_number"))
        polls = rows.groupBy("chain_id", "poll_no").agg(
            F.min(accepted_position).alias("first"),
            F.max(accepted_position).alias("last"),
        )
        self._heads = materialize(
            over_earlier(
                polls,
                ["chain_id"],
                ["poll_no"],
                oldest=lowest("first"),
                newest=highest("last"),
            ).selectExpr(
                "chain_id",
                "poll_no",
                "coalesce(oldest, first).block_number AS earliest_block",
                "coalesce(last, newest).block_number AS head_block",
            )
        )

    def heads(self, jobs: DataFrame, max_polls: int) -> DataFrame:
        page = div("poll_no", max_polls)
        job_pages = jobs.withColumn(
            "page", explode(array(page, page + 1))
        ).withColumnRenamed("poll_no", "from_poll")
        candidates = self._heads.withColumn("page", page).join(
            job_pages, ["chain_id", "page"]
        )
        in_poll_range = (col("poll_no") - col("from_poll")).between(0, max_polls - 1)
        return candidates.filter(in_poll_range).select(
            *POLL_KEYS, "earliest_block", "head_block"
        )

    def headers(self, ranges: DataFrame) -> DataFrame:
        return self._held(ranges).select(*POLL_KEYS, "block_number", "block_hash")

    def blocks(self, ranges: DataFrame) -> DataFrame:
        contents = self._mined.select(
            "mined_seq", *(field.name for field in DEVNET_BLOCK)
        )
        blocks = contents.join(
            self._held(ranges).select(*POLL_KEYS, "chain_id", "mined_seq"), "mined_seq"
        )
        encoded = with_encoded_message(
            blocks, DEVNET_BLOCK, "block_data", drop=["transactions"]
        )
        return encoded.withColumnRenamed("mined_seq", "source_id")

    def _held(self, ranges: DataFrame) -> DataFrame:
        return join_as_of(
            materialize(_numbers(ranges)), self._versions, BLOCK_NUMBER_KEYS, "poll_no"
        )


def _numbers(ranges: DataFrame) -> DataFrame:
    return ranges.select(
        *POLL_KEYS,
        "chain_id",
        explode(sequence("first_block", "last_block")).alias("block_number"),
    )


def _with_acceptance_flag(rows: DataFrame, segment_rows: int) -> DataFrame:
    """Add `is_taken`, which is true for the rows that the node accepts.

    A long history is split into segments that are replayed in parallel. Each segment gets the node's canonical hashes
    as of its start, limited to the block numbers that its rows refer to. These hashes depend on the previous iteration's
    flags, so the replay repeats until the flags converge. The first segment is correct immediately, and each iteration
    finalizes at least one more.
    """
    rows = rows.withColumn("segment", div("row_no", segment_rows))
    first_segment = rows.filter("segment = 0")
    later_segments = rows.filter("segment > 0")

    def replay_segments(segments: DataFrame) -> DataFrame:
        grouped = segments.repartition(
            task_count(rows.sparkSession), *_SEGMENT_KEYS
        ).groupBy(_SEGMENT_KEYS)
        return materialize(
            rows.join(
                grouped.applyInArrow(_replay, "mined_seq bigint, is_taken boolean"),
                "mined_seq",
            )
        )

    null_hashes = dict.fromkeys(["below", "beside"], lit(None).cast("string"))
    first_segment_flags = replay_segments(first_segment.withColumns(null_hashes))
    if later_segments.isEmpty():
        return first_segment_flags
    previous_flags = later_segments.withColumn("is_taken", lit(True))
    while True:
        flags = replay_segments(
            _with_segment_start_hashes(
                later_segments,
                first_segment_flags.unionByName(previous_flags).filter("is_taken"),
            )
        )
        if flags.join(previous_flags, ["mined_seq", "is_taken"], "left_anti").isEmpty():
            return first_segment_flags.unionByName(flags)
        previous_flags = flags


def _with_segment_start_hashes(rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """Add the canonical hashes at each row's block number (`beside`) and the one before (`below`), as of segment start."""
    carried_forward = accepted.withColumn("segment", col("segment") + 1)
    heads = latest(carried_forward, _SEGMENT_KEYS, "row_no").selectExpr(
        *_SEGMENT_KEYS, "block_number AS head_block"
    )
    hashes = latest(carried_forward, [*_SEGMENT_KEYS, "block_number"], "row_no").select(
        *_SEGMENT_KEYS, "block_number", "block_hash"
    )
    lookups = rows.select(
        "mined_seq",
        *_SEGMENT_KEYS,
        posexplode(expr("array(block_number, block_number - 1)")),
    )
    lookups = join_as_of(
        lookups.withColumnRenamed("col", "block_number"), heads, ["chain_id"], "segment"
    )
    start_hashes = join_as_of(
        materialize(lookups.filter("block_number <= head_block")),
        hashes,
        BLOCK_NUMBER_KEYS,
        "segment",
    )
    pivot_exprs = map(
        expr,
        [
            "max(if(pos = 0, block_hash, NULL)) AS beside",
            "max(if(pos = 1, block_hash, NULL)) AS below",
        ],
    )
    return rows.join(
        start_hashes.groupBy("mined_seq").agg(*pivot_exprs), "mined_seq", "left"
    )


def _replay(segment: pa.Table) -> pa.Table:
    """Replay one segment in order and return an acceptance flag for each row.

    `accepted_hashes` holds the blocks accepted in this segment, starting at `base_number`. Lower block numbers keep
    the hashes they had at the start of the segment.
    """
    segment, accepted_hashes, base_number, flags = (
        segment.sort_by("row_no"),
        [],
        math.inf,
        [],
    )

    def get_canonical_hash(number: int, start_hash: str | None) -> str | None:
        return (
            start_hash
            if number < base_number
            else (
                accepted_hashes[number - base_number]
                if number - base_number < len(accepted_hashes)
                else None
            )
        )

    for row in segment.to_pylist():
        number = row["block_number"]
        is_child = get_canonical_hash(number - 1, row["below"]) == row["parent_hash"]
        flags.append(
            row["row_no"] == 0
            or (
                is_child
                and get_canonical_hash(number, row["beside"]) != row["block_hash"]
            )
        )
        if flags[-1]:
            base_number = min(base_number, number)
            accepted_hashes[number - base_number :] = [row["block_hash"]]
    return pa.table({"mined_seq": segment["mined_seq"], "is_taken": flags})
