"""Locate followers' fork points by requesting individual headers from nodes when the history has not been ingested.

Each follower runs an exponential search back from its head until its hash matches the node's, then a binary search.
A fork of depth d takes at most 2 * ceil(log2(d + 1)) requests, compared with d for a linear scan. Each round probes
all active followers in one batch, so the deepest fork determines the number of rounds.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, expr, isnotnull, lit, lower

from blockweir.operators.keyed import latest
from blockweir.sinks.block_table import BlockTable
from blockweir.workspace import materialize, temporary_steps

# Adds `block_hash` to rows keyed by job ID and block number. Rows without a hash may be omitted.
HashLookup = Callable[[DataFrame], DataFrame]

_NEXT_PROBE_SQL = """
    CASE WHEN fork IS NULL THEN head_block
         WHEN agreed < 0 AND fork.number > head_block - fork.number THEN fork.number - (head_block - fork.number) - 1
         ELSE agreed + (fork.number - agreed) div 2 END"""
_SEARCH_DONE_SQL = "NOT is_answered OR fork IS NULL OR fork.number - 1 = agreed"


class ForkSearchResult(NamedTuple):
    """Fork search output: `forks` has one row per follower; `rounds` and `requests` measure the search cost."""

    forks: DataFrame
    rounds: int
    requests: int


def locate_forks(
    followers: DataFrame, held: HashLookup, headers: Callable[[DataFrame], DataFrame]
) -> ForkSearchResult:
    """Search back from each follower's `head_block` for its fork point.

    `followers` must also have `job_id` and `chain_id`; extra columns are preserved. `held` looks up the followers'
    local hashes, and `headers` queries the nodes with the same interface as `Chain.headers`. A block number is a
    mismatch if both sides have a block there and the hashes differ.

    Adds `fork_block` (a mismatch whose preceding block number is not one), its `depth` from the head, its `old_hash`
    and `new_hash`, and the block numbers `probed`, in order. `depth` is 0 if the head is not a mismatch, and null if
    a node does not respond.
    """
    null_fork = lit(None).cast(
        "struct<number bigint, old_hash string, new_hash string>"
    )
    initial_state = {
        "fork": null_fork,
        "agreed": lit(-1).cast("bigint"),
        "probed": array().cast("array<bigint>"),
    }
    searching = followers.withColumns(initial_state)
    finished = []
    request_count = 0
    for round_no in count(1):
        round_state = _run_probe_round(searching, round_no, held, headers)
        probe_count, finished_count = round_state.agg(
            F.count("*"), expr(f"count_if({_SEARCH_DONE_SQL})")
        ).first()
        finished.append(round_state.filter(_SEARCH_DONE_SQL))
        searching = round_state.filter(f"NOT ({_SEARCH_DONE_SQL})").drop("is_answered")
        request_count = request_count + probe_count
        if probe_count == finished_count:
            break
    forks = reduce(DataFrame.unionByName, finished).withColumn(
        "fork", expr("if(is_answered, fork, NULL)")
    )
    depth_expr = (
        "if(is_answered, coalesce(head_block - fork.number + 1, 0), NULL) AS depth"
    )
    result_exprs = [
        "fork.number AS fork_block",
        depth_expr,
        "fork.old_hash",
        "fork.new_hash",
        "probed",
    ]
    return ForkSearchResult(
        forks.selectExpr(*followers.columns, *result_exprs),
        round_no if request_count else 0,
        request_count,
    )


def make_published_hash_lookup(table: BlockTable) -> HashLookup:
    """Build a lookup of the latest published hash per job and block number that scans only the relevant partitions."""

    def look_up_published_hashes(probes: DataFrame) -> DataFrame:
        join_keys = ["job_id", "block_number"]
        rows = table.read_around(probes).select(
            *join_keys, "publish_seq", lower("hash").alias("block_hash")
        )
        return latest(
            rows.join(probes, join_keys, "left_semi"), join_keys, "publish_seq"
        )

    return look_up_published_hashes


@temporary_steps()
def _run_probe_round(
    searching: DataFrame,
    round_no: int,
    held: HashLookup,
    headers: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Probe one block number per follower and update the search bounds.

    `fork` is the lowest known mismatch. `agreed` is the highest block number below it known not to mismatch, or -1.
    """
    probes = searching.withColumn("block_number", expr(_NEXT_PROBE_SQL))
    bounds = ["block_number AS first_block", "block_number AS last_block"]
    ranges = probes.selectExpr(
        "job_id", "chain_id", f"{round_no}L AS poll_no", f"{round_no}L AS turn", *bounds
    )
    remote_hashes = headers(ranges).selectExpr(
        "job_id", "block_hash AS new_hash", "true AS is_answered"
    )
    local_hashes = held(probes).selectExpr("job_id", "block_hash AS old_hash")
    state_updates = {
        "fork": expr(
            "if(old_hash <> new_hash, struct(block_number AS number, old_hash, new_hash), fork)"
        ),
        "agreed": expr("if(old_hash <> new_hash, agreed, block_number)"),
        "probed": array_append("probed", col("block_number")),
        "is_answered": isnotnull("is_answered"),
    }
    probe_results = probes.join(local_hashes, "job_id", "left").join(
        remote_hashes, "job_id", "left"
    )
    return materialize(
        probe_results.withColumns(state_updates).select(
            *searching.columns, "is_answered"
        ),
        keep=True,
    )
