"""The schema-agnostic chain interface used by followers, and its JSON-RPC implementation."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from blockweir.blocks.assemble import full_blocks, with_payload
from blockweir.jobs.download import (
    REQUEST_COLUMNS,
    build_block_and_log_requests,
    build_head_requests,
)
from blockweir.jobs.reply_ingest import extract_reply_logs, extract_reply_blocks
from blockweir.sinks.landing import range_outcomes
from blockweir.sources.nodes import Nodes
from blockweir.sources.replies import decode_replies
from blockweir.workspace import materialize

POLL_KEYS = ["job_id", "poll_no"]


class Chain(Protocol):
    """A chain that jobs read in numbered polls. Live nodes serve only the current poll; a recording serves all polls.

    `ranges` have job_id, chain_id, poll_no, turn, and the inclusive first_block and last_block. An unanswered request
    produces no rows.
    """

    def heads(self, jobs: DataFrame, max_polls: int) -> DataFrame:
        """Return up to `max_polls` polls per job_id and chain_id, starting at its `poll_no`, with the lowest and
        highest block numbers available at each poll: `earliest_block` and `head_block`.
        """

    def headers(self, ranges: DataFrame) -> DataFrame:
        """Return the `block_hash` per poll and block_number. It is null if the node reports no such block."""

    def blocks(self, ranges: DataFrame) -> DataFrame:
        """Return chain_id, block_hash, parent_hash and the encoded `block_data` per poll and block_number."""


class RpcChain:
    """EVM chains served by live or recorded `nodes`. Hashes are lowercased; blocks are only returned with their logs."""

    def __init__(self, nodes: Nodes):
        self._nodes = nodes

    def heads(self, jobs: DataFrame, max_polls: int) -> DataFrame:
        decoded = self._ask(build_head_requests(jobs, round_no="poll_no"))
        return self._blocks(decoded).selectExpr(
            *POLL_KEYS, "0L AS earliest_block", "block_number AS head_block"
        )

    def headers(self, ranges: DataFrame) -> DataFrame:
        requests = ranges.withColumns(
            {"round_no": col("poll_no"), "rpc_method": lit("get_light_blocks")}
        )
        return self._blocks(self._ask(requests.select(REQUEST_COLUMNS))).select(
            *POLL_KEYS, "block_number", "block_hash"
        )

    def blocks(self, ranges: DataFrame) -> DataFrame:
        decoded = self._ask(
            build_block_and_log_requests(ranges.withColumn("round_no", col("poll_no")))
        )
        complete_ranges = materialize(
            range_outcomes(decoded)
            .filter("lacking IS NULL")
            .select("reply_id", "logs_reply_id")
        )
        blocks = self._blocks(decoded.join(complete_ranges, "reply_id", "left_semi"))
        return with_payload(
            full_blocks(
                blocks, extract_reply_logs(decoded, complete_ranges), *POLL_KEYS
            )
        )

    def _ask(self, requests: DataFrame) -> DataFrame:
        return decode_replies(self._nodes.ask(requests))

    @staticmethod
    def _blocks(decoded: DataFrame) -> DataFrame:
        return extract_reply_blocks(
            decoded.withColumnRenamed("round_no", "poll_no"),
            *POLL_KEYS,
            "chain_id",
            "reply_id"
        )
