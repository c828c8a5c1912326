"""Persistent log of every RPC attempt made against a node."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from blockweir.operators.running import with_row_numbers
from blockweir.sinks.maintenance import run_periodic_maintenance
from blockweir.sinks.table import Batch, Table
from blockweir.sources.nodes import Nodes
from blockweir.sources.tables import SCHEMAS


def build_call_log(replies: DataFrame) -> DataFrame:
    """Explode the replies' `attempts` into one row per attempt, with all `rpc_calls` columns except `call_id`."""
    block_count = (
        (col("last_block") - col("first_block") + 1).cast("int").alias("block_count")
    )
    return replies.select(
        "job_id",
        "round_no",
        "rpc_method",
        "first_block",
        block_count,
        inline("attempts"),
    )


class CallLoggingNodes:
    """Wraps `nodes` whose replies include `attempts`, and appends those attempts to the `calls` table at `path`."""

    def __init__(self, spark: SparkSession, path: str, nodes: Nodes):
        self._nodes = nodes
        self.calls = Table(spark, path, schema=SCHEMAS["rpc_calls"])

    def ask(self, requests: DataFrame) -> DataFrame:
        """See `Nodes`."""
        replies = self._nodes.ask(requests)
        base_commit = self.calls.head()
        logged_count = base_commit.properties.get("calls", 0)
        calls = with_row_numbers(
            build_call_log(replies),
            ["started_at", "job_id", "rpc_method", "first_block"],
            "call_id",
        )
        rows = calls.withColumn("call_id", col("call_id") + logged_count).select(
            self.calls.read([]).columns
        )
        self.calls.commit(
            base_commit,
            "append",
            self.calls.stage(rows),
            calls=logged_count + calls.count(),
        )
        run_periodic_maintenance(Batch("calls", base_commit.version + 1), self.calls)
        return replies
