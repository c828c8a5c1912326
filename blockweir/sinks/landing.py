"""Write node replies to landing tables with the `raw_blocks` and `raw_logs` schemas."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    count,
    count_if,
    get,
    greatest,
    isnull,
    lit,
    lower,
    transform,
    when,
)

from blockweir.functions.common import array_size_or_zero
from blockweir.functions.quantities import as_bigint
from blockweir.operators.running import with_row_numbers
from blockweir.sinks.table import Batch, Table
from blockweir.sources.replies import decode_replies, explode_reply_items
from blockweir.sources.tables import SCHEMAS

RANGE_KEY = ["job_id", "round_no", "first_block", "last_block"]

_LINEAGE_COLUMNS = ["job_id", "chain_id", "round_no", "endpoint_id", "fetched_at"]


def range_outcomes(decoded: DataFrame) -> DataFrame:
    """Summarize decoded replies per range: successful reply IDs, item counts, request metrics and boundary hashes.

    `lacking` is NO_BLOCKS if there is no successful blocks reply, otherwise NO_LOGS if there is no successful logs
    reply, and null if the range is complete.
    """

    def max_if_ok(method: str, value: Column) -> Column:
        return F.max(
            when((col("rpc_method") == method) & (col("outcome") == "OK"), value)
        )

    def get_boundary_hash(boundary_column: str, hash_field: str) -> Column:
        position = array_position(
            transform("blocks.block_number", as_bigint), col(boundary_column)
        )
        return lower(get(f"blocks.{hash_field}", (position - 1).cast("int")))

    tx_count = aggregate(
        "blocks.transactions",
        lit(0).cast("bigint"),
        lambda acc, txs: acc + array_size_or_zero(txs),
    )
    outcomes = decoded.groupBy(*RANGE_KEY).agg(
        max_if_ok("get_blocks", col("reply_id")).alias("reply_id"),
        max_if_ok("get_logs", col("reply_id")).alias("logs_reply_id"),
        max_if_ok("get_blocks", col("item_count")).alias("block_count"),
        max_if_ok("get_blocks", tx_count).alias("tx_count"),
        max_if_ok("get_logs", col("item_count")).alias("log_count"),
        max_if_ok("get_blocks", get_boundary_hash("first_block", "parent_hash")).alias(
            "first_parent"
        ),
        max_if_ok("get_blocks", get_boundary_hash("last_block", "block_hash")).alias(
            "last_hash"
        ),
        F.sum("attempt_count").alias("attempt_count"),
        (F.sum("attempt_count") - count_if(col("outcome") == "OK")).alias(
            "failed_attempts"
        ),
        F.max("received_at").alias("finished_at"),
        F.max("duration_ms").alias("duration_ms"),
    )
    incomplete_reason = when(isnull("reply_id"), "NO_BLOCKS").when(
        isnull("logs_reply_id"), "NO_LOGS"
    )
    return outcomes.withColumn("lacking", incomplete_reason)


class LandedTables:
    """The `blocks` and `logs` landing tables under `folder`. Row IDs increase monotonically across batches.

    Alternating writers must each use a different `replies` table to cache the replies of their latest batch.
    """

    def __init__(self, spark: SparkSession, folder: str, replies: str = "last_replies"):
        self.blocks = Table(spark, f"{folder}/raw_blocks", schema=SCHEMAS["raw_blocks"])
        self.logs = Table(spark, f"{folder}/raw_logs", schema=SCHEMAS["raw_logs"])
        self._replies = Table(spark, f"{folder}/{replies}")
        self.tables = [self.blocks, self.logs, self._replies]

    def replies_of(
        self, batch: Batch, fetch_replies: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return a batch's decoded replies. Replays reuse the stored replies, as nodes may respond differently."""
        if not self._replies.head().includes(batch):
            self._replies.replace(
                decode_replies(fetch_replies().drop("attempts")), batch
            )
        return self._replies.read()

    def append(
        self, decoded: DataFrame, complete_ranges: DataFrame, batch: Batch
    ) -> None:
        """Append the blocks and logs for `complete_ranges`, the complete rows of the replies' `range_outcomes`.

        Logs are committed first so that a block is never visible without its logs.
        """
        ranges = with_row_numbers(
            complete_ranges.select(*RANGE_KEY, "block_count", "log_count"),
            RANGE_KEY,
            "place",
        )
        range_count, stride = ranges.agg(
            count("*"), F.max(greatest("block_count", "log_count"))
        ).first()
        replies = decoded.join(
            ranges.select(*RANGE_KEY, "place"), RANGE_KEY
        ).withColumnRenamed("received_at", "fetched_at")

        def append_items(
            table: Table, items_column: str, id_column: str, **derived_columns: Column
        ) -> None:
            base = table.head()
            if range_count and not base.includes(batch):
                first_id = base.properties.get("next_id", 0)
                df = explode_reply_items(
                    replies, items_column, *_LINEAGE_COLUMNS, "place"
                )
                df = df.withColumns(
                    {
                        id_column: first_id + stride * col("place") + col("item_no"),
                        **derived_columns,
                    }
                )
                staged = table.stage(df.select(table.read([]).columns))
                table.commit(
                    base,
                    "append",
                    staged,
                    batch=batch,
                    next_id=first_id + stride * range_count,
                )

        append_items(self.logs, "logs", "log_id")
        append_items(
            self.blocks,
            "blocks",
            "fetch_id",
            is_light=lit(False),
            block_number=as_bigint(col("block_number")),
        )
