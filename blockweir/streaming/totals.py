"""Per-partition totals of the canonical chain, updated incrementally from the block table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, octet_length
from pyspark.sql.streaming import StreamingQuery

from blockweir.blocks.payloads import with_payload_counts
from blockweir.blocks.selection import BLOCK_NUMBER_KEYS
from blockweir.functions.common import block_partition, or_zero
from blockweir.operators.keyed import latest
from blockweir.sinks.table import Batch, Table
from blockweir.streaming.runner import run_batches
from blockweir.workspace import materialize

_PARTITION_KEYS = ["chain_id", "block_partition"]
_TOTALS_SCHEMA = """
    chain_id bigint, block_partition bigint, block_count bigint, head_block bigint, payload_bytes bigint,
    tx_count bigint, log_count bigint, unreadable_blocks bigint"""


class CanonicalTotals:
    """Maintains the `totals` table under `folder`. Rows may arrive out of order.

    A second table stores the metrics of the latest version of each block number. Each batch updates and re-aggregates
    the affected partitions, so superseded versions are excluded and replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.totals = Table(spark, f"{folder}/totals", schema=_TOTALS_SCHEMA)
        self._contributions = Table(spark, f"{folder}/contributions", "block_partition")

    def start(
        self, published: DataFrame | Table, every: str | None = None
    ) -> StreamingQuery:
        """Start updating the totals from a stream of published rows or from a block table."""
        return run_batches(
            published,
            self._update,
            f"{self.folder}/progress",
            every,
            [self.totals, self._contributions],
        )

    def _update(self, batch_df: DataFrame, batch: Batch) -> None:
        payload_bytes = octet_length("block_data").alias("payload_bytes")
        block_metrics = with_payload_counts(batch_df).select(
            *BLOCK_NUMBER_KEYS,
            "publish_seq",
            block_partition(),
            payload_bytes,
            "tx_count",
            "log_count",
        )
        block_metrics = materialize(block_metrics, self.totals.spark)
        self._contributions.merge(
            block_metrics,
            lambda existing, updates: latest(
                existing.unionByName(updates), BLOCK_NUMBER_KEYS, "publish_seq"
            ),
            batch,
        )
        affected_df = self._contributions.read(
            self._contributions.partitions_of(block_metrics)
        )
        totals = affected_df.groupBy(*_PARTITION_KEYS).agg(
            count("*").alias("block_count"),
            F.max("block_number").alias("head_block"),
            *(
                F.sum(or_zero(name)).alias(name)
                for name in ("payload_bytes", "tx_count", "log_count")
            ),
            count_if(isnull("tx_count")).alias("unreadable_blocks"),
        )
        self.totals.upsert(totals, _PARTITION_KEYS, batch)
