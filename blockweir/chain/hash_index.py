"""Persistent index of the block table's hashes, used to serve reads without scanning payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blockweir.blocks.selection import BLOCK_NUMBER_KEYS
from blockweir.chain.reads import read_blocks
from blockweir.functions.common import block_partition
from blockweir.sinks.table import Table

_ENTRY_SCHEMA = "chain_id bigint, block_number bigint, publish_seq bigint, hash string, block_partition bigint"


class HashIndex:
    """Stores published hashes, partitioned by `block_partition`, and chain heads as tables under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.entries = Table(
            spark,
            f"{folder}/entries",
            "block_partition",
            ["block_number"],
            _ENTRY_SCHEMA,
        )
        self.heads = Table(
            spark, f"{folder}/heads", schema="chain_id bigint, head_block bigint"
        )

    def catch_up(self, published: DataFrame) -> None:
        """Incrementally index rows published since the last call. Older rows are skipped using Parquet statistics."""
        base = self.entries.head()
        if "last_seq" in base.properties:
            published = published.filter(
                col("publish_seq") > base.properties["last_seq"]
            )
        staged = self.entries.stage(
            published.select(
                *BLOCK_NUMBER_KEYS, "publish_seq", "hash", block_partition()
            )
        )
        if staged.folders:
            new_entries = self.entries.scan(staged)
            self.heads.merge(
                new_entries.selectExpr("chain_id", "block_number AS head_block"),
                _merge_heads,
            )
            self.entries.commit(
                base,
                "append",
                staged,
                last_seq=new_entries.agg(F.max("publish_seq")).first()[0],
            )

    def serve(self, requests: DataFrame) -> DataFrame:
        """Serve read requests, scanning only the partitions that contain a requested block number."""
        return read_blocks(requests, self.entries, self.heads.read(), "hash")


def _merge_heads(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.unionByName(new)
        .groupBy("chain_id")
        .agg(F.max("head_block").alias("head_block"))
    )
