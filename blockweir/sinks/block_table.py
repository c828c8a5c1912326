"""The block table: one row per published block version, append-only, partitioned by block range."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    current_timestamp,
    lit,
    lower,
    octet_length,
    unix_seconds,
    xxhash64,
)

from blockweir.functions.batches import limit_arrow_batch_size
from blockweir.functions.common import PARTITION_SIZE, block_partition
from blockweir.sinks.table import Batch, Commit, StagedWrite, Table
from blockweir.sources.tables import SCHEMAS
from blockweir.workspace import create_empty_df

# When available, `source_id` and `round_no` trace a block version back to its source raw row or reply.
BLOCK_TABLE_SCHEMA = f"{SCHEMAS['published_blocks']}, source_id bigint, round_no bigint"

# Each row group gets an adaptive Bloom filter on `hash_key`, using the smallest candidate that fits its key count.
_BLOOM_FILTER = {
    "parquet.bloom.filter.enabled#hash_key": "true",
    "parquet.bloom.filter.fpp#hash_key": "0.00001",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#hash_key": "12",
    "parquet.bloom.filter.max.bytes": str(8 << 20),
    "parquet.enable.dictionary#hash_key": "false",
}


def hash_key(hash_column: str) -> Column:
    """Return a case-insensitive 64-bit lookup key derived from `chain_id` and `hash_column`."""
    return xxhash64(col("chain_id").cast("bigint"), lower(hash_column))


class BlockTable(Table):
    """Append-only table that retains superseded blocks. Readers take the highest `publish_seq` per block number.

    `partition_size` is fixed when the table is created and can be omitted when opening an existing table.
    Data files also store each row's `hash_key` and `payload_bytes` to support lookups by hash.
    """

    append_only = True

    def __init__(
        self, spark: SparkSession, path: str, partition_size: int | None = None
    ):
        super().__init__(
            spark,
            path,
            "block_partition",
            ["block_number", "publish_seq"],
            BLOCK_TABLE_SCHEMA,
        )
        self.partition_size = self.head().properties.get(
            "partition_size", partition_size or PARTITION_SIZE
        )
        if partition_size not in (None, self.partition_size):
            raise ValueError(
                f"the table at {path} has partitions of {self.partition_size} blocks"
            )

    def last_seq(self) -> int:
        """Return the highest `publish_seq`, or 0 if the table is empty."""
        return _last_seq(self.head())

    def read_around(self, blocks: DataFrame) -> DataFrame:
        """Read the partitions that cover the `block_number` values in `blocks`."""
        if not self.folders():
            return self.read()
        return self.read(
            self.partitions_of(blocks.select(block_partition(self.partition_size)))
        )

    def read_by_keys(self, keys: list[int] | None = None) -> DataFrame:
        """Read rows with their `payload_bytes`, optionally filtered to the given `hash_key` values.

        Files written without these two columns need a full scan. Column statistics let that scan skip other files.
        """
        stored = self.scan(
            StagedWrite(
                f"{BLOCK_TABLE_SCHEMA}, hash_key bigint, payload_bytes bigint",
                self.folders(),
            )
        )
        df = stored.filter("hash_key IS NOT NULL").union(
            _with_lookup_columns(stored.filter("hash_key IS NULL"))
        )
        return (df if keys is None else df.filter(col("hash_key").isin(keys))).drop(
            "hash_key"
        )

    def publish(self, blocks: DataFrame, batch: Batch | None = None) -> None:
        """Append encoded blocks in one commit, assigning `publish_seq` in `position` order after all existing rows.

        `blocks` must have job_id, chain_id, block_number, block_hash, parent_hash, block_data and a unique
        zero-based position. The source_id and round_no columns are optional.
        """
        base = self.head()
        if base.includes(batch):
            return
        # Encoding runs in the table's session, even for a micro-batch that has its own session.
        limit_arrow_batch_size(self.spark)
        derived_columns = {
            "publish_seq": col("position") + (_last_seq(base) + 1),
            "block_partition": block_partition(self.partition_size),
            "hash": col("block_hash"),
            "created_at": unix_seconds(current_timestamp()),
        }
        self._add(
            base,
            blocks.withColumns(derived_columns).drop("position", "block_hash"),
            batch,
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows published elsewhere without modifying them."""
        base = self.head()
        if not base.includes(batch):
            self._add(base, df, batch)

    def append_counted(
        self, df: DataFrame, count: int, properties: Mapping[str, int]
    ) -> None:
        """Append rows and update the table's `properties`, committing only if exactly `count` rows are written."""
        self._add(self.head(), df, None, count, **properties)

    def _add(
        self,
        base: Commit,
        df: DataFrame,
        batch: Batch | None,
        count: int | None = None,
        **properties: int,
    ) -> None:
        missing_columns = {
            name: lit(None)
            for name in ("source_id", "round_no")
            if name not in df.columns
        }
        staged = self.stage(
            create_empty_df(self.spark, BLOCK_TABLE_SCHEMA).unionByName(
                df.withColumns(missing_columns)
            )
        )
        written_count, max_seq = (
            self.scan(staged).agg(F.count("*"), F.max("publish_seq")).first()
        )
        if count not in (None, written_count):
            raise ValueError(
                f"{written_count} rows were written instead of {count}; the table is left as it was"
            )
        properties |= {
            "last_seq": max(_last_seq(base), max_seq or 0),
            "partition_size": self.partition_size,
        }
        self.commit(base, "append", staged, batch=batch, **properties)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return _with_lookup_columns(df).write.options(**_BLOOM_FILTER)


def _with_lookup_columns(df: DataFrame) -> DataFrame:
    payload_bytes = octet_length("block_data").cast("bigint")
    return df.withColumns(
        {"hash_key": hash_key("hash"), "payload_bytes": payload_bytes}
    )


def _last_seq(commit: Commit) -> int:
    return commit.properties.get("last_seq", 0)


def summarize_partitions(df: DataFrame) -> DataFrame:
    """Return summary statistics for each partition of a block table."""
    with_sizes = df.withColumn("payload_bytes", octet_length("block_data"))
    return with_sizes.groupBy("block_partition").agg(
        F.count("*").alias("row_count"),
        count_distinct("chain_id", "block_number").alias("block_count"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.max("publish_seq").alias("last_publish_seq"),
    )
