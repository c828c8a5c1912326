"""Join the stream of fetched blocks with the independently arriving stream of logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from blockweir.blocks.selection import BLOCK_HASH_KEYS, filter_full_blocks
from blockweir.functions.common import lowercase_columns
from blockweir.functions.quantities import as_bigint, div
from blockweir.operators.index_sets import build_index_bitmaps
from blockweir.sinks.table import Batch, Table
from blockweir.streaming.runner import run_batches
from blockweir.workspace import materialize

_FETCH_KEYS = ["fetch_id", "block_number", "block_hash"]
_MATCHES_SCHEMA = "fetch_id bigint, block_number bigint, block_hash string, word_no bigint, bits bigint, log_at bigint"

# Rows with a fetch_id are blocks. The other rows represent the logs that share a block hash and fetch timestamp.
_SEEN_SCHEMA = """
    chain_id bigint, block_hash string, at bigint, fetch_id bigint, block_number bigint, word_no bigint, bits bigint,
    time_bucket bigint"""


class BlockLogJoin:
    """Joins each full block to the logs with the same block hash fetched up to `wait` before or after it.

    Rows may arrive out of order and arbitrarily late. All are stored in the `seen` table, partitioned into time buckets
    of length `bucket`. Each batch reads only the buckets it can match and joins only pairs with at least one new row.

    Spark's stream-stream join would store and probe every individual log, drop late logs, and skew a hot block's logs
    onto one task. This join aggregates logs into bitmaps first.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        wait: timedelta = timedelta(minutes=10),
        bucket: timedelta = timedelta(days=1),
    ):
        self.folder = folder
        self._wait, self._bucket = (
            duration // timedelta(microseconds=1) for duration in (wait, bucket)
        )
        self.seen = Table(spark, f"{folder}/seen", "time_bucket", ["at"], _SEEN_SCHEMA)
        self.matches = Table(spark, f"{folder}/matches", schema=_MATCHES_SCHEMA)

    def start(
        self, raw_blocks: DataFrame, raw_logs: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start joining the block and log streams."""
        common_columns = [
            "chain_id",
            *lowercase_columns("block_hash"),
            unix_micros("fetched_at").alias("at"),
        ]
        blocks = filter_full_blocks(raw_blocks).select(
            *common_columns, "fetch_id", "block_number"
        )
        logs = raw_logs.filter("block_hash IS NOT NULL").select(
            *common_columns, as_bigint(col("log_index")).alias("index")
        )
        blocks_and_logs = blocks.unionByName(logs, allowMissingColumns=True)
        return run_batches(
            blocks_and_logs,
            self._match,
            f"{self.folder}/progress",
            every,
            [self.seen, self.matches],
        )

    def blocks(self) -> DataFrame:
        """Return every block processed so far, with the `log_count` and `last_log_at` of its current matches."""
        return (
            _merge_matches(self.matches.read())
            .groupBy(*_FETCH_KEYS)
            .agg(
                coalesce(F.sum(bit_count("bits")), lit(0)).alias("log_count"),
                timestamp_micros(F.max("log_at")).alias("last_log_at"),
            )
        )

    def _match(self, batch_df: DataFrame, batch: Batch) -> None:
        bitmaps = build_index_bitmaps(
            batch_df, [*BLOCK_HASH_KEYS, "at", "fetch_id", "block_number"], "index"
        )
        new_df = materialize(bitmaps.withColumn("time_bucket", div("at", self._bucket)))
        seen_df = self._seen_near(new_df)
        is_block = isnotnull("fetch_id")
        new_block_matches = self._pairs(
            new_df.filter(is_block), seen_df.union(new_df).filter(~is_block), "left"
        )
        seen_block_matches = self._pairs(
            seen_df.filter(is_block), new_df.filter(~is_block), "inner"
        )
        # Write the matches first, so that a retried batch does not compute them with its own rows already in `seen`.
        self.matches.append(
            _merge_matches(new_block_matches.union(seen_block_matches)), batch
        )
        self.seen.append(new_df, batch)

    def _seen_near(self, df: DataFrame) -> DataFrame:
        """Read a superset of the stored rows within `wait` of `df`. File statistics prune the rest of each bucket."""
        earliest = col("at") - self._wait
        latest = col("at") + self._wait
        bucket = explode(
            sequence(div(earliest, self._bucket), div(latest, self._bucket))
        ).alias("bucket")
        bucket_bounds = (
            df.select("at", bucket)
            .groupBy("bucket")
            .agg(F.min(earliest), F.max(latest))
            .collect()
        )
        if not bucket_bounds:
            return self.seen.read([])
        buckets, starts, ends = zip(*bucket_bounds)
        return self.seen.read(buckets).filter(col("at").between(min(starts), max(ends)))

    def _pairs(self, blocks: DataFrame, logs: DataFrame, how: str) -> DataFrame:
        # Add a time period to the join key so a frequently refetched block is not compared with all its logs each time.
        period = div("at", max(self._wait, 1))
        blocks = blocks.select(
            "chain_id",
            *_FETCH_KEYS,
            "at",
            explode(sequence(period - 1, period + 1)).alias("period"),
        )
        logs = logs.select(
            struct(*BLOCK_HASH_KEYS, period.alias("period")).alias("place"),
            col("at").alias("log_at"),
            "word_no",
            "bits",
        )
        is_within_window = F.abs(col("log_at") - col("at")) <= self._wait
        return blocks.join(
            logs,
            (struct(*BLOCK_HASH_KEYS, "period") == col("place")) & is_within_window,
            how,
        )


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Merge matches by ORing bitmaps and taking the latest time. This is idempotent, so duplicates have no effect."""
    return matches.groupBy(*_FETCH_KEYS, "word_no").agg(
        bit_or("bits").alias("bits"), F.max("log_at").alias("log_at")
    )
