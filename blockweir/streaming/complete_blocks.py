"""Publish each ingested block once its logs have been fetched, and republish it when late logs arrive."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    sha2,
    try_add,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blockweir.blocks.assemble import encode_selected_blocks
from blockweir.blocks.selection import (
    BLOCK_HASH_KEYS,
    BLOCK_NUMBER_KEYS,
    filter_full_blocks,
)
from blockweir.chain.reads import scan_spans
from blockweir.chain.rounds import ROUND_KEYS
from blockweir.functions.common import (
    PARTITION_SIZE,
    block_partition,
    lowercase_columns,
    or_zero,
)
from blockweir.functions.quantities import as_bigint, div
from blockweir.operators.keyed import join_lookup, latest
from blockweir.operators.ranges import NO_UPPER_BOUND
from blockweir.operators.running import highest, with_row_numbers, over_earlier
from blockweir.sinks.block_table import BlockTable
from blockweir.sinks.table import Batch, Table
from blockweir.sources.log_index import (
    LogIndex,
    block_key,
    lookup_by_block_key,
    read_file_ranges,
    shelf,
    with_source_file,
)
from blockweir.sources.tables import SCHEMAS
from blockweir.streaming.runner import run_batches
from blockweir.workspace import materialize, temporary_steps

BATCHES_PER_SWEEP = 100

_BLOCK_SCHEMA = """
    fetch_id bigint, job_id bigint, round_no bigint, chain_id bigint, block_number bigint, block_hash string,
    file string, block_partition bigint"""
_CURRENT_SCHEMA = f"{_BLOCK_SCHEMA}, digest string, version bigint"
_NUMBERS_SCHEMA = "block_key bigint, chain_id bigint, block_number bigint, shelf bigint"
_COVERAGE_SCHEMA = "job_id bigint, round_no bigint, block_number bigint, last_block bigint, block_partition bigint"
_METRICS_SCHEMA = "chain_id bigint, highest_landed bigint, blocks_published bigint, batch_no bigint, publish_ms bigint"

# Holds log requests that span a partition boundary. Every batch reads this partition.
_CROSS_BOUNDARY_PARTITION = -1

_SWEEP_STREAM = "sweep"


class CompleteBlockPublisher:
    """Maintains the `blocks` table under `folder` so that every payload eventually includes all of its logs.

    A full block stays pending until a successful log request from the same job and round covers its block number. For
    each chain and block number, the most recently fetched ready block is selected, and it is published whenever its
    payload changes. Parent hashes are not validated. The result is independent of arrival order, and late data is
    never dropped.

    Transactions and logs stay in their source files, which must be retained. The state stores only keys and file
    names, and a batch reads only the partitions and files of the affected blocks. A late log is matched against blocks
    near its reported block number, so the lookup cost does not grow with the chain. If that number is far off, or the
    hash also appears under another block number, the log is added to that payload by the next `sweep`. A sweep also
    runs as part of the stream every `batches_per_sweep` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_size: int | None = None,
        batches_per_sweep: int = BATCHES_PER_SWEEP,
    ):
        if batches_per_sweep < 1:
            raise ValueError("sweeps must be at least one batch apart")
        self.folder = folder
        self.table = BlockTable(spark, f"{folder}/blocks", partition_size)
        self.waiting = Table(
            spark, f"{folder}/waiting", "block_partition", schema=_BLOCK_SCHEMA
        )
        self.metrics = Table(spark, f"{folder}/metrics", schema=_METRICS_SCHEMA)
        self.current = Table(
            spark,
            f"{folder}/current",
            "block_partition",
            ["block_number"],
            _CURRENT_SCHEMA,
        )
        self._logs = LogIndex(spark, f"{folder}/log_index")
        self._covered = Table(
            spark, f"{folder}/covered", "block_partition", schema=_COVERAGE_SCHEMA
        )
        self._numbers = Table(
            spark, f"{folder}/numbers", "shelf", ["block_key"], _NUMBERS_SCHEMA
        )
        self._batches_per_sweep = batches_per_sweep

    def start(
        self,
        raw_blocks: DataFrame,
        raw_logs: DataFrame,
        rpc_calls: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over the three file streams. Call `sweep` after a bounded run finishes."""
        blocks = filter_full_blocks(with_source_file(raw_blocks)).select(
            "fetch_id",
            *ROUND_KEYS,
            *BLOCK_NUMBER_KEYS,
            *lowercase_columns("block_hash"),
            "file",
        )
        reported_number = as_bigint(col("block_number")).alias("block_number")
        logs = with_source_file(raw_logs).select(
            "log_id", "chain_id", reported_number, "block_hash", "file"
        )
        last_block = coalesce(
            try_add("first_block", col("block_count") - 1), lit(NO_UPPER_BOUND)
        )
        requests = rpc_calls.filter(
            "rpc_method = 'get_logs' AND failure IS NULL AND first_block IS NOT NULL AND block_count > 0"
        ).select(
            *ROUND_KEYS,
            col("first_block").alias("block_number"),
            last_block.alias("last_block"),
        )
        events = blocks.unionByName(logs, allowMissingColumns=True).unionByName(
            requests, allowMissingColumns=True
        )
        tables = [
            self.table,
            self.waiting,
            self.metrics,
            self.current,
            self._logs,
            self._covered,
            self._numbers,
        ]
        return run_batches(events, self._take, f"{self.folder}/progress", every, tables)

    @temporary_steps()
    def sweep(self) -> None:
        """Republish blocks with logs that no batch matched to them. The resulting metrics have a null `batch_no`.

        Scans the keys of all blocks and must not run concurrently with the stream. Safe to retry if interrupted.
        """
        affected_keys = materialize(self._logs.reopen_strays(self._numbers.read()))
        if not affected_keys.isEmpty():
            empty_df = self.waiting.read([])
            self._publish(
                empty_df,
                empty_df,
                affected_keys,
                Batch(_SWEEP_STREAM, self._covered.head().version),
            )

    def _take(self, events: DataFrame, batch: Batch) -> None:
        """Process a micro-batch. `current`, the index shelves and `waiting` are updated last, so retries are idempotent."""
        events = materialize(_compact_arrivals(events))
        new_blocks, logs, requests = (
            events.dropna(subset=marker_column)
            for marker_column in ("fetch_id", "log_id", "last_block")
        )
        new_blocks = new_blocks.select("*", block_partition()).select(
            self.waiting.read([]).columns
        )
        self._covered.append(_to_coverage_rows(requests), batch)
        self._logs.add(logs, batch)

        pending_in_range = scan_spans(
            self.waiting,
            requests.selectExpr("block_number AS low", "last_block AS high"),
        )
        blocks_to_recheck = join_lookup(
            pending_in_range,
            requests.select(ROUND_KEYS).distinct(),
            ROUND_KEYS,
            "left_semi",
        )
        blocks = self._with_readiness(
            materialize(
                new_blocks.unionByName(blocks_to_recheck).dropDuplicates(["fetch_id"])
            )
        )
        ready_blocks = blocks.filter("is_ready").select(new_blocks.columns)
        if not self.current.head().includes(batch):
            self._numbers.append(
                ready_blocks.select(
                    block_key(), *BLOCK_NUMBER_KEYS, shelf()
                ).distinct(),
                batch,
            )
            lookup_columns = ["block_hash", *BLOCK_NUMBER_KEYS]
            affected_keys = self._numbers_of(
                ready_blocks.select(lookup_columns).union(
                    logs.dropna(subset="block_hash").select(lookup_columns)
                )
            )
            if (batch.number + 1) % self._batches_per_sweep == 0:
                affected_keys = affected_keys.unionByName(
                    self._logs.reopen_strays(self._numbers.read())
                )
            self._publish(new_blocks, ready_blocks, materialize(affected_keys), batch)
        self.waiting.merge(blocks, _merge_pending_blocks, batch)

    def _numbers_of(self, block_refs: DataFrame) -> DataFrame:
        """Look up ready blocks by hash in the referenced `shelf` partitions. Only hashes with no number need a full scan."""
        lookup_keys = materialize(
            block_refs.select(
                "chain_id", *lowercase_columns("block_hash"), shelf()
            ).distinct()
        )
        partitions = self._numbers.partitions_of(lookup_keys)
        matches = lookup_by_block_key(self._numbers.read(partitions), lookup_keys)
        unnumbered_hashes = (
            lookup_keys.groupBy(*BLOCK_HASH_KEYS)
            .agg(F.max("shelf").alias("shelf"))
            .filter("shelf IS NULL")
        )
        if None not in partitions or unnumbered_hashes.isEmpty():
            return matches
        return matches.unionByName(
            lookup_by_block_key(self._numbers.read(), unnumbered_hashes)
        )

    def _publish(
        self,
        new_blocks: DataFrame,
        ready_blocks: DataFrame,
        affected_keys: DataFrame,
        batch: Batch,
    ) -> None:
        """Encode the latest ready block for each of `affected_keys` and publish those whose payload has changed."""
        start_time = time.monotonic()
        selected_blocks = self._counting(ready_blocks, affected_keys)
        encoded = self._encoded(selected_blocks)
        digests = encoded.selectExpr("source_id AS fetch_id", "digest AS new_digest")
        blocks_with_digests = materialize(selected_blocks.join(digests, "fetch_id"))
        changed_blocks = blocks_with_digests.filter(
            "digest IS DISTINCT FROM new_digest"
        )
        self.table.publish(
            encoded.drop("digest").join(
                changed_blocks.select("position"), "position", "left_semi"
            ),
            batch,
        )
        self.metrics.append(
            _compute_metrics(
                new_blocks,
                changed_blocks,
                batch,
                round(1000 * (time.monotonic() - start_time)),
            ),
            batch,
        )
        version = f"{self.current.head().version + 1}L AS version"
        self.current.append(
            blocks_with_digests.selectExpr(
                *ready_blocks.columns, "new_digest AS digest", version
            ),
            batch,
        )
        self._logs.shelve(affected_keys)

    def _with_readiness(self, blocks: DataFrame) -> DataFrame:
        """Add `is_ready`, which is true if a log request from the block's job and round covers its block number."""
        partitions = [
            _CROSS_BOUNDARY_PARTITION,
            *self._covered.partitions_of(blocks.select(block_partition())),
        ]
        requests = self._covered.read(partitions).drop("block_partition")
        round_requests = join_lookup(
            requests, blocks.select(ROUND_KEYS).distinct(), ROUND_KEYS, "left_semi"
        )
        join_keys = [*ROUND_KEYS, "block_number"]
        points = round_requests.unionByName(
            blocks.select(join_keys), allowMissingColumns=True
        )
        points = materialize(
            points.groupBy(join_keys).agg(F.max("last_block").alias("last_block"))
        )
        readiness = over_earlier(
            points, ROUND_KEYS, ["block_number"], reach=highest("last_block")
        ).selectExpr(
            *join_keys,
            "coalesce(greatest(reach, last_block) >= block_number, false) AS is_ready",
        )
        return materialize(join_lookup(blocks, readiness, join_keys))

    def _counting(self, ready_blocks: DataFrame, affected_keys: DataFrame) -> DataFrame:
        """Return the latest ready block and previous `digest` for each number with a newly ready block or new logs."""
        previous_blocks = self.current.read(
            self.current.partitions_of(affected_keys.select(block_partition()))
        )
        previous_blocks = latest(
            previous_blocks.join(affected_keys, BLOCK_NUMBER_KEYS, "left_semi"),
            BLOCK_NUMBER_KEYS,
            "version",
        )
        latest_blocks = latest(
            previous_blocks.select(ready_blocks.columns).union(ready_blocks),
            BLOCK_NUMBER_KEYS,
            "fetch_id",
        )
        return with_row_numbers(
            latest_blocks.join(
                previous_blocks.select(*BLOCK_NUMBER_KEYS, "digest"),
                BLOCK_NUMBER_KEYS,
                "left",
            ),
            BLOCK_NUMBER_KEYS,
            "position",
        )

    def _encoded(self, selected_blocks: DataFrame) -> DataFrame:
        file_ranges = selected_blocks.selectExpr(
            "file", "fetch_id AS first_id", "fetch_id AS last_id"
        )
        raw_blocks = read_file_ranges(file_ranges, SCHEMAS["raw_blocks"], "fetch_id")
        matched_blocks = raw_blocks.join(
            selected_blocks.select("fetch_id"), "fetch_id", "left_semi"
        )
        encoded = encode_selected_blocks(
            selected_blocks,
            latest(matched_blocks, ["fetch_id"], "fetched_at"),
            self._logs.logs_of(selected_blocks),
        )
        return materialize(encoded.withColumn("digest", sha2("block_data", 256)))


def _compact_arrivals(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping only the min and max `log_id` per block and file, which is all the index needs."""
    group_columns = events.drop("log_id").columns
    log_id_bounds = array_distinct(array(F.min("log_id"), F.max("log_id"))).alias(
        "ends"
    )
    return (
        events.groupBy(group_columns)
        .agg(log_id_bounds)
        .select(*group_columns, explode("ends").alias("log_id"))
    )


def _merge_pending_blocks(stored: DataFrame, examined: DataFrame) -> DataFrame:
    columns = StructType.fromDDL(_BLOCK_SCHEMA).names
    unaffected_blocks = stored.join(
        examined.select("fetch_id"), "fetch_id", "left_anti"
    )
    return unaffected_blocks.select(columns).union(
        examined.filter("NOT is_ready").select(columns)
    )


def _to_coverage_rows(requests: DataFrame) -> DataFrame:
    first_partition, last_partition = (
        div(bound, PARTITION_SIZE) for bound in ("block_number", "last_block")
    )
    partition = (
        when(first_partition == last_partition, first_partition)
        .otherwise(_CROSS_BOUNDARY_PARTITION)
        .alias("block_partition")
    )
    return requests.select(
        *ROUND_KEYS, "block_number", "last_block", partition
    ).distinct()


def _compute_metrics(
    new_blocks: DataFrame, published: DataFrame, batch: Batch, publish_ms: int
) -> DataFrame:
    heads = new_blocks.groupBy("chain_id").agg(
        F.max("block_number").alias("highest_landed")
    )
    counts = published.groupBy("chain_id").agg(count("*").alias("blocks_published"))
    return heads.join(counts, "chain_id", "full").select(
        "chain_id",
        "highest_landed",
        or_zero("blocks_published"),
        lit(None if batch.stream == _SWEEP_STREAM else batch.number)
        .cast("bigint")
        .alias("batch_no"),
        lit(publish_ms).cast("bigint").alias("publish_ms"),
    )
