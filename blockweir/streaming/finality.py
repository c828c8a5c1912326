"""Emit each block only once it reaches finality depth, for consumers that cannot roll back after a reorg."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, try_add
from pyspark.sql.streaming import StreamingQuery

from blockweir.chain.canonical import FINALITY_DEPTH
from blockweir.functions.common import block_partition, job_size_setting
from blockweir.operators.crossings import find_next_crossing
from blockweir.operators.keyed import join_lookup, latest
from blockweir.sinks.table import Batch, Table
from blockweir.streaming.runner import run_batches
from blockweir.workspace import materialize

_BLOCK_KEYS = ["job_id", "block_number"]
_INPUT_COLUMNS = [*_BLOCK_KEYS, "publish_seq", "hash", "parent_hash"]
_PENDING_SCHEMA = "job_id bigint, block_number bigint, publish_seq bigint, hash string, parent_hash string"
_FINAL_SCHEMA = f"{_PENDING_SCHEMA}, finalized_by_seq bigint, block_partition bigint"
_REWRITE_SCHEMA = "job_id bigint, block_number bigint, publish_seq bigint, hash string, final_hash string"


def with_finalized_by_seq(published: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add `finalized_by_seq`: the `publish_seq` of the job's first later row at least `reorg_threshold` blocks higher."""
    depths = jobs.select("job_id", job_size_setting("reorg_threshold").alias("depth"))
    blocks = materialize(
        join_lookup(published, depths, "job_id").fillna(FINALITY_DEPTH, "depth")
    )
    finality_height = try_add("block_number", "depth")
    crossings = find_next_crossing(
        blocks,
        blocks,
        ["job_id"],
        "publish_seq",
        "block_number",
        finality_height,
        rising=True,
    )
    return crossings.selectExpr(*published.columns, "reached_at AS finalized_by_seq")


class FinalBlocks:
    """Appends exactly one row per job and block number to the `final` table under `folder`: the first version finalized.

    Later rows with a different hash are recorded in the `rewrites` table. Each job's rows must be ordered across
    batches: a row must not arrive in an earlier batch than its predecessors.

    Only pending block numbers are kept as state between batches. Previously emitted numbers are detected by reading
    only the output partitions that the batch affects.
    """

    def __init__(self, spark: SparkSession, folder: str, jobs: DataFrame):
        self.folder = folder
        self.jobs = jobs
        self.final = Table(
            spark, f"{folder}/final", "block_partition", _BLOCK_KEYS, _FINAL_SCHEMA
        )
        self.rewrites = Table(spark, f"{folder}/rewrites", schema=_REWRITE_SCHEMA)
        self.waiting = Table(spark, f"{folder}/waiting", schema=_PENDING_SCHEMA)

    def start(
        self, published: DataFrame | Table, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over a stream of published rows or a block table."""
        tables = [self.final, self.rewrites, self.waiting]
        return run_batches(
            published, self._release, f"{self.folder}/progress", every, tables
        )

    def _release(self, new_blocks: DataFrame, batch: Batch) -> None:
        candidates = self.waiting.read().unionByName(new_blocks.select(_INPUT_COLUMNS))
        blocks = materialize(
            with_finalized_by_seq(candidates, self.jobs).select("*", block_partition())
        )
        partitions = self.final.partitions_of(blocks)

        finalization_rank = struct(-col("finalized_by_seq"), "publish_seq")
        finalized_blocks = blocks.filter("finalized_by_seq IS NOT NULL").withColumn(
            "rank", finalization_rank
        )
        blocks_to_emit = latest(finalized_blocks, _BLOCK_KEYS, "rank").drop("rank")
        self.final.append(
            blocks_to_emit.join(self.final.read(partitions), _BLOCK_KEYS, "left_anti"),
            batch,
        )

        final_hashes = self.final.read(partitions).selectExpr(
            *_BLOCK_KEYS, "hash AS final_hash", "finalized_by_seq AS final_since"
        )
        rewrites = join_lookup(new_blocks, final_hashes, _BLOCK_KEYS).filter(
            "publish_seq > final_since AND hash <> final_hash"
        )
        self.rewrites.append(
            rewrites.select(*_BLOCK_KEYS, "publish_seq", "hash", "final_hash"), batch
        )

        self.waiting.replace(
            latest(
                blocks.filter("finalized_by_seq IS NULL").select(_INPUT_COLUMNS),
                _BLOCK_KEYS,
                "publish_seq",
            ),
            batch,
        )
