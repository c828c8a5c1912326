"""Incrementally update existing tables with newly fetched blocks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, nullif, when

from blockweir.blocks.assemble import encode_selected_blocks
from blockweir.blocks.selection import (
    BLOCK_NUMBER_KEYS,
    get_canonical_rows,
    get_current_blocks,
)
from blockweir.functions.common import block_partition, lowercase_columns
from blockweir.operators.running import with_row_numbers
from blockweir.sinks.block_table import BlockTable
from blockweir.sinks.table import Table
from blockweir.workspace import materialize, temporary_steps


@temporary_steps()
def append_changed_blocks(
    table: BlockTable, raw_blocks: DataFrame, raw_logs: DataFrame
) -> None:
    """Append, in one commit, the current blocks that are missing from the table or differ from its canonical version."""
    changed_blocks = (
        get_current_blocks(raw_blocks, *lowercase_columns("block_hash"))
        .join(
            get_canonical_rows(table.read(), *lowercase_columns("hash")),
            BLOCK_NUMBER_KEYS,
            "left",
        )
        .filter("hash IS DISTINCT FROM block_hash")
    )
    selected_blocks = with_row_numbers(changed_blocks, BLOCK_NUMBER_KEYS, "position")
    if not selected_blocks.isEmpty():
        table.publish(encode_selected_blocks(selected_blocks, raw_blocks, raw_logs))


class CanonicalTable(Table):
    """Canonical block hashes, one row per chain and block number, so readers do not need to resolve versions."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "chain_id bigint, block_number bigint, hash string, parent_hash string, block_partition bigint"
        super().__init__(spark, path, "block_partition", ["block_number"], schema)

    def rebuild(self, published: DataFrame) -> None:
        """Overwrite this table with the canonical rows of a block table."""
        canonical_rows = get_canonical_rows(
            published, *lowercase_columns("hash", "parent_hash"), block_partition()
        )
        self.replace(canonical_rows.drop("publish_seq"))

    def merge_fetched(self, raw_blocks: DataFrame) -> DataFrame:
        """Upsert the current blocks in one commit, rewriting only the partitions that change.

        Returns each block's `action` (INSERTED, UPDATED or UNCHANGED) and, if updated, its `replaced_hash`.
        """
        target = self.read()
        source = get_current_blocks(
            raw_blocks,
            lower("block_hash").alias("hash"),
            *lowercase_columns("parent_hash")
        )
        old_hash = col("old_hash")
        action = (
            when(old_hash.isNull(), "INSERTED")
            .when(old_hash != col("hash"), "UPDATED")
            .otherwise("UNCHANGED")
        )
        merge_actions = materialize(
            source.join(
                target.selectExpr(*BLOCK_NUMBER_KEYS, "hash AS old_hash"),
                BLOCK_NUMBER_KEYS,
                "left",
            ).select(
                "*",
                block_partition(),
                action.alias("action"),
                nullif(old_hash, "hash").alias("replaced_hash"),
            )
        )
        self.upsert(
            merge_actions.filter("action <> 'UNCHANGED'").select(target.columns),
            BLOCK_NUMBER_KEYS,
        )
        return merge_actions.select(*BLOCK_NUMBER_KEYS, "action", "replaced_hash")
