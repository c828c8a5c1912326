"""Export the block table as plain partitioned Parquet for tools that cannot read its commit log."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from blockweir.files import HadoopFileSystem
from blockweir.sinks.block_table import BLOCK_TABLE_SCHEMA, BlockTable
from blockweir.workspace import materialize, temporary_steps

PARTITION_COLUMNS = ["chain_id", "block_partition"]


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read all rows of a snapshot folder as plain Parquet."""
    return spark.read.schema(BLOCK_TABLE_SCHEMA).parquet(folder)


@temporary_steps()
def export_snapshot(table: BlockTable, folder: str) -> None:
    """Sync `folder` to the table's current commit, as LZ4 Parquet partitioned by `chain_id` and `block_partition`.

    The table is append-only, so exports are incremental and never rewrite files. Missing rows are staged next to the
    folder and moved in once existing plus staged row counts match the table in every partition. The initial export is
    atomic. An interrupted incremental export leaves existing rows readable without duplicates, and the next run
    completes it. Raises RuntimeError without modifying the folder if it contains rows that are not in the table.
    """
    spark = table.spark
    fs = HadoopFileSystem(table.spark, folder)
    committed = table.read()
    exported, missing = committed.limit(0), committed
    if fs.exists(fs.root):
        exported = read_snapshot(spark, fs.root)
        keys = committed.select("publish_seq", "block_partition")
        missing_keys = materialize(
            keys.join(exported.select("publish_seq"), "publish_seq", "left_anti")
        )
        candidates = committed.filter(
            committed.block_partition.isin(table.partitions_of(missing_keys))
        )
        missing = candidates.join(
            missing_keys.select("publish_seq"), "publish_seq", "left_semi"
        )

    staging_path = f"{fs.root}.staging-{uuid.uuid4().hex}"
    ordered = missing.hint("rebalance", *PARTITION_COLUMNS).sortWithinPartitions(
        *PARTITION_COLUMNS, *table.sort_by
    )
    ordered.write.parquet(
        staging_path, partitionBy=PARTITION_COLUMNS, compression="lz4_raw"
    )
    fs.note_made(staging_path)
    try:
        _check_counts(
            committed, exported.unionByName(read_snapshot(spark, staging_path))
        )
        _move_folder_contents(fs, staging_path, fs.root)
    finally:
        fs.remove_if_made(staging_path)


def _check_counts(expected: DataFrame, actual: DataFrame) -> None:
    signed = expected.selectExpr(*PARTITION_COLUMNS, "1 AS sign").union(
        actual.selectExpr(*PARTITION_COLUMNS, "-1 AS sign")
    )
    if (
        mismatch := signed.groupBy(*PARTITION_COLUMNS)
        .sum("sign")
        .filter("`sum(sign)` <> 0")
        .first()
    ):
        raise RuntimeError(
            f"the snapshot would differ from the table in chain {mismatch[0]}, partition {mismatch[1]}"
        )


def _move_folder_contents(fs: HadoopFileSystem, source: str, target: str) -> None:
    """Recursively move `source` into `target`, using a single rename wherever the target path does not exist."""
    if not fs.exists(target):
        fs.move(source, target)
        return
    for name in fs.names(source):
        _move_folder_contents(fs, f"{source}/{name}", f"{target}/{name}")
