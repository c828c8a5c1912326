"""Table maintenance: small-file compaction and expiration of old commits and unreferenced data files."""

import time
from datetime import timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    format_string,
    isnull,
    lit,
    regexp_extract,
    when,
    xxhash64,
)

from blockweir.sinks.table import Batch, StagedWrite, Table
from blockweir.workspace import materialize, create_empty_df

TARGET_FILE_BYTES = 256 * 1024 * 1024
HISTORY_RETENTION = timedelta(days=7)
FILE_RETENTION = timedelta(days=2)
MAINTENANCE_INTERVAL_BATCHES = 100

_COMMIT_SCHEMA = (
    "version bigint, listed_in bigint, committed_at double, retired array<string>"
)


def run_periodic_maintenance(batch: Batch, *tables: Table) -> None:
    """Compact and expire `tables` every `MAINTENANCE_INTERVAL_BATCHES` batches. Call after each streaming batch."""
    if (batch.number + 1) % MAINTENANCE_INTERVAL_BATCHES == 0:
        for table in tables:
            compact(table)
            expire(table)


def extract_data_folder(file_path: Column) -> Column:
    """Extract a data file's folder in the format used by commits. Files of an unfinished write map to its root."""
    return regexp_extract(file_path, "^.*/data/(write=[^/]+(?:/[^/=]+=[^/]*)?)/", 1)


def file_statistics(table: Table) -> DataFrame:
    """Return the `partition` string, `files` and `file_bytes` of each live `folder`, based on the file listing."""
    folder = extract_data_folder(col("path"))
    listing = _list_data_files(table, table.folders())
    return listing.groupBy(
        folder.alias("folder"),
        regexp_extract(folder, "/[^=]+=(.*)", 1).alias("partition"),
    ).agg(count("*").alias("files"), F.sum("length").alias("file_bytes"))


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each partition's small files into sorted files of about `target_bytes`.

    Partitions that need multiple files are range-partitioned by the table's sort order so readers can skip files
    using column statistics. After row count and checksum validation, the new files replace the old in one commit.
    """
    base = table.head()
    partitions_to_compact = (
        file_statistics(table)
        .filter(col("file_bytes") < col("files") * (target_bytes / 2))
        .groupBy("partition")
        .agg(
            collect_list("folder").alias("folders"),
            F.sum("files").alias("files"),
            ceil(F.sum("file_bytes") / target_bytes).alias("wanted"),
        )
        .filter("wanted < files")
    )
    # The commit must list the folders it replaces, so their names are collected to the driver in at most two rows.
    compaction_groups = partitions_to_compact.groupBy(
        (col("wanted") > 1).alias("is_cut")
    ).agg(
        flatten(collect_list("folders")).alias("folders"),
        F.sum("wanted").alias("wanted"),
    )
    repartitioned_dfs, replaced_folders = [], []
    for needs_split, folders, num_files in compaction_groups.collect():
        df = table.scan(StagedWrite(base.schema, folders))
        partition_key = table.partition_by or lit(0)
        if needs_split:
            repartitioned_dfs.append(
                df.repartitionByRange(
                    num_files, partition_key, *table.sort_by or [xxhash64(*df.columns)]
                )
            )
        else:
            repartitioned_dfs.append(df.repartition(num_files, partition_key))
        replaced_folders += folders
    if replaced_folders:
        staged = table.stage(
            reduce(DataFrame.union, repartitioned_dfs), rebalance=False
        )
        if _fingerprint(table.scan(staged)) != _fingerprint(
            table.scan(StagedWrite(base.schema, replaced_folders))
        ):
            raise RuntimeError(
                "the compacted files differ from the old ones; the table is left as it was"
            )
        table.commit(base, "compact", staged, replaced_folders)


def expire(
    table: Table,
    now: float | None = None,
    history_retention: timedelta = HISTORY_RETENTION,
    file_retention: timedelta = FILE_RETENTION,
) -> DataFrame:
    """Apply the retention periods as of `now` (epoch seconds) and report on every commit and data folder.

    `path` is relative to the table; `kind` is LIVE, HISTORY (a superseded commit), REPLACED or UNCOMMITTED;
    `action` is KEPT, REMOVED or DUE. The report covers the whole table regardless of writer, but only paths created
    by this `table` instance are deleted, so a wrong table path cannot cause data loss. Expired paths from other
    runs are reported as DUE and left for the storage system's own tools to delete.
    """
    now = time.time() if now is None else now
    root = f"{table.files.root}/"
    owned_paths = _names_to_df(
        table, "path", [path.removeprefix(root) for path in table.files.made()]
    ).withColumn("own", lit(True))
    inventory = _build_inventory(
        table,
        now - history_retention.total_seconds(),
        now - file_retention.total_seconds(),
    )
    action = when(~col("is_due"), "KEPT").when(col("own"), "REMOVED").otherwise("DUE")
    report = materialize(
        inventory.join(owned_paths, "path", "left").select(
            "path", "kind", action.alias("action"), "bytes"
        )
    )

    for (path,) in report.filter("action = 'REMOVED'").select("path").toLocalIterator():
        table.files.remove_if_made(root + path)
        parent_folder = root + path.rpartition("/")[0]
        if parent_folder.startswith(f"{table.data_folder}/") and not table.files.names(
            parent_folder
        ):
            table.files.remove_if_made(parent_folder)
    return report


def _build_inventory(
    table: Table, history_cutoff: float, file_cutoff: float
) -> DataFrame:
    """List every commit and data folder with its `kind` and whether it has expired (`is_due`).

    Uses Spark to list the files and read the commit log.
    """
    head, spark = table.head(), table.spark
    commits = (
        spark.read.schema(_COMMIT_SCHEMA).json(table.commit_folder)
        if table.exists()
        else create_empty_df(spark, _COMMIT_SCHEMA)
    )
    commits = materialize(commits.filter(col("version") <= head.version))

    # Retain the version that was current at the cutoff, along with the commits needed to reconstruct it.
    snapshot_version = coalesce("listed_in", "version")
    min_retained_version = (
        commits.filter(col("committed_at") <= history_cutoff)
        .agg(F.max(snapshot_version))
        .first()[0]
        or 0
    )
    commit_inventory = commits.select(
        format_string("commits/%020d.json", "version").alias("path"),
        when(col("version") >= head.listed_in, "LIVE")
        .otherwise("HISTORY")
        .alias("kind"),
        (col("version") < min_retained_version).alias("is_due"),
    )

    patterns = [
        glob
        for glob in ("*", "*/_temporary/*")
        if table.files.any_match(f"{table.data_folder}/{glob}")
    ]
    files_by_folder = _list_data_files(table, patterns).groupBy(
        extract_data_folder(col("path")).alias("folder")
    )
    replaced_folders = commits.select(
        explode("retired").alias("folder"), col("committed_at").alias("replaced_at")
    )
    live_folders = _names_to_df(table, "folder", head.folders).withColumn(
        "is_live", lit(True)
    )
    folder_inventory = (
        files_by_folder.agg(
            F.max("modificationTime").cast("double").alias("written_at"),
            F.sum("length").alias("bytes"),
        )
        .join(live_folders, "folder", "left")
        .join(replaced_folders, "folder", "left")
        .select(
            concat(lit("data/"), "folder").alias("path"),
            expr(
                "if(is_live, 'LIVE', if(replaced_at IS NULL, 'UNCOMMITTED', 'REPLACED')) AS kind"
            ),
            (
                isnull("is_live")
                & (coalesce("replaced_at", "written_at") <= file_cutoff)
            ).alias("is_due"),
            "bytes",
        )
    )
    return folder_inventory.unionByName(commit_inventory, allowMissingColumns=True)


def _list_data_files(table: Table, folders: list[str]) -> DataFrame:
    """Recursively list the data files in the given table folders without reading their contents."""
    if not folders:
        return create_empty_df(
            table.spark, "path string, modificationTime timestamp, length bigint"
        )
    paths = [f"{table.data_folder}/{folder}" for folder in folders]
    return (
        table.spark.read.format("binaryFile")
        .load(paths, recursiveFileLookup=True)
        .drop("content")
    )


def _names_to_df(table: Table, column: str, names: list[str]) -> DataFrame:
    return table.spark.createDataFrame(pa.table({column: pa.array(names, pa.string())}))


def _fingerprint(df: DataFrame) -> Row:
    return df.agg(
        count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38,0)"))
    ).first()
