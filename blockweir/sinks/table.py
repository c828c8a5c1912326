"""Parquet tables with atomic commits.

Plain Parquet appends expose files from failed attempts, and an overwrite deletes before it writes. Here each change
is written to its own folder, and a small commit file then records the folders that it adds and retires:

    <path>/data/write=<id>/<partition column>=<value>/part-*.parquet
    <path>/commits/<version>.json

A table supports one writer at a time. A commit fails if a concurrent writer has already committed the same version.
"""

import json
import time
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from blockweir.files import HadoopFileSystem
from blockweir.operators.keyed import latest
from blockweir.session import session_settings
from blockweir.workspace import create_empty_df

# Appends record the full list of live folders at this interval; commits in between store only their delta.
COMMITS_PER_FULL_LIST = 50

# Partitioned write cost scales with file count. Coalescing by size alone would give one task thousands of small files.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

# By default, Spark launches one listing task per folder.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Batch(NamedTuple):
    """Micro-batch identifier used to make writes idempotent."""

    stream: str
    number: int


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. Folder paths are relative to the table's data folder.

    On disk, `folders` is populated only in version `listed_in`; later versions are rebuilt by replaying their appends.
    """

    version: int = -1
    listed_in: int = -1
    operation: str = ""
    committed_at: float = 0.0
    schema: str = ""
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)
    retired: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    properties: dict[str, int] = field(default_factory=dict)

    def includes(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= self.batches.get(batch.stream, -1)

    def next_batch(self, stream: str) -> Batch:
        return Batch(stream, self.batches.get(stream, -1) + 1)


class StagedWrite(NamedTuple):
    """The schema and data folders of a write that may not be committed yet."""

    schema: str
    folders: list[str]


def partition_of(folder: str) -> str:
    """Extract the partition value from a folder name."""
    return folder.rpartition("=")[2]


def _schema_signature(schema: StructType) -> str:
    return ", ".join(
        f"{column.name} {column.dataType.simpleString()}" for column in schema
    )


class Table:
    """A versioned Parquet table at `path`, created on first commit.

    Files are LZ4-compressed and sorted by `sort_by`. An existing table loads its partitioning and schema from the
    commit log; any values passed in must match. A declared `schema` also allows reads before the first commit.
    """

    append_only = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        schema: str | None = None,
    ):
        self.spark = spark
        self.files = HadoopFileSystem(spark, path)
        self.data_folder = f"{self.files.root}/data"
        self.commit_folder = f"{self.files.root}/commits"
        self.sort_by = list(sort_by)
        self._declared = _schema_signature(StructType.fromDDL(schema)) if schema else ""
        self._head = Commit()
        if schema:
            self._check_schema(self._declared)
        self.partition_by = self.head().partition_by if self.exists() else partition_by
        if partition_by not in (None, self.partition_by):
            raise ValueError(
                f"the table at {path} is not partitioned by {partition_by}"
            )

    def commit_path(self, version: int) -> str:
        return f"{self.commit_folder}/{version:020d}.json"

    def versions(self) -> list[int]:
        """List the versions retained in the commit log, oldest first."""
        return [
            int(name.removesuffix(".json"))
            for name in self.files.names(self.commit_folder)
        ]

    def commit_at(self, version: int) -> Commit:
        """Load the commit for `version` and resolve its full list of live folders."""
        commit = Commit(
            **{"listed_in": version}
            | json.loads(self.files.read_text(self.commit_path(version)))
        )
        if commit.listed_in == version:
            return commit
        previous = (
            self._head
            if self._head.version == version - 1
            else self.commit_at(version - 1)
        )
        return replace(commit, folders=sorted([*previous.folders, *commit.added]))

    def head(self) -> Commit:
        """Return the latest commit, or an empty commit with version -1 if the table does not exist."""
        cached_path, next_path = (
            self.commit_path(self._head.version + offset) for offset in (0, 1)
        )
        if self.files.exists(next_path) or not self.files.exists(cached_path):
            versions = self.versions()
            self._head = self.commit_at(versions[-1]) if versions else Commit()
        return self._head

    def exists(self) -> bool:
        return self.head().version >= 0

    def partitions(self) -> list[str]:
        """List the values of all non-empty partitions."""
        return sorted(set(map(partition_of, self.head().folders)))

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values in `df`."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def folders(self, partitions: Collection | None = None) -> list[str]:
        """List the live folders, optionally filtered to the given partitions."""
        requested = None if partitions is None else set(map(str, partitions))
        return [
            folder
            for folder in self.head().folders
            if requested is None or partition_of(folder) in requested
        ]

    def folders_of(self, write_dir: str) -> list[str]:
        """List the folders produced by a single write."""
        if not self.partition_by:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in self.files.names(f"{self.data_folder}/{write_dir}")
        ]

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the latest committed version. If `partitions` is given, all others are pruned before file listing."""
        schema = self.head().schema or self._declared
        if not schema:
            raise FileNotFoundError(f"no table at {self.files.root}")
        return self.scan(StagedWrite(schema, self.folders(partitions)))

    def scan(self, staged: StagedWrite) -> DataFrame:
        """Read the given folders, whether or not they are committed."""
        if not staged.folders:
            return create_empty_df(self.spark, staged.schema)
        schema = StructType.fromDDL(staged.schema)
        reader = self.spark.read.schema(f"{staged.schema}, write string").option(
            "basePath", self.data_folder
        )
        with session_settings(
            self.spark,
            {_LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)},
        ):
            return reader.parquet(
                *(f"{self.data_folder}/{folder}" for folder in staged.folders)
            ).select(schema.names)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append `df` to the table, unless `batch` is already committed."""
        base = self.head()
        if not base.includes(batch):
            self.commit(base, "append", self.stage(df), batch=batch)

    def replace(
        self, df: DataFrame, batch: Batch | None = None, rebalance: bool = True
    ) -> None:
        """Overwrite the table with `df`, unless `batch` is already committed."""
        self._refuse_if_append_only()
        base = self.head()
        if not base.includes(batch):
            self.commit(base, "replace", self.stage(df, rebalance), base.folders, batch)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the partitions present in `df` with `merge_fn(existing, df)`, leaving the others unchanged."""
        self._refuse_if_append_only()
        base = self.head()
        if base.includes(batch):
            return
        affected_partitions = (
            self.partitions_of(df) if self.partition_by and base.folders else None
        )
        existing = self.read(affected_partitions) if base.schema else df.limit(0)
        self.commit(
            base,
            "merge",
            self.stage(merge_fn(existing, df)),
            self.folders(affected_partitions),
            batch,
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch: Batch | None = None
    ) -> None:
        """Upsert `df` on `keys`, replacing matching rows and inserting the rest."""

        def apply_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
            combined = existing.withColumn("_new", lit(False)).unionByName(
                updates.withColumn("_new", lit(True))
            )
            return latest(combined, keys, "_new").drop("_new")

        self.merge(df, apply_updates, batch)

    def stage(self, df: DataFrame, rebalance: bool = True) -> StagedWrite:
        """Write `df` to a new folder that is not visible to readers until committed.

        Rebalancing coalesces each partition into a few files, splits large partitions across tasks, and distributes
        small ones across all cores.
        """
        schema = _schema_signature(df.schema)
        self._check_schema(schema)
        partition_cols = [self.partition_by] if self.partition_by else []
        if partition_cols and rebalance:
            df = df.hint("rebalance", *partition_cols)
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        write_dir = f"write={uuid.uuid4().hex}"
        with session_settings(
            df.sparkSession,
            _PARALLEL_WRITE_SETTINGS if partition_cols and rebalance else {},
        ):
            self._writer(df).parquet(
                f"{self.data_folder}/{write_dir}",
                partitionBy=partition_cols,
                compression="lz4_raw",
            )
        folders = self.folders_of(write_dir)
        self.files.note_made(
            *(f"{self.data_folder}/{folder}" for folder in [write_dir, *folders])
        )
        if not folders:
            self.files.remove_if_made(f"{self.data_folder}/{write_dir}")
        return StagedWrite(schema, folders)

    def commit(
        self,
        base: Commit,
        operation: str,
        staged: StagedWrite,
        retired: Collection[str] = (),
        batch: Batch | None = None,
        **properties: int,
    ) -> None:
        """Commit a new version on top of `base` that adds the staged folders and removes the retired ones."""
        version = base.version + 1
        folders = sorted({*base.folders, *staged.folders} - {*retired})
        needs_full_list = (
            bool(retired)
            or not base.folders
            or version - base.listed_in >= COMMITS_PER_FULL_LIST
        )
        commit = Commit(
            version=version,
            listed_in=version if needs_full_list else base.listed_in,
            operation=operation,
            committed_at=time.time(),
            schema=staged.schema,
            partition_by=self.partition_by,
            folders=folders,
            added=staged.folders,
            retired=list(retired),
            batches=base.batches | (dict([batch]) if batch else {}),
            properties=base.properties | properties,
        )
        log_entry = commit if needs_full_list else replace(commit, folders=[])
        self.files.create_text(self.commit_path(version), json.dumps(asdict(log_entry)))
        self._head = commit

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _check_schema(self, schema: str) -> None:
        expected = self.head().schema or self._declared
        if expected and schema != expected:
            raise ValueError(
                f"the table at {self.files.root} has the schema ({expected}), not ({schema})"
            )

    def _refuse_if_append_only(self) -> None:
        if self.append_only:
            raise PermissionError(f"the table at {self.files.root} is append-only")
