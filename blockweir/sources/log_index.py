"""Index for looking up the landed logs of given blocks without a full scan."""

from collections.abc import Iterable
from heapq import nlargest
from itertools import accumulate, batched, chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, xxhash64
from pyspark.sql.types import StructType

from blockweir.files import literal_path
from blockweir.functions.quantities import div
from blockweir.sinks.table import Batch, Commit, StagedWrite, Table
from blockweir.sources.tables import SCHEMAS
from blockweir.workspace import materialize, create_empty_df

# Maximum number of keys pushed down to an index scan. Index files are sorted, so all other pages are skipped.
PUSHED_KEYS_LIMIT = 256

# Maximum number of id spans pushed down when reading landed files. Row groups and pages between spans are skipped.
PUSHED_SPANS_LIMIT = 32

BLOCKS_PER_INDEX_PARTITION = 8192

_OPEN_PARTITION = -1
_LOCATION_KEYS = ["block_key", "shelf"]


def block_key() -> Column:
    """Hash a row's chain id and block hash into a lookup key. A collision only costs an unnecessary read."""
    return xxhash64("chain_id", lower("block_hash")).alias("block_key")


def shelf(block_number: Column | str = "block_number") -> Column:
    """Return the index partition (`shelf`) for a block number."""
    return div(block_number, BLOCKS_PER_INDEX_PARTITION).alias("shelf")


def with_source_file(df: DataFrame) -> DataFrame:
    """Add each row's source path as `file`. `df` must be read directly from files or from a file stream."""
    return df.withColumn("file", col("_metadata.file_path"))


def lookup_by_block_key(index: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the rows that match `blocks` from an index whose files are sorted by `block_key`."""
    keys = blocks.select(block_key()).distinct()
    collected_keys = [key for (key,) in keys.limit(PUSHED_KEYS_LIMIT + 1).collect()]
    if len(collected_keys) <= PUSHED_KEYS_LIMIT:
        return index.filter(col("block_key").isin(collected_keys))
    return index.join(keys, "block_key", "left_semi")


def read_file_ranges(
    file_ranges: DataFrame, schema: StructType | str, id_column: str
) -> DataFrame:
    """Read the landed rows in `file_ranges`, each given by a `file`, `first_id` and `last_id`.

    May return a superset of those rows. Collects one row per file, which is no more than any scan has to list.
    """
    spark = file_ranges.sparkSession
    files = (
        file_ranges.groupBy("file").agg(F.min("first_id"), F.max("last_id")).collect()
    )
    if not files:
        return create_empty_df(spark, schema)
    paths, first_ids, last_ids = zip(*files)
    rows = spark.read.schema(schema).parquet(*map(literal_path, paths))
    spans = coalesce_spans(zip(first_ids, last_ids), PUSHED_SPANS_LIMIT)
    return rows.filter(
        " OR ".join(
            f"({id_column} >= {low}L AND {id_column} <= {high}L)" for low, high in spans
        )
    )


def coalesce_spans(
    spans: Iterable[tuple[int, int]], max_spans: int
) -> list[tuple[int, int]]:
    """Merge one or more inclusive spans into at most `max_spans` covering spans, split at the widest gaps."""
    lows, highs = zip(*sorted(spans))
    running_max = list(accumulate(highs, max))
    gaps = [(end, low) for end, low in zip(running_max, lows[1:]) if low > end + 1]
    widest_gaps = sorted(nlargest(max_spans - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    return list(
        batched([lows[0], *chain.from_iterable(widest_gaps), running_max[-1]], 2)
    )


class LogIndex(Table):
    """Maps each chain and block hash to the landed files that contain its logs. The logs themselves are never moved.

    A log may have the wrong block number or arrive hours late, so neither its number nor its time can determine the
    partition (`shelf`) of its entry. An entry stays in the open partition until its block is seen, then moves to the
    partition for that block's number. A lookup reads only the open partition and those of the requested blocks, so its
    cost does not grow with the chain's history. This assumes that each hash has one block number: a lookup for a corrupt
    block that reuses an old hash at a distant number misses the entries that have already moved.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "block_key bigint, file string, first_id bigint, last_id bigint, shelf bigint"
        super().__init__(spark, path, "shelf", ["block_key"], schema)
        self.numbers = Table(
            spark, f"{path}/numbers", schema="block_key bigint, shelf bigint"
        )

    def add(self, logs: DataFrame, batch: Batch | None = None) -> None:
        """Index newly landed logs, and move the open entries of recorded blocks to their partitions.

        `logs` must have the `file` column added by `with_source_file`.
        """
        base_commit = self.head()
        numbers_commit = self.numbers.head()
        if base_commit.includes(batch):
            return
        grouped = logs.filter("block_hash IS NOT NULL").groupBy(block_key(), "file")
        entries = grouped.agg(
            F.min("log_id").alias("first_id"), F.max("log_id").alias("last_id")
        )
        if not numbers_commit.folders:
            self.append(_with_open_partition(entries), batch)
            return
        self._replace_open(
            base_commit,
            self.read([_OPEN_PARTITION]).unionByName(_with_open_partition(entries)),
            self.numbers.read(),
            batch,
        )
        self.numbers.commit(
            numbers_commit,
            "replace",
            StagedWrite(numbers_commit.schema, []),
            numbers_commit.folders,
        )

    def note_numbers(self, blocks: DataFrame) -> None:
        """Record the target partitions of `blocks`. Their entries are moved by the next call to `add`."""
        self.numbers.append(blocks.select(block_key(), shelf()))

    def note_claims(self, logs: DataFrame) -> None:
        """Record the partition for each log's bigint `block_number`, if its block already has an entry there.

        Such a block may never be looked up again, which would leave its late logs in the open partition indefinitely.
        """
        if self.folders([_OPEN_PARTITION]) != self.folders():
            candidates = materialize(
                logs.select(block_key(), shelf()).filter("shelf >= 0").distinct()
            )
            self.numbers.append(
                candidates.join(
                    self.read(self.partitions_of(candidates)),
                    _LOCATION_KEYS,
                    "left_semi",
                )
            )

    def shelve(self, assignments: DataFrame) -> None:
        """Move open entries to their partitions now. `assignments` map each `block_key` to one or more `shelf` values."""
        self._replace_open(self.head(), self.read([_OPEN_PARTITION]), assignments)

    def reopen_strays(self, assignments: DataFrame) -> DataFrame:
        """Return the `assignments` whose partition is missing an entry for their key.

        The missing entries are added to the open partition if not already there. Unlike a lookup, this scans the whole
        index.
        """
        entries = self.read()
        expected = entries.drop("shelf").join(
            assignments.select(_LOCATION_KEYS).distinct(), "block_key"
        )
        missing = materialize(
            expected.join(entries, entries.columns, "left_anti").select(entries.columns)
        )
        entries_to_reopen = _with_open_partition(missing).subtract(
            self.read([_OPEN_PARTITION])
        )
        if not entries_to_reopen.isEmpty():
            self.append(entries_to_reopen)
        return assignments.join(missing, _LOCATION_KEYS, "left_semi").select(
            assignments.columns
        )

    def logs_of(self, blocks: DataFrame) -> DataFrame:
        """Return a superset of the indexed `raw_logs` rows that match `blocks` on chain and block hash."""
        return read_file_ranges(
            lookup_by_block_key(self.shelves_of(blocks), blocks),
            SCHEMAS["raw_logs"],
            "log_id",
        )

    def shelves_of(self, blocks: DataFrame) -> DataFrame:
        """Read the index partitions needed to look up `blocks`."""
        if self.folders([_OPEN_PARTITION]) == self.folders():
            return self.read()
        return self.read([_OPEN_PARTITION, *self.partitions_of(blocks.select(shelf()))])

    def _replace_open(
        self,
        base_commit: Commit,
        entries: DataFrame,
        assignments: DataFrame,
        batch: Batch | None = None,
    ) -> None:
        reassigned = (
            entries.drop("shelf")
            .join(assignments.select(_LOCATION_KEYS).distinct(), "block_key", "left")
            .fillna(_OPEN_PARTITION, "shelf")
        )
        self.commit(
            base_commit,
            "merge",
            self.stage(reassigned),
            self.folders([_OPEN_PARTITION]),
            batch,
        )


def _with_open_partition(entries: DataFrame) -> DataFrame:
    return entries.withColumn("shelf", lit(_OPEN_PARTITION).cast("bigint"))
