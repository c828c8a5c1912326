"""Exact deduplication against a persistent index of text digests, using only built-in DataFrame functions."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, percentile_approx, sha2, unhex

from blockweir.files import HadoopFileSystem
from blockweir.llm.corpus import deduplicate_by_id, store, text_or_empty
from blockweir.operators.keyed import join_lookup
from blockweir.workspace import task_count


class DigestIndex:
    """Persistent index from the SHA-256 `digest` of each ingested text to the `keep_id` of its canonical document.

    The index is a Parquet table bucketed and sorted by digest, so a sort-merge join shuffles only the incoming side.
    `buckets` applies only at creation; later sessions reopen the index by path. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        fs = HadoopFileSystem(spark, path)
        metadata_path = f"{fs.root}/buckets.txt"
        data_path = f"{fs.root}/digests"
        if not fs.exists(metadata_path):
            fs.make_folder(data_path)
            fs.create_text(metadata_path, str(buckets or task_count(spark)))
        self.buckets = int(fs.read_text(metadata_path))
        self._table = (
            f"digest_index_{hashlib.sha256(fs.root.encode()).hexdigest()[:24]}"
        )
        location = data_path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
        )

    def read(self) -> DataFrame:
        """Read all entries, including those added by other sessions."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, entries: DataFrame) -> DataFrame:
        """Return the entries whose `digest` is not in the index."""
        return self.join(entries, "left_anti")

    def join(self, entries: DataFrame, how: str) -> DataFrame:
        """Sort-merge join rows with distinct digests against the index, without shuffling the index."""
        return entries.repartition(self.buckets, "digest").join(
            self.read().hint("merge"), "digest", how
        )

    def admit(self, digests: DataFrame) -> None:
        """Append the new digests from (`doc_id`, `digest`) rows, each with its largest id, as one file per bucket.

        Appended rows are never updated, so an interrupted append can be completed by retrying it.
        """
        # Materialize so the optimizer cannot push the anti-join below the aggregation and shuffle every row of a hot key.
        entries = store(digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id")))
        store(self.unseen(entries)).repartition(
            self.buckets, "digest"
        ).write.insertInto(self._table)

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to a new `path` with one file per bucket. Pass `buckets` to change the bucket count.

        Every load adds a file to each bucket, so switch to a compacted copy periodically. Retrying completes an
        interrupted compaction.
        """
        new_index = DigestIndex(self._spark, path, buckets or self.buckets)
        new_index.admit(self.read().withColumnRenamed("keep_id", "doc_id"))
        return new_index


def deduplicate(docs: DataFrame, index: DigestIndex, loads: int = 1) -> DataFrame:
    """Add documents to the index and map each one to the canonical document with the same text.

    Returns `doc_id`, `keep_id`, `group_size` (documents in this call with that text), `kept` and `text_sha256`.
    An already indexed text retains its `keep_id`; otherwise the largest id is kept. The call is idempotent.
    A backlog can be ingested in several `loads`, highest ids first, so that an interrupted run keeps its progress;
    the number of loads does not affect the result.

    Texts of any length are compared byte for byte, and null equals the empty string. Rows with a null id are dropped
    and duplicate ids count once (`deduplicate_by_id`). Other columns are ignored. Empty input returns an empty result.
    """
    digests = store(
        deduplicate_by_id(docs).select(
            "doc_id", unhex(sha2(text_or_empty(), 256)).alias("digest")
        )
    )
    pending = digests
    for bound in _compute_load_bounds(digests, loads):
        index.admit(pending.filter(col("doc_id") > bound))
        pending = digests.filter(col("doc_id") <= bound)
    index.admit(pending)

    groups = index.join(
        digests.groupBy("digest").agg(count("*").alias("group_size")), "inner"
    )
    return join_lookup(digests, groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _compute_load_bounds(digests: DataFrame, loads: int) -> list[int]:
    """Return descending `doc_id` boundaries that split the documents into roughly equal loads."""
    if loads < 2:
        return []
    quantiles = [i / loads for i in range(loads - 1, 0, -1)]
    return digests.agg(percentile_approx("doc_id", quantiles)).first()[0] or []
