"""Corpus table schemas and helpers shared by all document operators."""

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    regexp_count,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from blockweir.operators.keyed import join_lookup
from blockweir.session import session_settings
from blockweir.sources.tables import table_path
from blockweir.workspace import materialize, new_intermediate_path, task_count

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BYTES_PER_BUCKET = 64 << 20

# Target number of rows per key and salt value (lane) in a salted join. They share one replica of the wide row.
ROWS_PER_LANE = 256


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from `data_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, cast to bigint, and `text`."""
    return docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def word_count() -> Column:
    """Count the words in `text`, splitting on ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and keep the row with the greatest text for each id.
    Only the ids are shuffled unless there are duplicates."""
    valid_docs = docs.filter(col("doc_id").isNotNull())
    row_count, distinct_id_count = valid_docs.agg(
        count("*"), count_distinct("doc_id")
    ).first()
    if row_count == distinct_id_count:
        return valid_docs
    return get_first_row_per_key(
        valid_docs, ["doc_id"], [desc("text"), xxhash64(to_json(struct("*")))]
    )


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def bucket_by_id(docs: DataFrame, size_bytes: int) -> DataFrame:
    """Write documents totalling `size_bytes` to a table bucketed by a bigint `doc_id`, using a single shuffle.

    Subsequent joins on `doc_id` shuffle only the other side and never broadcast the text.
    """
    spark = docs.sparkSession
    table_name = f"documents_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(
        max(task_count(spark), size_bytes // BYTES_PER_BUCKET), max_buckets
    )
    partitioned = docs.withColumn("doc_id", col("doc_id").cast("bigint")).repartition(
        num_buckets, "doc_id"
    )
    with materialization_settings(spark):
        partitioned.write.bucketBy(num_buckets, "doc_id").saveAsTable(
            table_name, "parquet", path=new_intermediate_path(spark)
        )
    bucketed = spark.table(table_name)
    # Safe to drop: the DataFrame has already resolved its files and buckets, and an external table's files are retained.
    spark.sql(f"DROP TABLE {table_name}")
    return disable_broadcast(bucketed)


def disable_broadcast(wide: DataFrame) -> DataFrame:
    """Hint a sort-merge join for wide rows that contain texts, sets or sketches.

    Spark estimates their size from the files on disk, where duplicates compress to about 1% of their in-memory size.
    """
    return wide.hint("merge")


def join_wide(
    rows: DataFrame, wide: DataFrame, keys: list[str], deal_by: str
) -> DataFrame:
    """Inner-join materialized narrow rows, which may have skewed keys, with a table of one wide row per key.

    Adaptive query execution (AQE) misses this skew because the rows are small before the join. Each key is therefore
    salted by a hash of `deal_by`, in proportion to its row count, and the wide row is replicated for each salt value.
    """
    salt_counts = rows.groupBy(keys).agg(
        ceil(count("*") / ROWS_PER_LANE).alias("lanes")
    )
    salt = pmod(xxhash64(deal_by), coalesce("lanes", lit(1)))
    salted = join_lookup(rows, salt_counts.filter("lanes > 1"), keys).withColumn(
        "lane", salt
    )
    replicated = salt_counts.join(disable_broadcast(wide), keys).withColumn(
        "lane", expr("explode(sequence(0, lanes - 1))")
    )
    return (
        salted.drop("lanes")
        .join(disable_broadcast(replicated.drop("lanes")), [*keys, "lane"])
        .drop("lane")
    )


def get_first_row_per_key(
    rows: DataFrame, keys: list[Column | str], order_by: list[Column | str]
) -> DataFrame:
    """Return the first row per key according to `order_by`. A hot key shuffles only one row per input task."""
    rank_col = unique_column_name(rows, "place")
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) == 1).drop(rank_col)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def store(rows: DataFrame, keep: bool = False) -> DataFrame:
    """Materialize an intermediate result to shared storage and read it back, releasing upstream shuffle files."""
    with materialization_settings(rows.sparkSession):
        return materialize(rows, keep=keep)


def materialization_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies the Spark settings for writing intermediate results."""
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": "zstd",
        # Tasks process a few megabytes of text at a time; larger batches only waste off-heap memory.
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    }
    return session_settings(spark, settings)
