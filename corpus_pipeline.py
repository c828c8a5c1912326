"""Build training batches from raw documents: drop toxic texts, duplicate lines and near duplicates, then mix and pack.

Each stage takes `(spark, docs, sf_dir)`. All but the last preserve the columns of `docs`, including extra ones. The
second stage drops rows with a null `doc_id` and deduplicates by `doc_id`. Null and empty texts pass through the
cleaning stages but are excluded from the mix; a null source is treated as a separate source. No stage truncates long
texts, and ties between documents are broken by the smaller id. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from blockweir.files import HadoopFileSystem
from blockweir.llm.corpus import (
    WORD_PATTERN,
    disable_broadcast,
    deduplicate_by_id,
    read_corpus_table,
    store,
    unique_column_name,
)
from blockweir.llm.jaccard import components_over_versions
from blockweir.llm.line_dedup import deduplicate_lines, restore_original_lines
from blockweir.llm.mixing import apply_mix
from blockweir.llm.queries import (
    is_held_out,
    build_training_batches,
    build_training_mix,
)
from blockweir.llm.toxicity import drop_toxic, fit_toxicity
from blockweir.sources.tables import table_path
from blockweir.workspace import temporary_steps


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a toxicity score below 0.7, using models fitted on the `labels` that are not held out."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, fit_toxicity(docs, train_labels), threshold=0.7)


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within one word edit of an earlier line, and drop documents that lose all their words."""
    removed_count_column = unique_column_name(docs, "n_lines_removed")
    return (
        deduplicate_lines(docs, count_column=removed_count_column)
        .filter((col(removed_count_column) == 0) | col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars",
            when(col(removed_count_column) > 0, length("text")).otherwise(
                col("n_chars")
            ),
        )
        .drop(removed_count_column)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component at a Jaccard similarity of at least 0.75.

    Line deduplication reduces a near duplicate to its differing lines, which no longer resemble the other copies.
    Documents are therefore compared on both their current text and, if present, their original text in `documents`.
    """
    versions = [docs]
    source_path = table_path(sf_dir, "documents")
    if HadoopFileSystem(spark, source_path).exists(source_path):
        versions.append(
            store(
                restore_original_lines(
                    docs, read_corpus_table(spark, sf_dir, "documents")
                )
            )
        )
    components = components_over_versions(versions, shingle_words=5, percent=75)
    duplicate_ids = components.filter("doc_id <> component_id").select("doc_id")
    return disable_broadcast(deduplicate_by_id(docs)).join(
        duplicate_ids, "doc_id", "left_anti"
    )


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the training mix. Copies keep the original id."""
    return apply_mix(docs, build_training_mix(docs))


def packed_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document copy to a training batch and slot."""
    return build_training_batches(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("jaccard_join", without_near_duplicates),
    ("mixing", mixed_by_source),
    ("packing", packed_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_steps():
            docs = store(stage(spark, docs, sf_dir), keep=True)
    return docs
