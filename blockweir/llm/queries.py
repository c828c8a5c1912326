"""Corpus queries that run each operator with its production settings on a directory of input tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    greatest,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    transform,
    trim,
)

from blockweir.llm.byte_pairs import BytePairCodec, decode_documents, encode_documents
from blockweir.llm.conversations import repair_conversations
from blockweir.llm.corpus import read_corpus_table, store, text_or_empty
from blockweir.llm.exact_dedup import DigestIndex, deduplicate
from blockweir.llm.jaccard import jaccard_components
from blockweir.llm.length_buckets import pack_batches
from blockweir.llm.licenses import Template, load_templates, scan_licenses
from blockweir.llm.line_dedup import deduplicate_lines
from blockweir.llm.mixing import mix_sources, repeating_weights
from blockweir.llm.substring_dedup import remove_duplicate_substrings
from blockweir.llm.token_files import read_token_files, write_token_files
from blockweir.llm.tokenizing import TextEncoder
from blockweir.llm.toxicity import fit_toxicity, score_toxicity
from blockweir.llm.vector_search import PivotIndex, quantize
from blockweir.llm.whitening import fit_whitening, identity_error
from blockweir.workspace import new_folder

END_ID = 2

# Name-only templates, so that a document is labeled even when it has no full license notice.
LICENSE_NAMES = [
    Template("mit-name", "mit", "mit license"),
    Template("apache-name", "apache", "apache license"),
    Template("gpl-name", "gpl", "general public license"),
]


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the corpus tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def corpus_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TextEncoder:
    """Create the encoder used to tokenize the corpus."""
    return TextEncoder(spark, tokenizer_path(tokenizer_dir), by_word=True)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the holdout set, the third of documents whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with weights cycling through 5, 2, 1. A document's upsampling probability scales with the inverse
    square root of its size, so that a few very long documents do not exhaust their source's quota.
    """
    return mix_sources(
        docs,
        repeating_weights([5, 2, 1]),
        max_copies=3,
        importance=lambda size: F.pow(size, -0.5),
    )


def build_training_batches(docs: DataFrame) -> DataFrame:
    """Pack documents into batches by token count, including one end-of-document token each."""
    n_tokens = corpus_encoder(docs.sparkSession).count() + 1
    return pack_batches(docs.select("doc_id", n_tokens.alias("n_tokens")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id with identical text, using a new digest index."""
    index = DigestIndex(spark, new_folder(spark, "digest-index"))
    return deduplicate(_read_documents(spark, data_dir), index, loads=2)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return jaccard_components(
        _read_documents(spark, data_dir), shingle_words=5, percent=75
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's name-only (base) matches and license labels; `score` is the fraction of words matched."""
    scanned = scan_licenses(
        _read_documents(spark, data_dir), LICENSE_NAMES + load_templates()
    )
    name_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(
            [template.name for template in LICENSE_NAMES]
        ),
    )

    def format_labels(matches_col: str) -> Column:
        return array_join(array_sort(array_distinct(f"{matches_col}.label")), ",")

    return scanned.withColumn("base", name_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        (col("n_covered") / greatest("n_words", lit(1))).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with models trained without the holdout labels."""
    docs = _read_documents(spark, data_dir)
    held_out = is_held_out()
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model, threshold=0.7).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 100, find the top 10 other vectors by integer inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    query_vectors = vectors.filter("vec_id % 100 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    return PivotIndex.build(vectors).search(query_vectors, k=10, exclude_own_id=True)


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each chunk of each document to a training batch."""
    return build_training_batches(_read_documents(spark, data_dir))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's offset, length and checksum."""
    output_dir = new_folder(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir), output_dir, corpus_encoder(spark), END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within a word-level edit distance of one from an earlier line."""
    return deduplicate_lines(_read_documents(spark, data_dir).select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contribution to the training mix, in words."""
    return build_training_mix(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ words found in an earlier document; return word counts and a hash of the remaining words."""
    deduplicated = remove_duplicate_substrings(
        _read_documents(spark, data_dir).select("doc_id", "text"), min_words=50
    )
    normalized_text = trim(
        regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's format violations and the minimum-cost edits that make it a valid chat."""
    return repair_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    ).summary()


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with hashes of its token ids and of the decoded text."""
    codec = BytePairCodec(spark, tokenizer_path())
    decoded = decode_documents(
        encode_documents(_read_documents(spark, data_dir), codec), codec
    )
    return store(
        decoded.select(
            "doc_id",
            F.size("token_ids").cast("bigint").alias("n_tokens"),
            sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
                "ids_sha256"
            ),
            sha2("text", 256).alias("decoded_sha256"),
        )
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding in steps of 1/64, add a large offset, and return its top 32 whitened components.

    `deviation` is null when it overflows a bigint; `wide_deviation` still holds the value in that case.
    """
    quantized = transform(
        quantize("embedding", scale=64), lambda x: x.cast("bigint") + 1_000_000
    )
    vectors = store(
        read_corpus_table(spark, data_dir, "embeddings").select(
            "vec_id", quantized.alias("vector")
        )
    )
    model = fit_whitening(vectors, components=32)
    deviation = model.centre.scaled_deviation("vector").alias("deviation")
    whitened = store(model.apply(vectors).select("vec_id", deviation, "whitened"))
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.centre.count).cast("bigint").alias("n"),
        col("deviation").try_cast("bigint").alias("deviation"),
        "whitened",
        lit(model.explained()).cast("array<double>")[col("place")].alias("explained"),
        lit(identity_error(whitened)).alias("identity_error"),
        col("deviation").alias("wide_deviation"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
