"""Toxicity scoring with class-conditional Kneser-Ney language models.

A text's evidence is its per-word log-likelihood ratio between the toxic and non-toxic models, which a logistic function
maps to a probability. The vocabulary has a symbol for each form (word or stem) that discriminates between the classes,
alone or in a bigram. All other words share one out-of-vocabulary (OOV) symbol and are assumed to be distributed alike
in both classes, so they cancel in the ratio instead of masking the few discriminative words with sampling noise.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    log,
    octet_length,
    when,
    xxhash64,
)

from blockweir.llm.corpus import get_first_row_per_key, store
from blockweir.llm.kneser_ney import SYMBOL_BITS, ClassModels
from blockweir.llm.words import (
    NOT_ALPHANUMERIC,
    RollingHash,
    Words,
    distinct,
    mix64,
    ranges,
    text_chunks,
    text_slices,
)

NGRAM_ORDER = 3

_SHARED, _START, _FIRST_FORM = range(3)
_STEM_BYTES = (4, 5, 6, 7, 8)
_MAX_COUNT_PER_TEXT = 4
_MIN_G_STATISTIC = 20.0
_MIN_RATIO = 10.0
_DEDUP_PASSES = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier, serialized with every task. Its n-gram count is at most the training sample's word count."""

    forms: np.ndarray
    models: ClassModels
    slope: float = 0.0
    intercept: float = 0.0

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxic vs. non-toxic log-likelihood ratio, divided by its word count."""
        mean_log_ratios = []
        for chunk in text_slices(texts):
            words = _tokenize(texts[chunk])
            ngrams = _ngrams(words, self.forms)
            unique_idx, inverse = distinct(ngrams)
            non_toxic_logp, toxic_logp = np.log(
                self.models.probabilities(ngrams[unique_idx])
            ).T
            log_ratios = np.bincount(
                _text_indexes(words),
                (toxic_logp - non_toxic_logp)[inverse],
                len(words.counts),
            )
            mean_log_ratios.append(log_ratios / np.maximum(words.counts, 1))
        return np.concatenate(mean_log_ratios)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a whole text is toxic. Null texts and texts without words have zero evidence."""

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    self.slope * _dampen_evidence(self.evidence(texts)) + self.intercept
                )
            )

        return arrow_udf(score, "double")(text)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = 5000
) -> ToxicityModel:
    """Fit a model on the `docs` labelled 0 or 1 in `labels` (`doc_id`, `toxic`). Text is the only feature.

    At most `examples_per_class` documents per class are sampled by id hash, and near-duplicates are removed. Null ids
    and labels are ignored. An id with conflicting labels is treated as toxic, and an id with several texts uses the one
    that sorts last. If a class has no examples, every text gets the same score: the smoothed fraction of toxic labels.
    """
    labelled_ids = store(
        labels.where(col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_sizes = {0: 0, 1: 0} | dict(labelled_ids.groupBy("toxic").count().collect())
    examples = store(
        _sample_training_examples(
            docs.select("doc_id", "text"), labelled_ids, examples_per_class
        )
    )

    forms = _select_discriminative_forms(examples)
    if _FIRST_FORM + len(forms) > 1 << SYMBOL_BITS:
        raise ValueError(
            "the classes differ in more words than a model has symbols; lower examples_per_class"
        )
    partial_counts = examples.mapInArrow(
        partial(_count_ngrams, forms), "gram bigint, ordinary bigint, toxic bigint"
    )
    counts = partial_counts.groupBy("gram").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")
    )
    ngrams, *class_counts = (column.to_numpy() for column in counts.toArrow().columns)
    model = ToxicityModel(
        forms,
        ClassModels(
            ngrams, np.column_stack(class_counts), NGRAM_ORDER, symbols=len(forms) + 1
        ),
    )

    evidence_col = arrow_udf(lambda texts: pa.array(model.evidence(texts)), "double")(
        "text"
    )
    evidence, is_toxic = (
        column.to_numpy()
        for column in examples.select(evidence_col, "toxic").toArrow().columns
    )
    slope, intercept = _calibrate(
        _dampen_evidence(evidence), is_toxic, np.array([class_sizes[0], class_sizes[1]])
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score` and `predicted` (1 if `score >= threshold`) to every row, replacing columns with those names.

    Rows are scored independently, without a shuffle. Null and duplicate ids are kept; empty input gives empty output.
    """
    scored = docs.withColumn("score", model.score())
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.where(model.score() < threshold)


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    """Sample up to `per_class` ids per class, dropping texts that share a MinHash with a lower id in the same class."""
    class_samples = (
        labels.where(col("toxic") == label).orderBy(xxhash64("doc_id")).limit(per_class)
        for label in (0, 1)
    )
    sampled = texts.join(broadcast(reduce(DataFrame.union, class_samples)), "doc_id")
    examples = get_first_row_per_key(sampled, ["doc_id"], [desc("text")])
    examples = examples.withColumn(
        "min_hashes", arrow_udf(_min_hashes, "array<bigint>")("text")
    )
    for pass_idx in range(_DEDUP_PASSES):
        keyed = examples.withColumn("min_hash", col("min_hashes")[pass_idx])
        examples = get_first_row_per_key(keyed, ["min_hash", "toxic"], ["doc_id"])
    return examples.select("text", "toxic")


def _min_hashes(texts: pa.Array) -> pa.Array:
    signatures = []
    for chunk in text_slices(texts):
        words = _tokenize(texts[chunk])
        starts = np.arange(len(words.starts))
        text_idx = _text_indexes(words)
        shingles = RollingHash(words.fingerprints()).of(
            starts, np.minimum(starts + 5, words.first[text_idx + 1])
        )
        min_hashes = np.full((_DEDUP_PASSES, len(words.counts)), np.iinfo(np.int64).max)
        for seed, row in enumerate(min_hashes):
            np.minimum.at(
                row, text_idx, mix64(shingles + np.uint64(seed)).view(np.int64)
            )
        signatures += min_hashes.T.tolist()
    return pa.array(signatures, pa.list_(pa.int64()))


def _select_discriminative_forms(examples: DataFrame) -> np.ndarray:
    """Return the vocabulary as word and stem fingerprints, most discriminative first, with ties going to the shortest.

    A form or bigram is discriminative if it is at least `_MIN_RATIO` times as frequent in toxic texts and passes a
    G-test (Dunning, 1993). A bigram adds both of its words, unless one of them is already discriminative on its own.
    """
    class_bytes = dict(
        examples.groupBy("toxic").agg(F.sum(octet_length("text"))).collect()
    )
    if not class_bytes.get(0) or not class_bytes.get(1):
        return np.empty(0, np.int64)
    toxic_share = class_bytes[1] / (class_bytes[0] + class_bytes[1])
    toxic = col("toxic")
    non_toxic = col("ordinary")

    def g_test_term(count: Column, expected_share: float) -> Column:
        return when(
            count > 0, 2 * count * log(count / ((toxic + non_toxic) * expected_share))
        ).otherwise(0.0)

    g_stat = g_test_term(toxic, toxic_share) + g_test_term(non_toxic, 1 - toxic_share)

    def select_features(count_fn: Callable) -> tuple[np.ndarray, np.ndarray]:
        table = (
            examples.mapInArrow(
                count_fn,
                "first bigint, second bigint, texts bigint, ordinary bigint, toxic bigint",
            )
            .groupBy("first", "second")
            .agg(*(F.sum(name).alias(name) for name in ("texts", "ordinary", "toxic")))
            .where(
                (col("texts") > 1)
                & (g_stat >= _MIN_G_STATISTIC)
                & (toxic / toxic_share >= _MIN_RATIO * non_toxic / (1 - toxic_share))
            )
            .withColumn("ratio", (toxic + 0.5) / (non_toxic + 0.5))
            .toArrow()
            .sort_by(
                [
                    ("ratio", "descending"),
                    ("second", "ascending"),
                    ("first", "ascending"),
                ]
            )
        )
        return table["first"].to_numpy(), table["second"].to_numpy()

    unigrams, _ = select_features(_count_forms)
    return pd.unique(
        np.concatenate([unigrams, *select_features(partial(_count_pairs, unigrams))])
    )


def _count_forms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-class counts of each form, with its fingerprint as `first` and its length rank as `second`."""
    for examples in text_chunks(batches):
        words = _tokenize(examples["text"])
        text_idx = _text_indexes(words)
        for length_rank, (positions, forms) in enumerate(
            _iter_word_forms(words, np.arange(len(text_idx)), words.fingerprints())
        ):
            yield _count_by_class(
                forms,
                np.full(len(forms), length_rank),
                text_idx[positions],
                examples["toxic"].to_numpy(),
                _MAX_COUNT_PER_TEXT,
            )


def _count_pairs(
    known: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for examples in text_chunks(batches):
        words = _tokenize(examples["text"])
        text_idx = _text_indexes(words)
        hashes = words.fingerprints().view(np.int64)
        is_oov = _symbols(words, known) == _SHARED
        left = np.flatnonzero(
            is_oov[:-1] & is_oov[1:] & (text_idx[:-1] == text_idx[1:])
        )
        yield _count_by_class(
            hashes[left],
            hashes[left + 1],
            text_idx[left],
            examples["toxic"].to_numpy(),
            most=1,
        )


def _count_by_class(
    first: np.ndarray,
    second: np.ndarray,
    text_idx: np.ndarray,
    is_toxic: np.ndarray,
    most: int,
) -> pa.RecordBatch:
    """Count each key by class, capped at `most` per text so that one repetitive text cannot skew the counts."""
    keys = mix64(first) + mix64(second + 1)
    key_text_idx, key_text_inverse = distinct(keys + mix64(text_idx))
    capped_counts = np.minimum(np.bincount(key_text_inverse), most)
    labels = is_toxic[text_idx[key_text_idx]]
    key_idx, key_inverse = distinct(keys[key_text_idx])
    class_counts = (
        np.bincount(key_inverse, capped_counts * (labels == label)).astype(np.int64)
        for label in (0, 1)
    )
    columns = [
        first[key_text_idx[key_idx]],
        second[key_text_idx[key_idx]],
        np.bincount(key_inverse),
        *class_counts,
    ]
    return pa.record_batch(columns, ["first", "second", "texts", "ordinary", "toxic"])


def _count_ngrams(
    forms: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for examples in text_chunks(batches):
        words = _tokenize(examples["text"])
        ngrams, labels = _ngrams(words, forms), np.repeat(
            examples["toxic"].to_numpy(), words.counts
        )
        unique_idx, inverse = distinct(ngrams)
        class_counts = (
            np.bincount(inverse[labels == label], minlength=len(unique_idx))
            for label in (0, 1)
        )
        yield pa.record_batch(
            [ngrams[unique_idx], *class_counts], ["gram", "ordinary", "toxic"]
        )


def _tokenize(texts: pa.Array) -> Words:
    return Words(texts, NOT_ALPHANUMERIC, lower=True)


def _text_indexes(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.counts)), words.counts)


def _iter_word_forms(
    words: Words, word_idx: np.ndarray, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (positions in `word_idx`, fingerprints) for each stem length, shortest first, then for the whole words."""
    lengths = (words.ends - words.starts)[word_idx]
    for size in _STEM_BYTES:
        positions = np.flatnonzero(lengths >= size)
        yield positions, mix64(words.beginnings(word_idx[positions], size)).view(
            np.int64
        )
    yield np.arange(len(word_idx)), hashes[word_idx].view(np.int64)


def _symbols(words: Words, known: np.ndarray) -> np.ndarray:
    """Map each word to the symbol of its earliest matching form in `known`, or to the OOV symbol if none matches."""
    hashes = words.fingerprints()
    unique_idx, inverse = distinct(hashes)
    best_rank = np.full(len(unique_idx), len(known))
    vocabulary = pd.Index(known)
    for positions, forms in _iter_word_forms(words, unique_idx, hashes):
        ranks = vocabulary.get_indexer(forms)
        np.minimum.at(best_rank, positions[ranks >= 0], ranks[ranks >= 0])
    return np.where(best_rank < len(known), best_rank + _FIRST_FORM, _SHARED)[inverse]


def _ngrams(words: Words, known: np.ndarray) -> np.ndarray:
    """Return the bit-packed n-gram ending at each word."""
    symbols = _symbols(words, known)
    positions = ranges(0, words.counts)
    return sum(
        np.where(positions >= lag, np.roll(symbols, lag), _START) << SYMBOL_BITS * lag
        for lag in range(NGRAM_ORDER)
    )


def _dampen_evidence(evidence: np.ndarray) -> np.ndarray:
    """Compress outliers: a short text's evidence can be 100x the typical value and would flatten the fitted curve."""
    return np.arcsinh(20 * evidence)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _calibrate(
    evidence: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit a slope and intercept by Platt scaling, reweighting the examples to the class distribution of all labels."""
    sample_sizes = np.bincount(labels, minlength=2)
    if not sample_sizes.all():
        return 0.0, float(np.log((class_sizes[1] + 1) / (class_sizes[0] + 1)))
    order = np.lexsort((labels, evidence))
    features = np.column_stack([evidence[order], np.ones(len(order))])
    labels = labels[order]
    weights = (class_sizes / class_sizes.sum() * len(order) / sample_sizes)[labels]
    targets = np.array(
        [1 / (sample_sizes[0] + 2), (sample_sizes[1] + 1) / (sample_sizes[1] + 2)]
    )[labels]

    def loss(coefs: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    coefs = np.zeros(2)
    for _ in range(50):
        scores = _sigmoid(features @ coefs)
        hessian = features.T * (
            weights * scores * (1 - scores)
        ) @ features + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (scores - targets)))
        coefs = min((coefs - step / 2**halvings for halvings in range(8)), key=loss)
    return float(coefs[0]), float(coefs[1])
