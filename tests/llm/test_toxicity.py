import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from blockweir.llm.kneser_ney import DISCOUNT, SYMBOL_BITS, ClassModels
from blockweir.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import documents
from tests.support import make_df, collect_rows, tuples

VOCABULARY = [f"word{i}" for i in range(300)] + ["shut", "up"] * 12


def make_text(rng: random.Random, *injected_terms: str) -> str:
    """Generate random text containing the given terms. Any injected toxic terms are synthetic."""
    words = [*rng.choices(VOCABULARY, k=60), *injected_terms]
    return (
        " ".join(rng.sample(words, len(words)))
        .replace("shut up", "up shut")
        .replace("shut-up", "shut up")
    )


def make_labels_df(spark, rows: list[tuple]):
    return make_df(
        spark,
        "doc_id bigint, toxic int",
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in rows],
    )


def build_reference_models(counts_by_class: list[Counter], symbols: int):
    """Return a function giving a trigram's Kneser-Ney probability in each class, from per-class trigram counts."""
    bigram_counts = Counter(
        gram[1:] for gram in counts_by_class[0] | counts_by_class[1]
    )
    unigram_counts = Counter(gram[1:] for gram in bigram_counts)

    def compute_probability(gram: tuple, orders: list[Counter]) -> float:
        if not orders:
            return 1 / symbols
        backoff = compute_probability(gram[1:], orders[1:])
        counts = [n for other, n in orders[0].items() if other[:-1] == gram[:-1]]
        return (
            (max(orders[0][gram] - DISCOUNT, 0) + DISCOUNT * len(counts) * backoff)
            / sum(counts)
            if counts
            else backoff
        )

    return lambda gram: [
        compute_probability(gram, [counts, bigram_counts, unigram_counts])
        for counts in counts_by_class
    ]


def test_probabilities_match_reference_kneser_ney_and_sum_to_one():
    rng = random.Random(0)
    all_trigrams = list(product(range(4), repeat=3))
    counts_by_class = [
        Counter(rng.choices(all_trigrams[:40], k=size)) for size in (60, 15)
    ]
    seen = list(counts_by_class[0] | counts_by_class[1])

    def pack_trigrams(grams: list[tuple]) -> np.ndarray:
        return np.array(
            [(a << SYMBOL_BITS | b) << SYMBOL_BITS | c for a, b, c in grams]
        )

    models = ClassModels(
        pack_trigrams(seen),
        np.array([[counts[gram] for counts in counts_by_class] for gram in seen]),
        3,
        symbols=4,
    )
    actual = models.probabilities(pack_trigrams(all_trigrams))
    assert np.allclose(
        actual,
        list(map(build_reference_models(counts_by_class, symbols=4), all_trigrams)),
    )
    assert np.allclose(actual.reshape(16, 4, 2).sum(axis=1), 1)


def test_scores_match_reference_implementation(spark):
    """All words have three characters, so stemming does not apply. Both toxic terms are synthetic."""
    rng = random.Random(2)
    toxic_terms = ["zog", "yuk"]

    def make_words(is_toxic: bool) -> list[str]:
        words = [f"w{rng.randrange(10, 99)}" for _ in range(rng.randrange(20, 60))]
        words += rng.choices(toxic_terms, k=rng.randrange(2, 6) * is_toxic)
        return rng.sample(words, len(words))

    def extract_trigrams(words: list[str]) -> list[tuple]:
        symbols = ["^", "^", *(word if word in toxic_terms else "*" for word in words)]
        return list(zip(symbols, symbols[1:], symbols[2:]))

    texts = {
        doc_id: [*make_words(doc_id % 4 == 0), f"{doc_id:03d}"] for doc_id in range(240)
    }
    docs = documents(
        spark, [(doc_id, ", ".join(words).upper()) for doc_id, words in texts.items()]
    )
    model = fit_toxicity(
        docs,
        make_labels_df(
            spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
        ),
    )
    counts_by_class = [Counter(), Counter()]
    for doc_id in range(200):
        counts_by_class[doc_id % 4 == 0].update(extract_trigrams(texts[doc_id]))
    probabilities = build_reference_models(counts_by_class, symbols=3)
    for doc_id, score in tuples(score_toxicity(docs, model), "doc_id", "score"):
        mean_log_ratio = np.mean(
            [
                np.log(p_toxic / p_clean)
                for p_clean, p_toxic in map(
                    probabilities, extract_trigrams(texts[doc_id])
                )
            ]
        )
        assert score == pytest.approx(
            1
            / (
                1
                + np.exp(
                    -model.slope * np.arcsinh(20 * mean_log_ratio) - model.intercept
                )
            )
        )


def test_words_stems_and_phrases_generalize_to_unseen_texts(spark):
    rng = random.Random(1)
    toxic_terms = [["grub"] * 3, ["snarkle", "snarkled", "snarkler"], ["shut-up"] * 3]
    rows = [(n, make_text(rng, *toxic_terms[n % 3])) for n in range(60)] + [
        (n, make_text(rng)) for n in range(60, 400)
    ]
    # Hundreds of near-duplicates of one toxic text must not make its benign words score as toxic.
    rows += [
        (n, f"{rows[0][1]} tulip tulip meadow meadow copy{n}") for n in range(400, 700)
    ]
    labels = [(n, int(not 60 <= n < 400)) for n, _ in rows] + [
        (None, 1),
        (70, None),
        (71, 7),
        (0, 0),
        (9999, 1),
    ]
    model = fit_toxicity(
        documents(spark, [*rows, rows[5], (None, "x"), (61, None)]),
        make_labels_df(spark, labels),
        250,
    )

    toxic = [
        make_text(rng, *["GRUB!"] * 3),
        make_text(rng, *["snarkling"] * 3),
        make_text(rng, *["shut-up"] * 3),
    ]
    toxic.append(
        " ".join(make_text(rng, *["grub"] * 8 * (part >= 1000)) for part in range(2000))
    )
    clean = [
        None,
        "",
        "?!",
        "tulip meadow",
        make_text(rng, "up", "shut"),
        *(make_text(rng) for _ in range(50)),
    ]
    unseen = documents(
        spark, [(1, text) for text in toxic] + [(None, text) for text in clean]
    )
    scored = score_toxicity(unseen, model)
    assert Counter(tuples(scored, "doc_id", "predicted")) == {
        (1, 1): len(toxic),
        (None, 0): len(clean),
    }
    assert scored.columns == [*unseen.columns, "predicted"] and all(
        0 <= row["score"] <= 1 for row in collect_rows(scored)
    )
    assert tuples(drop_toxic(unseen, model), "doc_id", "score") == [
        (None, "mine")
    ] * len(clean)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(2, 0), (3, 1)], 0.5)]
)
def test_scores_fall_back_to_class_prior_without_evidence(spark, labels, score):
    docs = documents(spark, [(1, "some words"), (2, None), (3, "")])
    model = fit_toxicity(docs, make_labels_df(spark, labels))
    assert [
        row["score"] for row in collect_rows(score_toxicity(docs, model))
    ] == pytest.approx([score] * 3)
    assert score_toxicity(documents(spark, []), model).count() == 0
