import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from blockweir.llm.mixing import (
    apply_mix,
    mix_sources,
    named_weights,
    repeating_weights,
)
from tests.llm.support import documents
from tests.support import explain_plan, collect_rows, tuples


def allocate_by_redistribution(sizes: dict, weights: dict, max_copies: int = 3) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: max_copies * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > max_copies * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_mix_meets_targets(rows: list[dict]) -> None:
    """Assert that each source meets its target, assuming repeating weights of 5, 2, 1."""
    sources = sorted(
        {row["source"] for row in rows}, key=lambda source: (source is None, source)
    )
    sizes = {
        source: sum(row["size"] for row in rows if row["source"] == source)
        for source in sources
    }
    targets = allocate_by_redistribution(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert all(
            row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 3
            for row in source_rows
        )
        assert all(
            abs(row["copies"] - target / sizes[source]) < 1
            for row in source_rows
            if row["size"]
        )


def test_sources_meet_targets_after_two_redistribution_rounds(spark):
    rng = random.Random(0)
    counts = {
        "": 20,
        "B": 900,
        "a": 300,
        "false": 140,
        "true": 3,
        "～": 200,
        "😀": 500,
        None: 60,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w\n" * int(rng.lognormvariate(2, 1)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, None, "a"), (-2, " ", "only blanks"), (-3, "w " * 5000, "B")]
    edge_case_rows = [rows[0], (None, "no id", "a")]

    def build_mix(input_rows: list[tuple], partitions: int):
        docs = documents(spark, input_rows, partitions)
        return docs, mix_sources(
            docs,
            repeating_weights([5, 2, 1]),
            importance=lambda size: F.pow(size, -0.5),
        )

    docs, mix = build_mix(rows + edge_case_rows, 3)
    mix_rows = collect_rows(mix)
    assert sorted(row["doc_id"] for row in mix_rows) == sorted(row[0] for row in rows)
    assert_mix_meets_targets(mix_rows)
    assert tuples(mix) == tuples(
        build_mix(rows[::-1], 2)[1]
    ) and "Python" not in explain_plan(mix)
    resampled_df = apply_mix(docs, mix)
    assert resampled_df.columns == docs.columns
    assert tuples(resampled_df, "doc_id") == sorted(
        (row["doc_id"],) for row in mix_rows for _ in range(row["copies"])
    )


def test_samples_documents_in_proportion_to_importance(spark):
    # Importance 100 is always sampled; 1 and 3 fill the rest of the 1800-word budget with probabilities 0.2 and 0.6.
    docs = documents(
        spark,
        [
            (doc_id, "word", "kept" if doc_id < 3000 else "unnamed")
            for doc_id in range(3600)
        ],
    )
    importance = lit([1.0, 3.0, 100.0])[(col("doc_id") % 3).cast("int")]
    mix = mix_sources(
        docs,
        named_weights({"kept": 2, "absent": 1}),
        share=0.5,
        importance=lambda size: importance,
    )
    sample_counts = Counter(
        (row["source"], row["doc_id"] % 3) for row in collect_rows(mix) if row["copies"]
    )
    assert sample_counts.total() == 1800 and sample_counts["kept", 2] == 1000
    assert (
        abs(sample_counts["kept", 0] - 200) < 40
        and abs(sample_counts["kept", 1] - 600) < 40
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_empty_input_or_empty_documents(spark, rows):
    mix = mix_sources(documents(spark, rows), repeating_weights([1]))
    assert tuples(mix, "doc_id", "target", "taken") == [
        (row[0], 0.0, 0) for row in rows
    ]


def test_mix_matches_reference_pareto_sampling(spark):
    rng = random.Random(5)
    sizes = {doc_id: rng.choice([1, 4, 16, 64]) for doc_id in range(400)}
    docs = documents(
        spark, [(doc_id, "w " * size, "only") for doc_id, size in sizes.items()]
    )
    mix = mix_sources(
        docs,
        repeating_weights([1]),
        share=1.3,
        importance=lambda size: F.pow(size, -0.5),
        seed=9,
    )

    remaining_budget = 0.3 * sum(sizes.values())
    low = 0.0
    high = 8.0
    for _ in range(60):
        scale = (low + high) / 2
        probs = {doc_id: min(1, scale * size**-0.5) for doc_id, size in sizes.items()}
        low, high = (
            (scale, high)
            if sum(probs[n] * sizes[n] for n in sizes) < remaining_budget
            else (low, scale)
        )
    hashes = dict(tuples(docs.select("doc_id", xxhash64("doc_id", lit(9)))))
    uniform = {
        doc_id: ((value % 2**64 >> 12) + 0.5) / 2**52
        for doc_id, value in hashes.items()
    }
    expected, cumulative_words = {}, 0
    for n in sorted(
        sizes, key=lambda n: uniform[n] / (1 - uniform[n]) * (1 - probs[n]) / probs[n]
    ):
        expected[n] = 1 + (
            probs[n] == 1 or cumulative_words + sizes[n] / 2 < remaining_budget
        )
        cumulative_words += sizes[n]
    assert 1 in probs.values() and dict(tuples(mix, "doc_id", "copies")) == expected
