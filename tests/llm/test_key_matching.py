import random

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from blockweir.llm.key_matching import KeyMatcher, match_keys, records
from blockweir.llm.substring_dedup import _SeedFinder
from blockweir.llm.words import Words, distinct
from tests.llm.support import documents
from tests.support import collect_rows, tuples


class MaxGroupSizeProbe(KeyMatcher):
    """Report how many entries are aggregated at once for each word, and how many documents they represent."""

    entry = np.dtype([("key", "u8"), ("doc_id", "i8"), ("uses", "i8")])
    finding = np.dtype([("doc_id", "i8"), ("met", "i8"), ("uses", "i8")])
    schema = "doc_id bigint, met bigint, uses bigint"

    def scan(self, docs):
        words = Words(docs["text"])
        doc_ids = np.repeat(docs["doc_id"].to_numpy(), words.counts)
        yield records(
            self.entry, key=words.fingerprints(), doc_id=doc_ids, uses=1
        ), np.empty(0, self.finding)

    def settle(self, entries):
        first_indices, group_ids = distinct(entries["key"])
        aggregated = entries[first_indices]
        aggregated["uses"] = np.bincount(group_ids, entries["uses"])
        return aggregated, records(
            self.finding,
            doc_id=aggregated["doc_id"],
            met=np.bincount(group_ids),
            uses=aggregated["uses"],
        )

    def report(self, findings):
        return pa.record_batch({name: findings[name] for name in findings.dtype.names})


def test_hot_key_is_fully_counted_with_bounded_group_size(
    spark, tiny_buckets, travels_with_tasks
):
    docs_df = documents(
        spark, [(doc_id, f"everywhere only{doc_id}") for doc_id in range(3000)]
    ).select("doc_id", "text")
    group_stats = collect_rows(
        match_keys(docs_df, MaxGroupSizeProbe(), expected_keys=6000)
    )
    assert max(row["uses"] for row in group_stats) == 3000
    assert max(row["met"] for row in group_stats) < 50


class FailingOnce(_SeedFinder):
    """Fail partway through the first attempt of every task."""

    def settle(self, entries):
        result = super().settle(entries)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")
        return result


def test_task_retries_produce_same_rows(spark, tiny_buckets, travels_with_tasks):
    rng = random.Random(0)
    docs_df = documents(
        spark, [(doc_id, " ".join(rng.choices("abcde", k=30))) for doc_id in range(60)]
    )
    texts_df = docs_df.select("doc_id", "text")
    baseline, retried = (
        tuples(match_keys(texts_df, matcher_cls(8, 4), expected_keys=1800))
        for matcher_cls in (_SeedFinder, FailingOnce)
    )
    assert retried == baseline != []
