"""Sequence batching with minimal padding: optimal length buckets, then token-budget batches within each bucket."""

from collections.abc import Iterable
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    shiftright,
    xxhash64,
)

from blockweir.llm.corpus import store
from blockweir.operators.running import over_earlier, row_count


def find_optimal_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """Return the ascending upper bounds of at most `buckets` buckets that minimize padding for a length histogram.

    Uses dynamic programming: the optimum for the j shortest lengths in k buckets extends the optimum for a shorter
    prefix in k - 1. The best split is monotonic in j, so divide and conquer solves each of the k layers in O(n log n).
    """
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.int64
    )
    min_costs = cum_counts * np.append(0, lengths)
    layers = []
    for _ in range(1, min(buckets, len(lengths))):
        next_costs, splits = np.zeros_like(min_costs), np.zeros_like(min_costs)
        stack = [(1, len(lengths), 0, len(lengths))]
        while stack:
            low, high, min_split, max_split = stack.pop()
            if low <= high:
                mid = (low + high) // 2
                candidates = slice(min_split, min(max_split, mid) + 1)
                costs = (
                    min_costs[candidates]
                    + (cum_counts[mid] - cum_counts[candidates]) * lengths[mid - 1]
                )
                next_costs[mid], splits[mid] = costs.min(), min_split + costs.argmin()
                stack += [
                    (low, mid - 1, min_split, splits[mid]),
                    (mid + 1, high, splits[mid], max_split),
                ]
        min_costs = next_costs
        layers.append(splits)
    ends = accumulate(
        reversed(layers), lambda end, splits: splits[end], initial=len(lengths)
    )
    return sorted({int(lengths[end - 1]) for end in ends if end})


def pack_batches(
    docs: DataFrame,
    max_length: int = 4096,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign documents (`doc_id`, `n_tokens`) to training batches of at most `batch_tokens` tokens, padding included.

    Documents longer than `max_length` are split into chunks rather than truncated. Bucket boundaries are computed
    from the histogram of chunk lengths, which has at most `max_length` rows. Within a bucket, chunks are randomly
    ordered by `seed` and fill batches sequentially, so only a bucket's last batch can be partial.

    Returns one row per chunk: `doc_id`, `copy`, `piece`, `start` (token offset in the document), `n_tokens`,
    `bucket`, `padded_length`, `batch_id` (contiguous from 0) and `slot` (row index in the batch). Rows with the same
    id, including null, are numbered as copies from 0 and all packed. A document with zero, null or negative length
    yields one row with 0 tokens and no bucket or batch. Ties in length are broken deterministically by the seeded
    order. Other columns are ignored. Empty input produces empty output.
    """
    if not 0 < max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "a batch must hold a piece of max_length, and there must be a bucket"
        )
    chunks = store(_split_into_chunks(docs, max_length))
    histogram = dict(
        chunks.filter("n_tokens > 0").groupBy("n_tokens").count().collect()
    )
    boundaries = find_optimal_boundaries(histogram, buckets) or [max_length]
    sizes = np.bincount(
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
        len(boundaries),
    )
    capacities = [batch_tokens // boundary for boundary in boundaries]
    batch_offsets = accumulate(
        (-(-int(size) // capacity) for size, capacity in zip(sizes, capacities)),
        initial=0,
    )

    # Empty chunks are numbered like the others, in a placeholder bucket -1 that has no batches.
    bucket = (
        F.size(
            F.filter(lit([0, *boundaries]), lambda boundary: boundary < col("n_tokens"))
        )
        - 1
    )
    bucketed = chunks.withColumns(
        {"bucket": bucket, "draw": xxhash64("doc_id", "copy", "piece", lit(seed))}
    )
    # Split a bucket of n chunks into about sqrt(n) ranges, so no single task numbers a whole bucket.
    range_id = shiftright("draw", 63 - chunks.count().bit_length() // 2)
    numbered = over_earlier(
        bucketed,
        ["bucket"],
        ["draw", "doc_id", "copy", "piece"],
        range_id,
        place=row_count(),
    )

    def lookup_by_bucket(values: Iterable[int]) -> Column:
        return get(lit(list(values)), "bucket").cast("bigint")

    return numbered.withColumn("room", lookup_by_bucket(capacities)).select(
        *chunks.columns,
        nullif("bucket", lit(-1)).alias("bucket"),
        lookup_by_bucket(boundaries).alias("padded_length"),
        (lookup_by_bucket(batch_offsets) + expr("place div room")).alias("batch_id"),
        (col("place") % col("room")).alias("slot"),
    )


def _split_into_chunks(docs: DataFrame, max_length: int) -> DataFrame:
    """Split documents into chunks of at most `max_length` tokens.

    Duplicate rows are aggregated before they are numbered, so a heavily repeated id costs one row in the shuffle.
    """
    length = greatest(col("n_tokens").cast("bigint"), lit(0)).alias("length")
    counts = docs.select("doc_id", length).groupBy("doc_id", "length").count()
    running_count = F.sum("count").over(Window.partitionBy("doc_id").orderBy("length"))
    last_chunk = expr(f"greatest(length - 1, 0) div {max_length:d}")
    start = col("piece") * max_length
    return (
        counts.withColumn("through", running_count)
        .selectExpr(
            "doc_id",
            "length",
            "explode(sequence(through - count, through - 1)) AS copy",
        )
        .select("*", explode(sequence(lit(0), last_chunk)).alias("piece"))
        .select(
            "doc_id",
            "copy",
            "piece",
            start.alias("start"),
            least(col("length") - start, lit(max_length)).alias("n_tokens"),
        )
    )
