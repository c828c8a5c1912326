"""Exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (SIGMOD 2018).

Shingles are sorted by ascending frequency. If two sets meet the threshold, their first two common shingles fall within
short prefixes of that order. Light sets (those with a short prefix) enumerate the two-element subsets of their prefix
and are matched to each other by an equi-join. Heavy sets scan the posting lists of their prefix, which contain both
light and heavy sets. The light/heavy boundary minimizes the estimated cost. Candidates are verified on the full sets.

Shingles are represented by fingerprints of at least 56 bits. Only those that occur in multiple documents are stored:
the rest count towards a set's size but cannot be part of an intersection.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from math import comb, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from blockweir.llm.corpus import (
    ROWS_PER_LANE,
    get_first_row_per_key,
    select_id_and_text,
    join_wide,
    disable_broadcast,
    deduplicate_by_id,
    store,
    count_text_bytes,
)
from blockweir.llm.key_matching import KeyMatcher, match_keys, records
from blockweir.llm.words import (
    RollingHash,
    Words,
    distinct,
    mix64,
    counts_to_offsets,
    ranges,
)
from blockweir.operators.graphs import connected_components
from blockweir.operators.keyed import join_lookup, spread
from blockweir.workspace import task_count, temporary_steps

SUBSET_COST = 16
"""Cost of emitting, shuffling and sorting one subset, relative to scanning one posting list entry."""

_BYTES_PER_WORD = 6
_SEEDS_PER_SET = 3
_MAX_LIGHT_PREFIX_LENGTH = 1024

# Pre-clustering continues while the average posting list scan reads more entries than this.
_LONG_POSTING_LIST_THRESHOLD = 64

# Sets with the same component and size share one posting list entry, which keeps lists short for large clusters.
_POSTING_COLUMNS = ["key", "component", "n_shingles"]

# A sketch holds the count of a set's shared shingles and a 256-bit parity bitmap. Each bit that differs between two
# sets implies at least one shingle in their symmetric difference (Sandes, Teodoro and Melo, 2020).
_PARITY_COLUMNS = ["parity0", "parity1", "parity2", "parity3"]
_SKETCH_COLUMNS = ["shared", *_PARITY_COLUMNS]

_SET_COLUMNS = ["set_id", "component", "n_shingles", *_SKETCH_COLUMNS]

_LOG = logging.getLogger(__name__)


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    boundary: int | None = None,
    crowd: int = 8,
) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least `percent`.

    A document's set holds its distinct n-grams of `shingle_words` words, with A-Z lowercased and words split on ASCII
    whitespace. A shorter text is a single shingle. A null or blank text has an empty set and matches nothing.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `component_size` per document.
    When more than `crowd` sets share a MinHash, each is first compared with a few representatives, and the join then
    skips pairs that are already connected. This avoids enumerating all pairs of a large cluster while preserving
    connectivity. `boundary` overrides the cost-based maximum light prefix length. Neither option affects the result.

    The threshold is inclusive and texts are never truncated. Rows with a null id are dropped and duplicate ids count
    once. Other columns are ignored. Empty input returns an empty result.
    """
    members, sets = _build_distinct_sets(docs, shingle_words, percent)
    clustered, join = _precluster_hot_keys(sets, percent, crowd)
    labels = _merge_components(
        clustered.select("set_id", "component"), join.links(boundary)
    )
    labelled = store(
        join_lookup(members, labels, "set_id").select(
            "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component")
        )
    )
    components = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return join_lookup(labelled, components, "component").drop("component")


def components_over_versions(
    versions: Sequence[DataFrame], shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Find connected components across several versions of a corpus, such as before and after cleaning.

    Texts are compared only within a version, as in `jaccard_components`, but a path may use links from several versions.
    Returns `doc_id` and `component_id` (the component's smallest id) for each document with at least one link.
    """
    edges = []
    for docs in versions:
        with temporary_steps():
            duplicates = jaccard_components(docs, shingle_words, percent).filter(
                "doc_id <> component_id"
            )
            edges.append(
                store(
                    duplicates.selectExpr("doc_id AS src", "component_id AS dst"),
                    keep=True,
                )
            )
    labels = store(connected_components(reduce(DataFrame.union, edges)))
    component_ids = labels.groupBy("label").agg(F.min("vertex").alias("component_id"))
    return join_lookup(labels, component_ids, "label").selectExpr(
        "vertex AS doc_id", "component_id"
    )


def jaccard_links(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    boundary: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Find all pairs that meet the threshold. Shingling and edge cases are handled as in `jaccard_components`.

    Returns the documents (`doc_id`, `n_shingles` and `set_id`, the smallest id with the same non-empty set) and the
    links between distinct sets (`left_id` < `right_id`, `similarity`). Expect up to n^2/2 links for n near-duplicates.
    """
    members, sets = _build_distinct_sets(docs, shingle_words, percent)
    links = _SizeAwareJoin(sets, percent).links(boundary)
    return members, links.selectExpr(
        "least(src, dst) AS left_id", "greatest(src, dst) AS right_id", "similarity"
    )


def find_min_cost_boundary(prefix_costs: list[tuple[int, int, float]]) -> int:
    """Return the light prefix length limit that minimizes total cost, given (prefix length, set count, scan cost)."""
    best_length = 0
    min_cost_delta = 0.0
    cost_delta = 0.0
    for length, num_sets, scan_cost in sorted(prefix_costs):
        cost_delta += SUBSET_COST * comb(length, 2) * num_sets - scan_cost
        if cost_delta < min_cost_delta:
            best_length, min_cost_delta = length, cost_delta
    return best_length


def _build_distinct_sets(
    docs: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-`set_id` mapping and the distinct sets with enough shared shingles to have a link."""
    if shingle_words < 1 or not 50 < percent <= 100:
        raise ValueError(
            "shingles need a word, and percent must be above 50 and at most 100"
        )
    texts = deduplicate_by_id(select_id_and_text(docs))
    shingled = store(
        match_keys(
            texts,
            _SharedShingleMatcher(shingle_words, percent),
            count_text_bytes(texts) / _BYTES_PER_WORD,
        )
    )
    linkable = shingled.filter("shingles IS NOT NULL").withColumnRenamed(
        "doc_id", "set_id"
    )
    sets = store(get_first_row_per_key(linkable, ["digest"], ["set_id"]))
    members = shingled.select("doc_id", "n_shingles", "digest").join(
        sets.select("digest", "set_id"), "digest", "left"
    )
    return (
        members.select(
            "doc_id", "n_shingles", coalesce("set_id", "doc_id").alias("set_id")
        ),
        sets.drop("digest").withColumn("component", col("set_id")),
    )


@dataclass(frozen=True)
class _SharedShingleMatcher(KeyMatcher):
    """Computes each document's set size and the shingles it shares with other documents.

    `shingles` is null if too few are shared for any link. Equal sets have the same `digest`; `seeds` are MinHash values.
    """

    shingle_words: int
    percent: int

    entry = np.dtype([("key", "u8"), ("doc_id", "i8"), ("is_reported", "?")])
    finding = np.dtype([("doc_id", "i8"), ("value", "i8"), ("is_size", "?")])
    schema = "doc_id bigint, n_shingles bigint, digest binary, seeds array<bigint>, shingles array<bigint>"

    def scan(self, docs: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words = Words(docs["text"], lower=True)
        doc_ids = docs["doc_id"].to_numpy()
        widths = np.minimum(words.counts, self.shingle_words)
        window_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = ranges(words.first[:-1], window_counts)
        doc_idx = np.repeat(np.arange(len(doc_ids)), window_counts)
        keys = RollingHash(words.fingerprints()).of(starts, starts + widths[doc_idx])
        unique_idx = distinct(keys + mix64(doc_idx))[0]
        sizes = np.bincount(doc_idx[unique_idx], minlength=len(doc_ids))
        yield (
            records(
                self.entry, key=keys[unique_idx], doc_id=doc_ids[doc_idx[unique_idx]]
            ),
            records(self.finding, doc_id=doc_ids, value=sizes, is_size=True),
        )

    def settle(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_idx, inverse_idx = distinct(entries["key"])
        is_shared = np.bincount(inverse_idx) > 1
        unreported = entries.compress(is_shared[inverse_idx] & ~entries["is_reported"])
        pending = entries.take(first_idx)
        pending["is_reported"] |= is_shared
        return pending, records(
            self.finding,
            doc_id=unreported["doc_id"],
            value=unreported["key"].view(np.int64),
        )

    def report(self, findings: np.ndarray) -> pa.RecordBatch:
        findings = findings.take(np.argsort(findings["doc_id"], kind="stable"))
        docs = findings.compress(findings["is_size"])
        shared = findings.compress(~findings["is_size"])
        doc_ids, sizes = docs["doc_id"], docs["value"]
        counts = np.diff(np.searchsorted(shared["doc_id"], doc_ids), append=len(shared))
        linkable = (counts > 0) & (100 * counts >= self.percent * sizes)
        shingles = shared["value"][np.repeat(linkable, counts)]
        counts = counts * linkable
        starts = counts_to_offsets(counts)[:-1][linkable]
        hashes = [mix64(shingles + seed) for seed in range(_SEEDS_PER_SET)]
        minhashes = np.stack(
            [np.minimum.reduceat(values, starts) for values in hashes], axis=1
        ).view(np.int64)

        # A set with an unshared shingle cannot equal any other set, so its document id serves as its digest.
        digest = np.stack([doc_ids, doc_ids], axis=1).view(np.uint64)
        sums = np.stack(
            [np.add.reduceat(values, starts) for values in hashes[:2]], axis=1
        )
        digest[linkable] = np.where(
            (counts == sizes)[linkable, None], sums, digest[linkable]
        )

        def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(
                counts_to_offsets(lengths), values, mask=pa.array(~linkable)
            )

        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_shingles": sizes,
                "digest": pa.array([row.tobytes() for row in digest], pa.binary()),
                "seeds": to_list_array(minhashes.ravel(), linkable * _SEEDS_PER_SET),
                "shingles": to_list_array(shingles, counts),
            }
        )


def _precluster_hot_keys(
    sets: DataFrame, percent: int, crowd: int
) -> tuple[DataFrame, "_SizeAwareJoin"]:
    """Pre-cluster the sets using star pairs, and return them with the join that finds the remaining links.

    The initial centres are the sets with the lowest fraction of unshared shingles. A centre may be an outlier, so new
    stars are built while the posting lists are long and still shrinking: among equal-sized sets, and around
    pseudorandom members.
    """
    unshared_ratio = 1 - size("shingles") / col("n_shingles")
    clustered = sets
    rules = [(col("seeds")[i], unshared_ratio) for i in range(_SEEDS_PER_SET)]
    prev_scanned = inf
    for iteration in count():
        clustered = store(
            _merge_components(
                clustered,
                _verified(_build_star_pairs(sets, rules, crowd), sets, percent),
            )
        )
        join = _SizeAwareJoin(clustered, percent)
        if (
            join.scanned <= _LONG_POSTING_LIST_THRESHOLD * join.scans
            or join.scanned > 0.8 * prev_scanned
        ):
            return clustered, join
        minhash = array_min(
            transform("shingles", lambda shingle: xxhash64(shingle, lit(iteration)))
        )
        rules = [
            (xxhash64(minhash, "n_shingles"), unshared_ratio),
            (minhash, xxhash64("set_id", lit(iteration)).cast("double")),
        ]
        sets, prev_scanned = join.ordered, join.scanned


def _build_star_pairs(
    sets: DataFrame, rules: list[tuple[Column, Column]], crowd: int
) -> DataFrame:
    """Group sets by each (key, rank) rule and, in groups larger than `crowd`, pair each set with the first-ranked one."""
    key_and_rank = inline(
        array(*(struct(key.alias("key"), rank.alias("rank")) for key, rank in rules))
    )
    members = sets.select(
        key_and_rank,
        col("set_id").alias("src"),
        col("component").alias("src_component"),
    )
    centres = (
        members.groupBy("key")
        .agg(
            F.count("*").alias("holders"),
            F.min(struct("rank", "src", "src_component")).alias("centre"),
        )
        .filter(col("holders") > crowd)
    )
    return (
        join_lookup(members, centres, "key", "inner")
        .selectExpr(
            "src",
            "centre.src AS dst",
            "src_component",
            "centre.src_component AS dst_component",
        )
        .filter("src_component <> dst_component")
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs (`src`, `dst`, ...) that meet the threshold, with their `similarity`."""
    shingle_sets = sets.select("set_id", "n_shingles", "shingles")
    src, dst = (
        shingle_sets.toDF(side, f"{side}_size", f"{side}_set")
        for side in ("src", "dst")
    )
    joined = join_wide(store(pairs), dst, ["dst"], deal_by="src").join(
        disable_broadcast(src), "src"
    )
    # Wrap the intersection in explode() so that Spark does not recompute it for every reference.
    overlap = explode(
        array(size(array_intersect("src_set", "dst_set")).cast("bigint"))
    ).alias("common")
    union_size = col("src_size") + col("dst_size") - col("common")
    return (
        joined.select(*pairs.columns, "src_size", "dst_size", overlap)
        .filter(100 * col("common") >= percent * union_size)
        .select(*pairs.columns, (col("common") / union_size).alias("similarity"))
    )


def _merge_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Assign the same `component` to all sets connected by `links`."""
    edges = links.selectExpr("src_component AS src", "dst_component AS dst")
    labels = connected_components(store(spread(edges).distinct()))
    return (
        join_lookup(sets, labels.withColumnRenamed("vertex", "component"), "component")
        .withColumn("component", coalesce("label", "component"))
        .drop("label", "seeds")
    )


class _SizeAwareJoin:
    """Similarity join between sets in different components, with costs estimated up front.

    A signature is a shingle or a subset of a prefix. Its `reach` is an upper bound on a pair's overlap, assuming their
    intersection starts with that signature. `scans` and `scanned` are the total number of posting list scans and
    entries read if every set were treated as heavy.
    """

    def __init__(self, sets: DataFrame, percent: int):
        self._percent = percent
        self.ordered = store(_sort_shingles_by_frequency(sets, percent))
        self._placed = _compute_prefixes(self.ordered, percent).select(
            "*", posexplode("prefix").alias("place", "shingle")
        )
        self._postings = self._placed.selectExpr(
            "shingle AS key", *_SET_COLUMNS, "shared - place AS reach", "length"
        )
        self._costs = _estimate_scan_costs(self._postings, percent)
        self.scans = sum(length * num_sets for length, num_sets, _ in self._costs)
        self.scanned = sum(entries for _, _, entries in self._costs)

    def links(self, boundary: int | None) -> DataFrame:
        """Return all verified links: `src`, `dst`, their components and their `similarity`."""
        if boundary is None:
            boundary = find_min_cost_boundary(
                [cost for cost in self._costs if cost[0] <= _MAX_LIGHT_PREFIX_LENGTH]
            )
            _LOG.info("prefixes of up to %d shingles are light", boundary)
        subsets = (
            self._placed.filter(col("length") <= boundary)
            .withColumn("earlier", explode(F.slice("prefix", 1, col("place"))))
            .selectExpr(
                "xxhash64(earlier, shingle) AS key",
                *_SET_COLUMNS,
                "shared - place + 1 AS reach",
                "true AS scans",
            )
        )
        shingles = self._postings.withColumn("scans", col("length") > boundary).drop(
            "length"
        )
        candidates = _generate_candidate_pairs(
            store(subsets.unionByName(shingles)), self._percent
        ).distinct()
        return _verified(candidates, self.ordered, self._percent)


def _sort_shingles_by_frequency(sets: DataFrame, percent: int) -> DataFrame:
    """Keep only shingles shared with another component, sorted rarest first, and drop sets with too few of them.

    Each shingle's top byte is replaced by the logarithm of its component count, so a plain sort orders by frequency.
    """
    exploded = sets.select(
        "set_id", "component", "n_shingles", explode("shingles").alias("shingle")
    )
    shared = (
        exploded.groupBy("shingle")
        .agg(count_distinct("component").alias("holders"))
        .filter("holders > 1")
    )
    sort_key = shiftleft(floor(3 * log2("holders")), 56).bitwiseOR(
        shiftrightunsigned("shingle", 8)
    )
    parities = (
        expr(
            f"bit_xor(if(shingle & 3 = {i}, shiftleft(1L, int(shiftright(shingle, 2) & 63)), 0L)) AS {name}"
        )
        for i, name in enumerate(_PARITY_COLUMNS)
    )
    return (
        join_lookup(disable_broadcast(exploded), shared, "shingle", "inner")
        .repartition("set_id")
        .groupBy("set_id", "component", "n_shingles")
        .agg(
            sort_array(collect_list(sort_key)).alias("shingles"),
            F.count("*").alias("shared"),
            *parities,
        )
        .filter(100 * col("shared") >= percent * col("n_shingles"))
    )


def _compute_prefixes(sorted_sets: DataFrame, percent: int) -> DataFrame:
    """Compute each set's `prefix`, which contains the first two shingles it shares with any matching set."""
    min_overlap = expr(f"(n_shingles * {percent:d} + 99) div 100")
    prefix = F.slice("shingles", 1, (col("shared") - min_overlap + 2).cast("int"))
    return (
        sorted_sets.withColumn("prefix", prefix)
        .withColumn("length", size("prefix"))
        .drop("shingles")
    )


def _meets_threshold(overlap: Column, total_size: Column, percent: int) -> Column:
    """Check whether two sets with the given overlap and combined size meet the Jaccard threshold."""
    return (100 + percent) * overlap >= percent * total_size


def _select_index_signatures(signatures: DataFrame, percent: int) -> DataFrame:
    """Select the signatures for the posting lists: those needed to find a set as the smaller side of a pair."""
    return signatures.filter(
        _meets_threshold(col("reach"), 2 * col("n_shingles"), percent)
    )


def _estimate_scan_costs(
    postings: DataFrame, percent: int
) -> list[tuple[int, int, float]]:
    """Return (prefix length, set count, entries to scan) tuples. Lengths above the light limit are grouped together."""
    list_sizes = (
        _select_index_signatures(postings, percent)
        .select(_POSTING_COLUMNS)
        .distinct()
        .groupBy("key")
        .agg(F.count("*").alias("entries"))
    )
    by_length = join_lookup(postings, list_sizes, "key").groupBy(
        least("length", lit(_MAX_LIGHT_PREFIX_LENGTH + 1))
    )
    costs = by_length.agg(
        F.count("*"), F.sum(coalesce("entries", lit(0)).cast("double"))
    )
    return [
        (length, num_shingles // length, entries)
        for length, num_shingles, entries in costs.collect()
    ]


def _generate_candidate_pairs(signatures: DataFrame, percent: int) -> DataFrame:
    """Pair sets from different components, once per shared signature that at least one of them scans.

    Pairs must pass the size, positional (`reach`) and sketch filters; `src` is the larger set. A posting list entry
    covering several sets is first filtered on their maximum `reach`, without a sketch, and only then expanded.
    """

    def add_dst_prefix(df: DataFrame) -> DataFrame:
        return df.toDF("key", *(f"dst_{name}" for name in df.columns[1:]))

    indexed = _select_index_signatures(signatures, percent)
    singleton_sketch = (
        when(F.count("*") == 1, F.max(name)).alias(name) for name in _SKETCH_COLUMNS
    )
    entries = indexed.groupBy(_POSTING_COLUMNS).agg(
        F.max("reach").alias("reach"), F.max("scans").alias("scans"), *singleton_sketch
    )

    hamming_distance = sum(
        bit_count(col(name).bitwiseXOR(col(f"dst_{name}"))) for name in _PARITY_COLUMNS
    )
    max_overlap = least(
        "reach",
        "dst_reach",
        shiftright(col("shared") + col("dst_shared") - hamming_distance, 1),
    )
    total_size = col("n_shingles") + col("dst_n_shingles")
    is_candidate = (col("scans") | col("dst_scans")) & _meets_threshold(
        max_overlap, total_size, percent
    )
    is_larger = expr(
        "n_shingles > dst_n_shingles OR n_shingles = dst_n_shingles AND component > dst_component"
    )
    return (
        _join_posting_lists(signatures, add_dst_prefix(store(entries)))
        .filter((col("component") != col("dst_component")) & is_larger & is_candidate)
        .select(*signatures.columns, "dst_component", "dst_n_shingles")
        .join(
            disable_broadcast(add_dst_prefix(indexed)),
            ["key", "dst_component", "dst_n_shingles"],
        )
        .filter(is_candidate)
        .selectExpr(
            "set_id AS src",
            "dst_set_id AS dst",
            "component AS src_component",
            "dst_component",
        )
    )


def _join_posting_lists(signatures: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each signature with the entries of its posting list.

    A long list has a small input size but a high fan-out, so AQE does not detect the skew. Signatures that scan such
    a list are salted, and the list is replicated for each salt value.
    """
    num_tasks = task_count(signatures.sparkSession)
    join_keys = ["key", "lane"]
    salt_count = least(ceil(F.count("*") / ROWS_PER_LANE), lit(num_tasks)).alias(
        "lanes"
    )
    hot_keys = store(entries.groupBy("key").agg(salt_count).filter("lanes > 1"))
    unsalted_matches = disable_broadcast(signatures).join(
        entries.join(hot_keys, "key", "left_anti"), "key"
    )
    if hot_keys.isEmpty():
        return unsalted_matches
    salted = signatures.join(hot_keys, "key").withColumn(
        "lane", pmod(xxhash64("set_id"), "lanes")
    )
    replicated = entries.join(hot_keys, "key").withColumn(
        "lane", expr("explode(sequence(0, lanes - 1))")
    )
    left, right = (
        disable_broadcast(side.drop("lanes").repartition(num_tasks, *join_keys))
        for side in (salted, replicated)
    )
    return unsalted_matches.unionByName(left.join(right, join_keys).drop("lane"))
