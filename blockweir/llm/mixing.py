"""Mix sources to target weights with Pareto order sampling (Rosén, 1997). Uses only DataFrame functions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    log,
    log1p,
    log2,
    sequence,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from blockweir.llm.corpus import (
    disable_broadcast,
    deduplicate_by_id,
    store,
    unique_column_name,
    word_count,
)
from blockweir.operators.keyed import join_lookup
from blockweir.operators.running import with_row_numbers, over_earlier, total

Weights = Callable[[DataFrame], DataFrame]
"""Adds a `weight` to a table with one row per `source`."""

# Importance is quantized to this many grades per doubling, which bounds the number of distinct grades per source.
_GRADES_PER_DOUBLING = 16


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Return a transform that assigns weights by source name. Unlisted sources get weight 0."""
    weight = lit(0.0)
    for source, value in weights.items():
        weight = when(col("source").eqNullSafe(source), float(value)).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def repeating_weights(pattern: Sequence[float]) -> Weights:
    """Return a transform that cycles through the weights in `pattern`, over sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_numbers(
            sources.withColumn("unnamed", isnull("source")),
            ["unnamed", "source"],
            "place",
        )
        weight = lit([float(value) for value in pattern])[
            (col("place") % len(pattern)).cast("int")
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    importance: Callable[[Column], Column] = lambda size: lit(1.0),
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample so that sources contribute in proportion to their weights.

    The total budget is `share` times the corpus word count. Each source is capped at `max_copies` times its own word
    count, and any shortfall is redistributed among the other sources by weight. Each document first gets one copy per
    full pass over its source that fits in the target. For the remainder, the probability of one extra copy is
    proportional to `importance`, an expression over the document's size and any column of `docs`. Documents whose
    probability reaches 1 are always selected. The others are ranked by random odds divided by inclusion odds, and the
    sample is a prefix of that ranking. The sample size is fixed in words: a source misses its target by at most half a
    document.

    Returns `doc_id`, `size` (words), `source_size`, `target`, `taken` (words across all copies), `copies` and `source`.
    Random draws depend only on `doc_id` and `seed`, and ties go to the smaller id, so results are deterministic. Null
    is treated as a regular source. Documents without words get no copies, and long documents are never split. Null or
    non-positive importance defaults to 1. Rows with a null id are dropped and the rest are deduplicated by id. Other
    columns are ignored. Empty input produces empty output.
    """
    deduped = deduplicate_by_id(docs)
    size_col = unique_column_name(deduped, "size")
    grade = F.round(log2(importance(col(size_col))) * _GRADES_PER_DOUBLING).try_cast(
        "int"
    )
    doc_stats = store(
        deduped.withColumn(size_col, word_count()).select(
            "doc_id",
            "source",
            concat_ws("", isnull("source").cast("string"), "source").alias(
                "source_key"
            ),
            col(size_col).alias("size"),
            coalesce(when(col(size_col) > 0, grade), lit(0)).alias("grade"),
        )
    )
    grade_stats = store(
        doc_stats.groupBy("source_key", "source", "grade").agg(
            F.sum("size").alias("words"), count("*").alias("docs")
        )
    )
    sources = grade_stats.groupBy("source_key", "source").agg(
        F.sum("words").alias("source_size"), F.sum("docs").alias("source_docs")
    )
    targets = _compute_source_targets(store(weights(sources)), share, max_copies)
    docs_with_plan = join_lookup(
        doc_stats, store(_build_sampling_plans(grade_stats, targets)), "source_key"
    )
    copies = when(
        col("size") > 0, col("whole_copies") + col("drawn").cast("int")
    ).otherwise(0)
    return _pareto_sample(docs_with_plan, seed).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        "source",
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each document in `docs` according to its `copies` in `mix`."""
    copy_col = unique_column_name(docs, "copy")
    sampled_ids = mix.filter("copies > 0").select(
        "doc_id", explode(sequence(lit(1), "copies")).alias(copy_col)
    )
    return (
        disable_broadcast(deduplicate_by_id(docs))
        .join(sampled_ids, "doc_id")
        .drop(copy_col)
    )


def _compute_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target`: its weight times a shared multiplier, up to its cap.

    Each iteration redistributes the budget that capped sources cannot fill. This is Newton's method on a concave
    function, so it converges in a few iterations, each collecting only three aggregates to the driver.
    """
    cap = col("source_size") * float(max_copies)
    word_budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    multiplier, prev_n_capped = 0.0, -1
    while True:
        is_capped = (col("weight") > 0) & (cap <= col("weight") * multiplier)
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        multiplier = (word_budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped
    target = least(cap, col("weight") * multiplier)
    whole_copies = coalesce(floor(try_divide(target, "source_size")), lit(0))
    return sources.select(
        "source_key",
        "source_size",
        "source_docs",
        target.alias("target"),
        whole_copies.alias("whole_copies"),
        (target - whole_copies * col("source_size")).alias("rest"),
    )


def _importance() -> Column:
    return F.pow(2.0, col("grade") / _GRADES_PER_DOUBLING)


def _build_sampling_plans(grade_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's `scale`, such that probabilities of min(1, scale * importance) sample `rest` words on average.

    Assuming all higher grades are always selected gives one candidate scale per grade; the largest is the correct one.
    """
    grade_window = Window.partitionBy("source_key").orderBy("grade")
    running_totals = grade_stats.filter("words > 0").select(
        "source_key",
        F.sum("words").over(grade_window).alias("open_words"),
        F.sum(col("words") * _importance()).over(grade_window).alias("open_mass"),
    )
    guaranteed_words = col("source_size") - col("open_words")
    scale = F.max(try_divide(col("rest") - guaranteed_words, "open_mass"))
    return (
        targets.join(running_totals, "source_key", "left")
        .groupBy(*targets.columns)
        .agg(coalesce(scale, lit(0.0)).alias("scale"))
    )


def _pareto_sample(docs_with_plan: DataFrame, seed: int) -> DataFrame:
    """Flag a document as `drawn` if its probability is 1 or its midpoint is within `rest` words in Pareto order."""
    prob = least(col("scale") * _importance(), lit(1.0))
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / float(
        1 << 52
    )
    # Extreme log odds sort documents with probability 1 first and those with probability 0 last.
    inclusion_log_odds = (
        when(prob >= 1, 1e4).when(prob <= 0, -1e4).otherwise(_log_odds(prob))
    )
    ranked = docs_with_plan.withColumn("rank", _log_odds(uniform) - inclusion_log_odds)
    # Split a source of n documents into about sqrt(n) ranges, so no single task sorts a whole source.
    range_id = floor(col("rank") * sqrt("source_docs") / 16)
    with_offsets = over_earlier(
        ranked, ["source_key"], ["rank", "doc_id"], range_id, words_before=total("size")
    )
    return with_offsets.withColumn(
        "drawn", (prob >= 1) | (col("words_before") + col("size") / 2 < col("rest"))
    )


def _log_odds(prob: Column) -> Column:
    return log(prob) - log1p(-prob)
