"""Repair conversation structure with minimum-cost edits, keeping an audit trail of every edit.

Turns are numbered in one range-partitioned sort and split into runs of bounded length, so long conversations are
distributed across tasks. Each run of a long conversation is summarized by its state-to-state transition costs. A single
search over these summaries determines the states at run boundaries, and each run then computes its edits independently.
The searches use only two characters per turn (role initial and fault code), never the text.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    expr,
    inline,
    isnull,
    lag,
    lead,
    left,
    length,
    lit,
    posexplode,
    regexp_count,
    right,
    sha2,
    spark_partition_id,
    struct,
    try_subtract,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from blockweir.functions.common import or_zero, collect_sorted_list
from blockweir.functions.quantities import div
from blockweir.llm.corpus import store, materialization_settings
from blockweir.llm.turn_grammar import NO_TURN, EditCosts, EditPath, Grammar
from blockweir.llm.words import WHITE_SPACE
from blockweir.operators.running import with_row_numbers

TURNS_PER_RUN = 16_384

_FAULT_CODES = {"blank": "b", "duplicate": "d", "truncated": "t"}
_VALID_ROLE_PAIR_PATTERN = "s(?=u)|u(?=a)|a(?=u)"
_TRANSITIONS_SCHEMA = (
    "array<struct<source int, target int, cost bigint, rank int, turns bigint>>"
)
_PATH_SCHEMA = "array<struct<source int, target int, turns_before bigint>>"
_EDITS_SCHEMA = (
    "array<struct<offset int, edit string, cost bigint, place int, new_role string>>"
)
_DIGESTS_SCHEMA = "conv_id bigint, cost bigint, audit string, repaired_sha256 string"
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class RepairResult:
    """The faults detected in a set of conversations and the edits that repair them.

    `faults` has one row per conversation: `gaps` (turn numbers missing between its minimum and maximum), the counts of
    `blank`, `duplicate` and `truncated` turns, and `illegal`, the count of invalid role transitions between adjacent
    turns. `edits` has one row per edit, ordered by `step` within each `conv_id`: the `edit` code and its `cost`, the
    `old_turn` and `old_role`, and the resulting zero-based `turn`, `role` and `text`, which are null for a deletion.
    """

    faults: DataFrame
    edits: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired conversations in the input format."""
        return self.edits.where("edit <> 'D'").select("conv_id", "turn", "role", "text")

    def summary(self, expected: DataFrame | None = None) -> DataFrame:
        """Return each conversation's fault counts, total `cost`, edit codes (`audit`) and `repaired_sha256`.

        The digest covers the repaired turns, formatted as `role:text` and joined by newlines. Hashing is sequential,
        so each conversation streams through a single task. A `conv_id` in `expected` that has no turns gets zeros,
        an empty audit and the digest of the empty string.
        """
        line = concat("role", lit(":"), "text").cast("binary").alias("line")
        edit_rows = self.edits.select("conv_id", "step", "edit", "cost", line)
        if expected is not None:
            expected_ids = expected.select(col("conv_id").cast("bigint")).distinct()
            edit_rows = edit_rows.unionByName(
                expected_ids.selectExpr("conv_id", "'' AS edit", "0L AS cost"),
                allowMissingColumns=True,
            )
        sorted_edits = (
            edit_rows.repartition("conv_id")
            .sortWithinPartitions("conv_id", "step")
            .drop("step")
        )
        digests = sorted_edits.mapInArrow(
            partial(_compute_digests, _ddl_to_arrow_type(_DIGESTS_SCHEMA)),
            _DIGESTS_SCHEMA,
        )
        fault_counts = self.faults.withColumnRenamed("conv_id", "counted_id")
        return digests.join(
            fault_counts, col("conv_id").eqNullSafe(col("counted_id")), "left"
        ).select(
            "conv_id",
            *map(or_zero, ["gaps", *_FAULT_CODES, "illegal"]),
            "cost",
            "audit",
            "repaired_sha256",
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), run_turns: int = TURNS_PER_RUN
) -> RepairResult:
    """Repair each conversation so it is either empty or an optional system turn followed by user/assistant pairs.

    `turns` has `conv_id`, `turn`, `role` and `text`. Roles are matched by their first letter. A turn can be kept (K),
    relabeled as user or assistant (R) or deleted (D), and an empty turn can be inserted (I). Each turn gets the first
    matching fault: blank if it contains only ASCII whitespace, duplicate if an earlier turn in the conversation has the
    same role and text, truncated if it does not end in `.`, `!` or `?`. Blank and duplicate turns are always deleted.
    Ties between minimum-cost repairs are broken lexicographically by edit code; `run_turns` does not affect the result.

    Turns are ordered by `turn`, then role, then text, with nulls first. Null text is blank, a null role is invalid in
    any position, and rows with a null `conv_id` form one conversation. Repeated rows count as duplicates. Text is never
    truncated during processing. Other columns are ignored, and empty input gives empty output.
    """
    grammar = Grammar(costs)
    id_columns = (col(name).cast("bigint").alias(name) for name in ("conv_id", "turn"))
    # Salting lets the sort split many identical rows across partitions. The salt is stable across task retries.
    salted_turns = turns.select(
        *id_columns, "role", "text", spark_partition_id().alias("salt")
    )
    with materialization_settings(turns.sparkSession):
        numbered_turns = with_row_numbers(
            salted_turns, salted_turns.columns, "position"
        )
    runs = _runs(numbered_turns, run_turns)
    return RepairResult(
        _count_faults(numbered_turns, runs),
        store(_apply_edits(_plan_edits(runs, grammar), numbered_turns)),
    )


def _runs(numbered_turns: DataFrame, run_turns: int) -> DataFrame:
    """Return one row per run with its start position, role initials, fault codes and context from adjacent runs."""
    trimmed_text = btrim(coalesce("text", lit("")), lit(WHITE_SPACE.decode()))
    role_initial = left("role", lit(1))
    turn_features = store(
        numbered_turns.select(
            "conv_id",
            "position",
            when(role_initial.isin(*"sua"), role_initial)
            .otherwise("x")
            .alias("initial"),
            right(trimmed_text, lit(1)).alias("last_sign"),
            "role",
            unhex(sha2("text", 256)).alias("digest"),
        )
    )
    first_occurrences = turn_features.groupBy("conv_id", "role", "digest").agg(
        F.min("position").alias("position")
    )
    fault_code = expr("""
        CASE WHEN last_sign = '' THEN 'b'
             WHEN is_first IS NULL THEN 'd'
             WHEN last_sign NOT IN ('.', '!', '?') THEN 't'
             ELSE '-' END""")
    run_window = Window.partitionBy("conv_id").orderBy("starts")
    return store(
        turn_features.join(
            first_occurrences.selectExpr("position", "true AS is_first").hint("merge"),
            "position",
            "left",
        )
        .withColumn("letters", struct("initial", fault_code.alias("fault")))
        .groupBy("conv_id", div("position", run_turns))
        .agg(
            F.min("position").alias("starts"),
            collect_sorted_list("letters", by=["position"]).alias("letters"),
        )
        .withColumns(
            {
                "initials": array_join("letters.initial", ""),
                "faults": array_join("letters.fault", ""),
            }
        )
        .select("conv_id", "starts", "initials", "faults")
        .withColumn("initial_before", lag(right("initials", lit(1))).over(run_window))
        .withColumn(
            "is_whole",
            isnull("initial_before") & lead("starts").over(run_window).isNull(),
        )
    )


def _count_faults(numbered_turns: DataFrame, runs: DataFrame) -> DataFrame:
    initials = concat_ws("", "initial_before", "initials")
    fault_counts = runs.select(
        "conv_id",
        *(
            regexp_count("faults", lit(code)).alias(name)
            for name, code in _FAULT_CODES.items()
        ),
        (
            length(initials) - 1 - regexp_count(initials, lit(_VALID_ROLE_PAIR_PATTERN))
        ).alias("illegal"),
    )
    missing_count = try_subtract(F.max("turn"), F.min("turn")) - (
        count_distinct("turn") - 1
    )
    gap_counts = numbered_turns.groupBy("conv_id").agg(
        when(count("turn") > 0, missing_count).otherwise(0).alias("gaps")
    )
    all_counts = gap_counts.unionByName(fault_counts, allowMissingColumns=True)
    return all_counts.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in all_counts.columns[1:])
    )


def _plan_edits(runs: DataFrame, grammar: Grammar) -> DataFrame:
    """Return one row per edit, with the `position` of the edited turn or, for an insertion, the adjacent turn."""

    def make_udf(function, return_type: str):
        arrow_type = _ddl_to_arrow_type(return_type)
        return arrow_udf(
            lambda *columns: function(grammar, arrow_type, *columns), return_type
        ).asNondeterministic()

    best_paths = (
        runs.where("NOT is_whole")
        .withColumn(
            "run",
            struct(
                "starts",
                make_udf(_compute_transitions, _TRANSITIONS_SCHEMA)(
                    "initials", "faults"
                ).alias("crossings"),
            ),
        )
        .groupBy("conv_id")
        .agg(collect_sorted_list("run", by=["starts"]).alias("runs"))
        .select(
            col("runs.starts").alias("starts"),
            make_udf(_find_best_paths, _PATH_SCHEMA)("runs.crossings").alias("leg"),
        )
        .select(inline(arrays_zip("starts", "leg")))
        .select("starts", "leg.*")
    )
    return (
        runs.join(best_paths, "starts", "left")
        .fillna({"source": NO_TURN, "turns_before": 0})
        .withColumn(
            "edits",
            make_udf(_compute_edits, _EDITS_SCHEMA)(
                "initials", "faults", "source", "target"
            ),
        )
        .select(
            "conv_id",
            "starts",
            "turns_before",
            posexplode("edits").alias("number", "made"),
        )
        .selectExpr(
            "conv_id",
            "struct(starts, number) AS step",
            "starts + made.offset AS position",
            "turns_before + made.place AS place",
            *(f"made.{name}" for name in ("edit", "cost", "new_role")),
        )
    )


def _apply_edits(edits: DataFrame, numbered_turns: DataFrame) -> DataFrame:
    return (
        edits.hint("merge")
        .join(numbered_turns.select("position", "turn", "role", "text"), "position")
        .selectExpr(
            "conv_id",
            "step",
            "edit",
            "cost",
            "if(edit = 'I', NULL, turn) AS old_turn",
            "if(edit = 'I', NULL, role) AS old_role",
            "if(edit = 'D', NULL, place) AS turn",
            "if(edit = 'D', NULL, coalesce(new_role, role)) AS role",
            "CASE edit WHEN 'D' THEN NULL WHEN 'I' THEN '' ELSE text END AS text",
        )
    )


def _compute_transitions(
    grammar: Grammar, arrow_type: pa.DataType, initials: pa.Array, faults: pa.Array
) -> pa.Array:
    return pa.array(
        list(map(grammar.crossings, initials.to_pylist(), faults.to_pylist())),
        arrow_type,
    )


def _find_best_paths(
    grammar: Grammar, arrow_type: pa.DataType, conversations: pa.Array
) -> pa.Array:
    def find_path(runs: pa.ListScalar) -> list[tuple]:
        return list(
            grammar.route(
                [[EditPath(**transition) for transition in run.as_py()] for run in runs]
            )
        )

    return pa.array(list(map(find_path, conversations)), arrow_type)


def _compute_edits(
    grammar: Grammar, arrow_type: pa.DataType, *columns: pa.Array
) -> pa.Array:
    """Compute edits once per distinct run pattern in the batch, since most conversations share a few patterns."""
    patterns: dict[tuple, int] = {}
    indices = [
        patterns.setdefault(run, len(patterns))
        for run in zip(*(column.to_pylist() for column in columns))
    ]
    return pa.array([grammar.edits(*pattern) for pattern in patterns], arrow_type).take(
        pa.array(indices, pa.int64())
    )


def _compute_digests(
    arrow_type: pa.DataType, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def summarize_edits(conv_id: int | None, edits: Iterable[tuple]) -> tuple:
        total_cost = 0
        audit = bytearray()
        digest = hashlib.sha256()
        separator = b""
        for _, edit_code, cost, line in edits:
            total_cost += cost
            audit += edit_code.encode()
            if line is not None:
                digest.update(separator + line)
                separator = b"\n"
        return conv_id, total_cost, audit.decode(), digest.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for summaries in batched(
        (summarize_edits(*group) for group in groupby(rows, itemgetter(0))),
        _DIGESTS_PER_BATCH,
    ):
        yield pa.RecordBatch.from_struct_array(pa.array(summaries, arrow_type))


def _ddl_to_arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))
