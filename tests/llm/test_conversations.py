"""Tests for conversation repair. All chat turns here are synthetic."""

import random
import re
from collections import defaultdict
from functools import cache
from hashlib import sha256
from itertools import pairwise, product

import pytest

from blockweir.llm import audit_trails, queries
from blockweir.llm.audit_trails import Trail
from blockweir.llm.conversations import repair_conversations
from blockweir.llm.corpus import SCHEMAS
from blockweir.llm.turn_grammar import NO_TURN, EditCosts, Grammar
from tests.llm.support import get_dataset_path, read_table_rows
from tests.support import assert_same_rows, make_df, tuples

COLUMNS = ["conv_id", "turn", "role", "text"]


def make_turns_df(spark, rows: list[tuple]):
    schema = f"{SCHEMAS['conversations']}, position string, salt string, edit string, cost string, `a.b` string"
    return make_df(
        spark, schema, [dict(zip(COLUMNS, row)) for row in rows]
    ).repartition(3)


def find_best_repair(turns: list[tuple[str, str, str]]) -> tuple[int, str, tuple]:
    """Return the optimal (cost, audit, lines) for (role, text, fault) turns by suffix recursion on full strings."""

    @cache
    def solve(index: int, prev_role: str, num_inserted: int) -> tuple:
        next_role = "assistant" if prev_role == "u" else "user"
        candidates = (
            [(2, "I", (f"{next_role}:",), index, next_role[0], num_inserted + 1)]
            if num_inserted < 3
            else []
        )
        if index < len(turns):
            role, text, fault = turns[index]
            candidates.append((3, "D", (), index + 1, prev_role, 0))
            if fault in "t-":
                candidates.append(
                    (
                        2 + (fault == "t"),
                        "R",
                        (f"{next_role}:{text}",),
                        index + 1,
                        next_role[0],
                        0,
                    )
                )
                if prev_role + role[:1] in ("^s", "^u", "su", "ua", "au"):
                    candidates.append(
                        (
                            int(fault == "t"),
                            "K",
                            (f"{role}:{text}",),
                            index + 1,
                            role[0],
                            0,
                        )
                    )
        results = [
            tuple(head + tail for head, tail in zip(edit[:3], solve(*edit[3:])))
            for edit in candidates
        ]
        return min(
            [
                *results,
                (0 if index == len(turns) and prev_role in "^a" else 10**9, "", ()),
            ]
        )

    return solve(0, "^", 0)


def brute_force_repair(rows: list[tuple], ids=()) -> list[tuple]:
    conversations = defaultdict(list, {conv_id: [] for conv_id in ids})
    for conv_id, *turn in sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    ):
        conversations[conv_id].append(tuple(turn))
    results = []
    for conv_id, conv_rows in conversations.items():
        turns = []
        for i, (_, role, text) in enumerate(conv_rows):
            is_duplicate = (role, text) in [row[1:] for row in conv_rows[:i]]
            stripped = (text or "").strip(" \t\n\v\f\r")
            turns.append(
                (
                    role or "",
                    text,
                    (
                        "b"
                        if not stripped
                        else "d" if is_duplicate else "-t"[stripped[-1] not in ".!?"]
                    ),
                )
            )
        turn_numbers = {turn for turn, _, _ in conv_rows if turn is not None}
        num_missing = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [[turn[2] for turn in turns].count(fault) for fault in "bdt"]
        invalid_transitions = sum(
            (prev[0][:1] + curr[0][:1]) not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        )
        cost, audit, lines = find_best_repair(turns)
        results.append(
            (
                conv_id,
                num_missing,
                *fault_counts,
                invalid_transitions,
                cost,
                audit,
                sha256("\n".join(lines).encode()).hexdigest(),
            )
        )
    return results


def make_messy_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
    endings = [".", "!", "? \n", "", "\u00a0", ".\u2003", "é"]
    rows = []
    for conv_id in [None, *range(120)]:
        for turn in range(150 if conv_id == 7 else rng.randrange(1, 9)):
            text = rng.choice(
                [
                    None,
                    "",
                    " \t\r",
                    *[f"said {rng.randrange(12)}{rng.choice(endings)}"] * 17,
                ]
            )
            turn_number = rng.choice([None, turn - 1, 2 * turn, *[turn] * 9])
            rows += [(conv_id, turn_number, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [3]
            )
    return [
        *rows,
        (200, 0, "user", "long " * 400_000 + "?"),
        *[(201, 0, "user", "again.")] * 100,
    ]


@pytest.mark.parametrize("run_turns", [1, 4, 1000])
def test_repairs_match_brute_force_for_any_chunk_size(spark, run_turns):
    rows = make_messy_rows(run_turns)
    repair = repair_conversations(make_turns_df(spark, rows), run_turns=run_turns)
    summary_df = repair.summary(expected=make_turns_df(spark, [(999,), (999,), (3,)]))
    assert_same_rows(tuples(summary_df), brute_force_repair(rows, ids=[999]))

    repaired_roles = defaultdict(list)
    for conv_id, turn, role, _ in tuples(repair.turns()):
        assert turn == len(repaired_roles[conv_id])
        repaired_roles[conv_id].append(role[0])
    assert all(
        re.fullmatch("s?(ua)+", "".join(initials))
        for initials in repaired_roles.values()
    )


def test_edits_match_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief"),
        (1, 2, "assistant", "Hi!"),
        (1, 3, "user", " "),
        (1, 4, "user", "Why?"),
    ]
    edits_df = (
        repair_conversations(make_turns_df(spark, rows))
        .edits.orderBy("step")
        .drop("conv_id", "step")
    )
    assert [tuple(row) for row in edits_df.collect()] == [
        ("K", 1, 0, "system", 0, "system", "Be brief"),
        ("I", 2, None, None, 1, "user", ""),
        ("K", 0, 2, "assistant", 2, "assistant", "Hi!"),
        ("D", 3, 3, "user", None, None, None),
        ("K", 0, 4, "user", 3, "user", "Why?"),
        ("I", 2, None, None, 4, "assistant", ""),
    ]


def test_repair_query_matches_brute_force_on_sample_dataset(spark):
    rows = [
        tuple(row[name] for name in COLUMNS)
        for row in read_table_rows(get_dataset_path("sf0.01"), "conversations")
    ]
    assert_same_rows(
        tuples(queries.conversation_repairs(spark, get_dataset_path("sf0.01"))),
        brute_force_repair(rows),
    )


def test_empty_input(spark):
    repair = repair_conversations(make_turns_df(spark, []))
    assert repair.summary().count() == repair.turns().count() == 0


@pytest.mark.parametrize("modulus", [1, 3, audit_trails.HASH_MODULUS])
def test_edits_are_optimal_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(audit_trails, "HASH_MODULUS", modulus)
    grammar = Grammar(EditCosts())
    turn_types = list(product("suax", "dt-"))
    rng = random.Random(modulus)
    short_patterns = (
        pattern
        for length in (1, 2, 3)
        for pattern in product(turn_types, repeat=length)
    )
    for pattern in (
        *short_patterns,
        *(rng.choices(turn_types, k=rng.randrange(4, 60)) for _ in range(300)),
    ):
        edits = grammar.edits(*map("".join, zip(*pattern)), NO_TURN, None)
        actual = sum(edit.cost for edit in edits), "".join(edit.edit for edit in edits)
        assert (
            actual
            == find_best_repair([(role, "", fault) for role, fault in pattern])[:2]
        )


def test_compares_long_trails_without_materializing_symbols(monkeypatch):
    common_prefix = Trail()
    for symbol in range(1000):
        common_prefix = Trail(common_prefix, symbol % 7)
    low = Trail(common_prefix, 1)
    high = Trail(common_prefix, 2)
    for _ in range(5000):
        low, high = Trail(low, 8), Trail(high, 0)
    monkeypatch.delattr(Trail, "symbols")
    assert low < high and not high < low


def test_edit_costs_determine_repair_and_must_be_positive():
    assert [
        edit.edit
        for edit in Grammar(EditCosts(delete=1)).edits("uua", "---", NO_TURN, None)
    ] == ["D", "K", "K"]
    with pytest.raises(ValueError, match="at least 1"):
        Grammar(EditCosts(insert=0))
