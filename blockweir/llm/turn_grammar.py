"""Minimum-cost edits that make a sequence of turns match the chat grammar `(system? (user assistant)+)?`.

Each turn is encoded as a role code (s for system, u for user, a for assistant, x for any other) and a defect code
(b for blank, d for duplicate, t for truncated, - for none). Edit operations are also encoded by their initials.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

from blockweir.llm.audit_trails import Transition, Trail, find_min_cost_trails

# Automaton states, named after the most recent turn.
NO_TURN, SYSTEM, USER, ASSISTANT = STATES = range(4)

_TRANSITIONS = {
    (NO_TURN, "s"): SYSTEM,
    (NO_TURN, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
_CLOSING_EDITS = {NO_TURN: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

# Edit scripts for one turn: up to two insertions, then Delete, Keep or Rerole. A third insertion would reach the same
# state as the first. The scripts are prefix-free, so lists of their indexes sort like the concatenated scripts.
_EDIT_SCRIPTS = sorted("I" * insertions + op for insertions in range(3) for op in "DKR")


class EditCosts(NamedTuple):
    """The cost of each edit. Keeping a turn is free; `truncated` is a penalty for each truncated turn not deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Edit(NamedTuple):
    """An edit to, or an insertion next to, the input turn at `offset`. `place` counts the preceding output turns."""

    offset: int
    edit: str
    cost: int
    place: int
    new_role: str | None


class EditPath(NamedTuple):
    """A segment's optimal edit script between two states: its cost, lexicographic rank and number of output turns."""

    source: int
    target: int
    cost: int
    rank: int
    turns: int


class Grammar:
    """Finds the minimum-cost edit script under the given `costs`, breaking ties lexicographically."""

    def __init__(self, costs: EditCosts):
        if min(costs.rerole, costs.delete, costs.insert) < 1 or costs.truncated < 0:
            raise ValueError(
                "every edit must cost at least 1, and no cost may be negative"
            )
        self._costs = costs
        self._moves = {
            turn: self._best_moves(*turn) for turn in product("suax", "bdt-")
        }

    def edits(
        self, roles: str, defects: str, source: int, target: int | None
    ) -> list[Edit]:
        """Return a segment's optimal edits from `source` to `target`, or to the end of the chat if `target` is None."""
        best_paths = self._search(roles, defects, source)
        closing_ops = ""
        if target is None:
            target = self._best_end(best_paths)
            closing_ops = _CLOSING_EDITS[target]
        edits = []
        state = source
        offset = 0
        output_idx = 0
        for op in _to_edit_script(best_paths[target][1]) + closing_ops:
            turn_idx = min(offset, len(roles) - 1)
            new_role = _expected_role(state) if op in "IR" else None
            state, cost = self._apply(op, state, roles[turn_idx], defects[turn_idx])
            edits.append(Edit(turn_idx, op, cost, output_idx, new_role))
            offset = offset + (op != "I")
            output_idx = output_idx + (op != "D")
        return edits

    def crossings(self, roles: str, defects: str) -> list[EditPath]:
        """Summarize a segment of a chat as the optimal edit path for each reachable (source, target) state pair."""
        paths = sorted(
            (_to_edit_script(trail), source, target, cost)
            for source in STATES
            for target, (cost, trail) in self._search(roles, defects, source).items()
        )
        return [
            EditPath(source, target, cost, rank, len(script) - script.count("D"))
            for rank, (script, source, target, cost) in enumerate(paths)
        ]

    def route(
        self, segments: Sequence[Sequence[EditPath]]
    ) -> Iterator[tuple[int, int | None, int]]:
        """Given each segment's `crossings`, yield its optimal source, target and number of preceding output turns."""
        best_paths = find_min_cost_trails(
            NO_TURN, ([Transition(*path[:4]) for path in paths] for paths in segments)
        )
        output_turns = 0
        for segment_num, (paths, rank) in enumerate(
            zip(segments, best_paths[self._best_end(best_paths)][1].symbols()), 1
        ):
            yield paths[rank].source, (
                paths[rank].target if segment_num < len(segments) else None
            ), output_turns
            output_turns += paths[rank].turns

    def _search(
        self, roles: str, defects: str, source: int
    ) -> dict[int, tuple[int, Trail]]:
        return find_min_cost_trails(
            source, map(self._moves.__getitem__, zip(roles, defects))
        )

    def _best_end(self, best_paths: dict[int, tuple[int, Trail]]) -> int:
        def total_cost_key(state: int) -> tuple[int, Trail]:
            cost, trail = best_paths[state]
            return cost + len(_CLOSING_EDITS[state]) * self._costs.insert, trail

        return min(best_paths, key=total_cost_key)

    def _best_moves(self, role: str, defect: str) -> list[Transition]:
        best: dict[tuple[int, int], Transition] = {}
        for source, (symbol, script) in product(STATES, enumerate(_EDIT_SCRIPTS)):
            state, total_cost = source, 0
            for op in script:
                state, cost = self._apply(op, state, role, defect)
                total_cost += cost
            if state is not None and (
                (source, state) not in best or total_cost < best[source, state].cost
            ):
                best[source, state] = Transition(source, state, total_cost, symbol)
        return list(best.values())

    def _apply(
        self, op: str, state: int, role: str, defect: str
    ) -> tuple[int | None, int]:
        """Return the next state (None if the edit is not allowed) and the cost of the edit."""
        expected_state = _TRANSITIONS[state, _expected_role(state)[0]]
        if op == "I":
            return expected_state, self._costs.insert
        if op == "D":
            return state, self._costs.delete
        if defect in "bd":
            return None, 0
        penalty = self._costs.truncated if defect == "t" else 0
        return (
            (expected_state, self._costs.rerole + penalty)
            if op == "R"
            else (_TRANSITIONS.get((state, role)), penalty)
        )


def _expected_role(state: int) -> str:
    return "assistant" if state == USER else "user"


def _to_edit_script(trail: Trail) -> str:
    return "".join(_EDIT_SCRIPTS[symbol] for symbol in trail.symbols())
