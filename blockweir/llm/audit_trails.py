"""Shortest-path search over a small state space, breaking ties by the lexicographically smallest edit sequence.

Storing each candidate's edits as a string would take linear time per step. Instead, candidates share common prefixes
as linked nodes, so each step adds one node and ties are resolved by binary lifting in a logarithmic number of jumps.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

HASH_BASE = 1_000_003
HASH_MODULUS = (1 << 61) - 1


class Trail:
    """An immutable linked sequence of small integers, extended by creating a child node. `Trail()` is empty.

    `ancestors[k]` is the trail without its last 2^k symbols, and `hash` is a rolling hash of all symbols.
    """

    __slots__ = ("ancestors", "hash", "symbol")

    def __init__(self, parent: "Trail | None" = None, symbol: int = 0):
        self.symbol = symbol
        self.hash = 0
        self.ancestors = []
        if parent is not None:
            self.hash = (parent.hash * HASH_BASE + symbol + 1) % HASH_MODULUS
            self.ancestors.append(parent)
            while len(next_ancestors := self.ancestors[-1].ancestors) >= len(
                self.ancestors
            ):
                self.ancestors.append(next_ancestors[len(self.ancestors) - 1])

    def symbols(self) -> list[int]:
        return [node.symbol for node in self._back_to_the_start()][::-1]

    def __lt__(self, other: "Trail") -> bool:
        """Compare equal-length trails lexicographically, by the first symbol after their longest common prefix.

        Different hashes prove that two prefixes differ. Matches are verified, so collisions only affect performance.
        """
        left, right = self, other
        for level in reversed(range(len(self.ancestors))):
            if (
                level < len(left.ancestors)
                and left.ancestors[level].hash != right.ancestors[level].hash
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]
        if left.symbol != right.symbol and left.ancestors[0]._spells(
            right.ancestors[0]
        ):
            return left.symbol < right.symbol
        return self.symbols() < other.symbols()

    def _spells(self, other: "Trail") -> bool:
        """Return whether both trails have the same symbols, short-circuiting at the first shared node."""
        for left, right in zip(self._back_to_the_start(), other._back_to_the_start()):
            if left is right or left.symbol != right.symbol:
                return left is right
        return True

    def _back_to_the_start(self) -> Iterator["Trail"]:
        node = self
        while node.ancestors:
            yield node
            node = node.ancestors[0]


class Transition(NamedTuple):
    """A weighted edge between two states, labeled with a symbol."""

    source: int
    target: int
    cost: int
    symbol: int


def find_min_cost_trails(
    start: int, steps: Iterable[Iterable[Transition]]
) -> dict[int, tuple[int, Trail]]:
    """Return the minimum cost, and smallest trail at that cost, for each state reachable by one transition per step."""
    frontier = {start: (0, Trail())}
    for transitions in steps:
        next_frontier = {}
        for source, target, cost, symbol in transitions:
            if source in frontier:
                path_cost, trail = frontier[source]
                best = next_frontier.get(target)
                if best is None or path_cost + cost <= best[0]:
                    candidate = path_cost + cost, Trail(trail, symbol)
                    next_frontier[target] = (
                        candidate if best is None else min(best, candidate)
                    )
        frontier = next_frontier
    return frontier
