"""Weighted round-robin load balancing across a pool of endpoints."""

from dataclasses import dataclass, field

TIMEOUT = "timeout"


@dataclass
class WeightedRoundRobin:
    """Selects endpoints by interleaved weighted round-robin over `weights`, skipping those in cooldown.

    `position` and `rests` (each endpoint's remaining cooldown turns) are the only mutable state, so saving them
    is enough to resume the rotation.
    """

    weights: list[int]
    position: int = 0
    rests: list[int] = field(default_factory=list)

    def __post_init__(self):
        self.rests = list(self.rests or [0] * len(self.weights))

    def next_seat(self) -> int:
        """Advance the rotation and return the index in `weights` of the next endpoint to call."""
        cycle_length = len(self.weights) * max(self.weights)
        while True:
            round_index, endpoint_index = divmod(
                self.position % cycle_length, len(self.weights)
            )
            self.position = (self.position + 1) % cycle_length
            if self.weights[endpoint_index] > round_index:
                if not self.rests[endpoint_index]:
                    return endpoint_index
                self.rests[endpoint_index] -= 1

    def note_failure(
        self, endpoint_index: int, rpc_method: str, failure: str, rest_turns: int
    ) -> None:
        """Put an endpoint in cooldown for `rest_turns` turns, unless the call timed out or was a `get_latest`."""
        if failure != TIMEOUT and rpc_method != "get_latest":
            self.rests[endpoint_index] = rest_turns
