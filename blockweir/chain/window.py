"""The rules by which a job judges a download round against its window, the blocks it accepted most recently.

Each verdict changes the window that the next one depends on, so this part runs as plain Python inside tasks.
It sees only numbers and hashes.
"""

from collections import OrderedDict
from collections.abc import Callable, Iterable

OK = "OK"
REORG = "REORG"
STEP_BACK = "STEP_BACK"
INTERRUPTED = "INTERRUPTED"
TOO_DEEP = "TOO_DEEP"
IGNORED = "IGNORED"
LATE = "LATE"

# `open_status` is the status of a round that has been judged only in part; it is null in a saved checkpoint.
CHECKPOINT_FIELDS = """
    blocks array<struct<block_number bigint, block_hash string>>,
    last_round bigint, last_status string, open_status string, trace_to bigint"""

VERDICT_FIELDS = """
    round_no bigint, arrival bigint, is_light boolean, block_count bigint, last_block bigint,
    status string, head bigint, trace_to bigint"""

_EMPTY_CHECKPOINT = {
    "blocks": [],
    "last_round": None,
    "last_status": None,
    "open_status": None,
    "trace_to": None,
}

# Hashes by ascending block number, from the tail to the head.
Window = OrderedDict[int, str]

# Gives a round's status and, if the round leaves the window's branch, the number at which it does.
# A long round comes in several downloads; the status is None while those so far leave it open.
Rule = Callable[[Window, dict], tuple[str | None, int | None]]


def verify_first(window: Window, download: dict) -> tuple[str | None, int | None]:
    """The rule for public chains: a round that contradicts the window is never published as it is.

    The job rewinds if the window shows where the branches part (REORG), looks further back if it does not yet
    (STEP_BACK), and ends if that point lies beyond the window (TOO_DEEP).
    """
    if not download["continuous"]:
        return INTERRUPTED, None
    if not window:
        return OK, None
    tail = next(iter(window))
    head = next(reversed(window))
    first = download["first_block"]
    if first > head + 1:
        return INTERRUPTED, None
    claimed = dict(
        enumerate([download["parent_hash"], *download["hashes"]], start=first - 1)
    )
    in_reach = range(max(first, tail), first + len(download["hashes"]))
    unknown = next(
        (number for number in in_reach if window.get(number) != claimed[number]), None
    )
    if unknown is None:
        return (OK if in_reach else TOO_DEEP) if download["closes"] else None, None
    if window.get(unknown - 1) == claimed[unknown - 1]:
        return (OK, None) if unknown > head else (REORG, unknown)
    return (STEP_BACK, unknown) if unknown > tail + 1 else (TOO_DEEP, None)


def follow_forks(window: Window, download: dict) -> tuple[str, int | None]:
    """The rule for test networks, which announce single blocks: any new child of a held block is the head."""
    number = download["first_block"]
    is_new_child = (
        window.get(number - 1) == download["parent_hash"]
        and window.get(number) != download["hashes"][0]
    )
    return (OK, number) if is_new_child or not window else (IGNORED, None)


def advance_checkpoint(
    checkpoint: dict | None,
    downloads: Iterable[dict],
    size: int,
    rule: Rule,
    guessing: bool = False,
) -> tuple[dict, list[dict]]:
    """Judge rounds in order from a checkpoint; return the checkpoint after them and their verdicts.

    Rounds that the checkpoint has passed are LATE and change nothing. When `guessing`, the start is unknown and the
    window may have begun on a stray round. So it never ends the job, and is given up once more rounds in a row have
    lost touch with it than it was built from.
    """
    state = dict(checkpoint or _EMPTY_CHECKPOINT)
    window = OrderedDict(
        (block["block_number"], block["block_hash"]) for block in state["blocks"]
    )
    verdicts, in_touch, out_of_touch = [], 0, 0
    for download in downloads:
        if state["last_status"] == TOO_DEEP and not guessing:
            break
        if (
            state["last_round"] is not None
            and download["round_no"] <= state["last_round"]
        ):
            if download["closes"]:
                verdicts.append(
                    download
                    | {
                        "status": LATE,
                        "head": next(reversed(window), None),
                        "trace_to": None,
                    }
                )
            continue
        if state["open_status"] is None:
            decided, trace_to = _apply_rule(window, download, rule)
            if guessing and _is_disconnected(window, download, decided):
                out_of_touch += 1
            elif decided == OK:
                in_touch, out_of_touch = in_touch + 1, 0
            if out_of_touch > in_touch:
                window.clear()
                (decided, trace_to), in_touch, out_of_touch = (
                    _apply_rule(window, download, rule),
                    1,
                    0,
                )
            # Forgetting the round before lets a guess that starts inside a long round reach the true state.
            state.update(
                last_round=None,
                last_status=None,
                open_status=decided,
                trace_to=trace_to,
            )
        status = state["open_status"]
        if status == OK and not download["is_light"]:
            extend(window, download, size)
        if download["closes"]:
            state.update(
                last_round=download["round_no"], last_status=status, open_status=None
            )
            head = next(reversed(window), None)
            verdicts.append(
                download
                | {"status": status, "head": head, "trace_to": state["trace_to"]}
            )
    state["blocks"] = [
        {"block_number": number, "block_hash": block_hash}
        for number, block_hash in window.items()
    ]
    return state, verdicts


def _apply_rule(
    window: Window, download: dict, rule: Rule
) -> tuple[str | None, int | None]:
    """Apply the rule and drop the blocks that it replaces. Returns the status and where a trace should end."""
    status, fork = rule(window, download)
    if status == STEP_BACK:
        return status, fork - 1
    if fork is not None:
        truncate_window(window, fork)
    return status, None


def _is_disconnected(window: Window, download: dict, status: str) -> bool:
    beyond = (
        download["continuous"]
        and download["first_block"] > next(reversed(window), -1) + 1
    )
    return beyond or status == TOO_DEEP


def truncate_window(window: Window, number: int) -> int:
    """Drop the blocks from a number up, and tell how many these were."""
    held = len(window)
    while window and next(reversed(window)) >= number:
        window.popitem()
    return held - len(window)


def extend(window: Window, download: dict, size: int) -> None:
    """Add a download's blocks above the head, and keep the `size` highest."""
    head = next(reversed(window), -1)
    window.update(
        block
        for block in enumerate(download["hashes"], download["first_block"])
        if block[0] > head
    )
    while len(window) > size:
        window.popitem(last=False)
