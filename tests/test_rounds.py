import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blockweir.chain import rounds, window
from blockweir.chain.rounds import evaluate_rounds, plan_next_steps, extract_round_keys
from blockweir.sinks.checkpoints import Checkpoints, to_resume_points
from tests import brute_force
from tests.support import (
    assert_same_rows,
    block_hash,
    make_raw_blocks,
    make_df,
    job,
    tuples,
)


def download(
    first_block: int, last_block: int, forks: tuple = (), round_no: int = 0
) -> dict:
    return {
        "round_no": round_no,
        "is_light": False,
        "continuous": True,
        "closes": True,
        "first_block": first_block,
        "parent_hash": block_hash(first_block - 1, forks),
        "hashes": [
            block_hash(number, forks) for number in range(first_block, last_block + 1)
        ],
    }


# Each scenario is a window size followed by one tuple per round:
# (first block, last block, forks so far, expected status, expected tail, expected head).
SCENARIOS = {
    "overlaps and gaps": (
        10,
        (0, 10, (), "OK", 1, 10),
        (5, 15, (), "OK", 6, 15),
        (3, 8, (), "OK", 6, 15),
        (17, 20, (), "INTERRUPTED", 6, 15),
        (16, 20, (), "OK", 11, 20),
        (3, 10, (), "TOO_DEEP", 11, 20),
    ),
    "a fork is traced back and resolved": (
        10,
        (0, 15, (), "OK", 6, 15),
        (16, 20, (10,), "STEP_BACK", 6, 15),
        (11, 12, (10,), "STEP_BACK", 6, 15),
        (8, 10, (10,), "REORG", 6, 9),
        (10, 20, (10,), "OK", 11, 20),
    ),
    "a fork at the tail is too deep": (
        10,
        (0, 15, (), "OK", 6, 15),
        (8, 9, (6,), "STEP_BACK", 6, 15),
        (7, 7, (6,), "TOO_DEEP", 6, 15),
    ),
    "a window of one block survives no reorg": (
        1,
        (0, 15, (), "OK", 15, 15),
        (14, 16, (), "OK", 16, 16),
        (17, 18, (16,), "TOO_DEEP", 16, 16),
    ),
}


@pytest.mark.parametrize("name", SCENARIOS)
def test_advance_checkpoint_scenarios(name):
    (window_size, *steps), state = SCENARIOS[name], None
    for round_no, (first_block, last_block, forks, *expected) in enumerate(steps):
        state, (verdict,) = window.advance_checkpoint(
            state,
            [download(first_block, last_block, forks, round_no)],
            window_size,
            window.verify_first,
        )
        assert [
            verdict["status"],
            state["blocks"][0]["block_number"],
            verdict["head"],
        ] == expected


def test_repeated_rounds_are_late_and_rounds_after_job_ends_are_skipped():
    downloads = [
        download(5, 9),
        download(5, 9),
        download(0, 1, round_no=1),
        download(10, 11, round_no=2),
    ]
    _, verdicts = window.advance_checkpoint(None, downloads, 3, window.verify_first)
    assert [verdict["status"] for verdict in verdicts] == ["OK", "LATE", "TOO_DEEP"]


numbers = st.integers(0, 12)


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.sets(numbers),
    numbers,
    st.integers(0, 5),
    st.lists(numbers, max_size=2),
    st.integers(0, 2),
)
def test_verify_first_matches_brute_force(
    stored_numbers, first_block, extra_blocks, forks, known_fork_count
):
    stored_hashes = {
        number: block_hash(number, tuple(forks[:known_fork_count]))
        for number in sorted(stored_numbers)
    }
    blocks = [
        (number, block_hash(number, forks), block_hash(number - 1, forks))
        for number in range(first_block, first_block + extra_blocks + 1)
    ]
    status, fork = window.verify_first(
        stored_hashes, download(first_block, first_block + extra_blocks, forks)
    )
    expected_status, expected_fork = brute_force.validate_round(stored_hashes, blocks)
    assert (status, fork) == (
        expected_status,
        expected_fork if expected_status in ("REORG", "STEP_BACK") else None,
    )


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.sets(numbers),
    numbers,
    st.integers(0, 4),
    st.integers(1, 4),
    st.lists(numbers, max_size=1),
    st.booleans(),
)
def test_splitting_round_does_not_change_result(
    stored_numbers, first_block, split_offset, second_part_size, forks, is_light
):
    blocks = [
        {"block_number": number, "block_hash": block_hash(number)}
        for number in sorted(stored_numbers)
    ]
    initial_state = window.advance_checkpoint(None, [], 1, window.verify_first)[0] | {
        "blocks": blocks
    }
    split_block = first_block + split_offset
    last_block = first_block + split_offset + second_part_size

    def evaluate(*downloads: dict) -> tuple:
        parts = [part | {"is_light": is_light} for part in downloads]
        state, (verdict,) = window.advance_checkpoint(
            initial_state, parts, len(stored_numbers) + 1, window.verify_first
        )
        return state, verdict["status"], verdict["head"], verdict["trace_to"]

    split_downloads = download(first_block, split_block, forks) | {
        "closes": False
    }, download(split_block + 1, last_block, forks)
    assert evaluate(*split_downloads) == evaluate(
        download(first_block, last_block, forks)
    )


def make_reorg_rounds(job_id: int, failure_mode: str | None) -> list[dict]:
    """Generate raw block rows for rounds with frequent reorgs.

    `failure_mode` injects a fault midway: a temporary gap in block numbers ("pause"), a permanent gap ("stall"),
    or a round that starts before the checkpoint window ("fall").
    """
    rng = random.Random(job_id)
    rows = []
    head = 0
    forks = ()
    for round_no in range(0, 240, 3):
        if round_no > 9 and rng.random() < 0.2:
            forks += (head,)
            rows += make_raw_blocks(round_no, [head + 1], forks, job_id)
            rows += make_raw_blocks(
                round_no + 1, [head - 1, head], forks, job_id, is_light=True
            )
            head -= 1
        if (failure_mode == "pause" and 90 <= round_no < 150) or (
            failure_mode == "stall" and round_no >= 90
        ):
            rows += make_raw_blocks(
                round_no + 2, range(5000 + round_no, 5003 + round_no), forks, job_id
            )
        else:
            first_block = 0 if failure_mode == "fall" and round_no == 120 else head + 1
            rows += make_raw_blocks(
                round_no + 2, range(first_block, first_block + 3), forks, job_id
            )
            head += 3
    return rows


@pytest.mark.parametrize("segment_blocks", [2, 25])
def test_segmented_evaluation_matches_sequential_replay(
    spark, tmp_path, segment_blocks
):
    failure_modes = [None, None, "pause", "stall", "fall"]
    job_rows = [
        job(job_id, reorg_threshold=6 if job_id else 90)
        for job_id in range(len(failure_modes))
    ]
    blocks = [
        row
        for job_id, failure_mode in enumerate(failure_modes)
        for row in make_reorg_rounds(job_id, failure_mode)
    ]
    jobs_df = make_df(spark, "ingest_jobs", job_rows)
    keys_df = extract_round_keys(make_df(spark, "raw_blocks", blocks))
    result = evaluate_rounds(
        keys_df,
        jobs_df,
        Checkpoints(spark, str(tmp_path)).read(),
        segment_blocks=segment_blocks,
    )
    expected_verdicts, _, expected_resume_points = brute_force.replay(
        job_rows, [], blocks
    )
    assert {verdict[2] for verdict in expected_verdicts} == {
        "OK",
        "REORG",
        "STEP_BACK",
        "INTERRUPTED",
        "TOO_DEEP",
    }
    assert_same_rows(
        tuples(plan_next_steps(result.verdicts, jobs_df)), expected_verdicts
    )
    assert_same_rows(
        tuples(to_resume_points(result.checkpoints)), expected_resume_points
    )


def test_job_stalled_across_many_segments_needs_few_parallel_passes(
    spark, tmp_path, monkeypatch
):
    starts = [
        *range(0, 300, 2),
        *range(9000, 9600, 2),
        *range(300, 600, 2),
        *range(9600, 9900, 2),
    ]
    blocks = [
        row
        for round_no, start in enumerate(starts)
        for row in make_raw_blocks(round_no, [start, start + 1])
    ]
    passes, original_replay = [], rounds._replay
    monkeypatch.setattr(
        rounds,
        "_replay",
        lambda segments, rule: passes.append(1) or original_replay(segments, rule),
    )
    jobs_df = make_df(spark, "ingest_jobs", [job()])
    keys_df = extract_round_keys(make_df(spark, "raw_blocks", blocks))
    result = evaluate_rounds(
        keys_df, jobs_df, Checkpoints(spark, str(tmp_path)).read(), segment_blocks=17
    )
    assert_same_rows(
        tuples(plan_next_steps(result.verdicts, jobs_df)),
        brute_force.replay([job()], [], blocks)[0],
    )
    assert len(passes) <= 8 < len(blocks) / 17


def test_round_spanning_many_segments_is_evaluated_as_one_round(spark, tmp_path):
    job_rows = [job(1, reorg_threshold=3), job(2, reorg_threshold=70)]
    downloads = [
        (range(100), ()),
        (range(50, 200), ()),
        (range(150, 260), (199,)),
        (range(199, 260), (199,)),
    ]
    blocks = [
        row
        for job_id in (1, 2)
        for round_no, spec in enumerate(downloads)
        for row in make_raw_blocks(round_no, *spec, job_id)
    ]
    jobs_df = make_df(spark, "ingest_jobs", job_rows)
    keys_df = extract_round_keys(make_df(spark, "raw_blocks", blocks))
    result = evaluate_rounds(
        keys_df, jobs_df, Checkpoints(spark, str(tmp_path)).read(), segment_blocks=16
    )
    expected_verdicts, _, expected_resume_points = brute_force.replay(
        job_rows, [], blocks
    )
    assert [verdict[2] for verdict in expected_verdicts] == [
        "OK",
        "OK",
        "REORG",
        "OK",
    ] * 2
    assert_same_rows(
        tuples(plan_next_steps(result.verdicts, jobs_df)), expected_verdicts
    )
    assert_same_rows(
        tuples(to_resume_points(result.checkpoints)), expected_resume_points
    )
