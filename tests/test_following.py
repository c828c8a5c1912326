"""Tests for chain following, alerting and fork probing during reorgs. All networks are synthetic."""

import math
import random

import pytest

from blockweir.blocks.payloads import with_payload_counts
from blockweir.chain.canonical import compute_version_flags
from blockweir.chain.probing import locate_forks, make_published_hash_lookup
from blockweir.chain.queries import locate_forks_by_probing
from blockweir.functions.messages import DEVNET_BLOCK
from blockweir.monitoring.progress import run_metrics, task_histograms
from blockweir.monitoring.requests import counts_by_endpoint
from blockweir.sinks.block_table import BlockTable
from blockweir.sources.call_log import CallLoggingNodes
from blockweir.sources.chains import RpcChain
from blockweir.sources.devnet_chain import DevnetChain
from blockweir.sources.nodes import LiveNodes
from blockweir.streaming.alerts import ChainAlerts
from blockweir.streaming.follower import NodeFollower
from blockweir.streaming.queries import follow_nodes_through_reorgs, stream_chain_alerts
from tests import brute_force, wire
from tests.support import (
    LandingFolder,
    Stop,
    assert_same_rows,
    block_hash,
    make_df,
    job,
    make_published_blocks,
    inject_commit_failure,
    tuples,
)
from tests.test_nodes import endpoints, make_fake_nodes

pytestmark = pytest.mark.overlapping


def make_forking_networks(seed: int, min_rows: int) -> list[dict]:
    """Generate devnet blocks with frequent forks, duplicates and occasional parents that the node never accepted."""
    rng = random.Random(seed)
    mined_blocks = []
    chains = {0: ["root"], 1: ["root"], 2: ["root"]}
    seq = 0
    while len(mined_blocks) < min_rows:
        net_id = rng.choice(
            [0, 0, 0, 1, 2] if len(mined_blocks) < min_rows / 2 else [0, 0, 1]
        )
        chain = chains[net_id]
        event = rng.choice(["grow"] * 12 + ["fork", "fork", "repeat", "stray"])
        if event == "fork":
            del chain[max(2, len(chain) - rng.randrange(1, 7)) :]
        if event == "stray" and len(chain) > 1:
            chain = [*chain[:-1], chain[-1].upper()]
        for _ in range(3 if event == "stray" else 1):
            if event != "repeat" or len(chain) == 1:
                chain.append(f"0x{seq:x}")
            keys = {
                "mined_seq": seq,
                "net_id": net_id,
                "block_number": 100 * net_id + len(chain) - 2,
            }
            mined_blocks.append(
                keys
                | {
                    "block_hash": chain[-1],
                    "parent_hash": chain[-2],
                    "transactions": [],
                }
            )
            seq += rng.choice([1, 1, 1, 2, 5])
    return mined_blocks


def test_follower_output_is_unaffected_by_segments_and_pass_limits(spark, tmp_path):
    mined_blocks = make_forking_networks(1, 150)
    settings = {"batch_size": 3, "task_limit": 3}
    job_params = {
        2 * net_id + is_wide: (net_id, 50 if is_wide else 4)
        for net_id in range(3)
        for is_wide in (0, 1)
    }
    jobs = [
        job(job_id, chain_id=net_id, reorg_threshold=threshold, **settings)
        for job_id, (net_id, threshold) in job_params.items()
    ]
    chain = DevnetChain(make_df(spark, "devnet_blocks", mined_blocks), segment_rows=16)
    read_jobs = lambda: make_df(spark, "ingest_jobs", jobs)
    limits = {"rounds_per_pass": 2, "polls_per_pass": 10}
    follower = NodeFollower(spark, str(tmp_path), read_jobs, chain, **limits)
    report_df = follower.run(block_time_s=None)

    expected = [
        row
        for threshold in (50, 4)
        for row in brute_force.followed_blocks(mined_blocks, threshold)
    ]
    rows = tuples(
        follower.table.read(),
        "job_id",
        "round_no",
        "block_number",
        "hash",
        "source_id",
        "block_data",
    )
    assert_same_rows(
        [(*job_params[row[0]][::-1], *row[1:4]) for row in rows],
        [row[:5] for row in expected],
    )
    blocks_by_seq = {row["mined_seq"]: row for row in mined_blocks}
    assert all(
        payload == wire.encode(DEVNET_BLOCK, blocks_by_seq[seq])
        for *_, seq, payload in rows
    )
    assert len(follower.table.versions()) > 1
    reorgs = tuples(follower.reorgs(), "job_id", "depth", "ended")
    assert (
        sum(depth for _, depth, ended in reorgs if not ended)
        == sum(row[-1] for row in expected)
        > 0
    )
    assert (
        tuples(report_df.filter("action = 'ENDED'"), "job_id")
        == [row[:1] for row in reorgs if row[2]]
        != []
    )


def test_follower_recovers_from_crash_and_reorg_on_live_nodes(
    spark, tmp_path, monkeypatch
):
    jobs_df = make_df(
        spark, "ingest_jobs", [job(stop_block=11, batch_size=3, task_limit=4)]
    )
    endpoints_df = endpoints(spark, "fine", "archive:fine")
    original_nodes, reorged_nodes = (
        CallLoggingNodes(
            spark, f"{tmp_path}/calls", LiveNodes(endpoints_df, fake_nodes)
        )
        for fake_nodes in (make_fake_nodes(8), make_fake_nodes(20, (7,)))
    )
    follower = NodeFollower(
        spark, str(tmp_path), lambda: jobs_df, RpcChain(original_nodes)
    )
    inject_commit_failure(monkeypatch, follower.checkpoints)
    with pytest.raises(Stop):
        follower.run()

    restarted_follower = NodeFollower(
        spark, str(tmp_path), lambda: jobs_df, RpcChain(reorged_nodes)
    )
    assert tuples(restarted_follower.run()) == [(1, 11, 20, "DONE")]
    blocks_df = restarted_follower.table.read()
    on_chain_flags = [
        row[1:]
        for row in tuples(
            compute_version_flags(blocks_df), "publish_seq", "block_number", "on_chain"
        )
    ]
    assert on_chain_flags == [
        *((number, number < 7) for number in range(9)),
        *((number, True) for number in range(7, 12)),
    ]
    assert set(tuples(with_payload_counts(blocks_df), "tx_count", "log_count")) == {
        (1, 2)
    }
    assert tuples(restarted_follower.reorgs()) == [(1, 2, 7, 2, False)]
    request_counts = dict(
        tuples(
            counts_by_endpoint(reorged_nodes.calls.read(), endpoints_df),
            "rpc_method",
            "request_count",
        )
    )
    assert request_counts == {
        "get_blocks": 3 + 2,
        "get_logs": 3 + 2,
        "get_light_blocks": 1 + 2,
        "get_latest": 2,
    }
    timings_df = restarted_follower.timings(reorged_nodes.calls.read())
    assert tuples(run_metrics(jobs_df, timings_df)) == [
        (1, 0, 11, 2, 9 + 5, 9 + 5, 11, 11, 20)
    ]
    assert tuples(
        task_histograms(timings_df).filter("task_type = 'publish' AND le = '+Inf'"),
        "bucket_count",
    ) == [(2,)]


def test_publishes_only_hash_linked_prefix_of_download(spark, tmp_path):
    endpoints_df = endpoints(spark, "fine", "archive:fine")
    old_chain, new_chain = (
        RpcChain(LiveNodes(endpoints_df, make_fake_nodes(7, forks)))
        for forks in ((), (3,))
    )

    class MidDownloadReorgChain:
        """Serves blocks 4 and above from a fork that does not link to the earlier blocks."""

        heads, headers = old_chain.heads, old_chain.headers

        def blocks(self, ranges_df):
            return old_chain.blocks(ranges_df.filter("first_block < 4")).union(
                new_chain.blocks(ranges_df.filter("first_block >= 4"))
            )

    follower = NodeFollower(
        spark,
        str(tmp_path),
        lambda: make_df(spark, "ingest_jobs", [job()]),
        MidDownloadReorgChain(),
    )
    assert tuples(follower.run(block_time_s=None)) == [(1, 3, 7, "WAIT")]
    assert tuples(follower.table.read(), "hash") == [
        (block_hash(number),) for number in range(4)
    ]
    assert tuples(follower.polls.read(), "status", "last_block") == [
        ("INTERRUPTED", 3),
        ("INTERRUPTED", None),
    ]


def test_alerts_survive_restarts_and_state_is_bounded_by_window(spark, tmp_path):
    mined_blocks = make_forking_networks(2, 160)
    landing = LandingFolder(spark, tmp_path, "devnet_blocks")
    for start, end in ((0, 1), (1, 80), (80, len(mined_blocks))):
        monitor = ChainAlerts(spark, str(tmp_path), window_size=8)
        monitor.start(landing.add(mined_blocks[start:end][::-1])).awaitTermination()
        assert_same_rows(
            tuples(monitor.alerts()),
            brute_force.chain_alerts(mined_blocks[:end], window_size=8),
        )
    assert {kind for kind, in tuples(monitor.alerts(), "kind")} == {"REORG", "STALL"}
    assert (
        max(count for _, count in tuples(monitor.windows().groupBy("net_id").count()))
        == 8
    )


def test_idle_network_triggers_stall_alert_after_timeout(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, "devnet_blocks")
    monitor = ChainAlerts(spark, str(tmp_path))
    for seq, expected in ((0, []), (5, []), (6, [(0, "STALL", 0, 9, "0x9", None)])):
        row = {
            "mined_seq": seq,
            "net_id": seq,
            "block_number": 9,
            "block_hash": "0x9",
            "parent_hash": "0x8",
        }
        monitor.start(landing.add([row])).awaitTermination()
        assert tuples(monitor.alerts()) == expected


def assert_logarithmic_probe_count(row: dict, is_unique: bool = True) -> None:
    probed_blocks = row["probed"]
    fork_block = row["fork_block"]
    assert (
        len(set(probed_blocks)) == len(probed_blocks)
        and probed_blocks[0] == row["head_block"]
    )
    assert fork_block is None or {fork_block, max(fork_block - 1, 0)} <= set(
        probed_blocks
    )
    assert (
        not is_unique
        or len(probed_blocks) <= 2 * math.ceil(math.log2(row["depth"] + 1)) + 1
    )


def test_locates_forks_at_every_depth_in_logarithmic_rounds(spark):
    followers_df = spark.range(42).selectExpr(
        "id AS job_id", "1L AS chain_id", "40L AS head_block"
    )
    search = locate_forks(
        followers_df,
        held=lambda probes_df: probes_df.selectExpr("job_id", "'old' AS block_hash"),
        headers=lambda ranges_df: ranges_df.selectExpr(
            "job_id", "if(first_block > 40 - job_id, 'new', 'old') AS block_hash"
        ),
    )
    rows = search.forks.toArrow().to_pylist()
    for row in rows:
        assert row["depth"] == row["job_id"]
        assert_logarithmic_probe_count(row)
    assert (search.rounds, search.requests) == (
        10,
        sum(len(row["probed"]) for row in rows),
    )


def test_probes_live_nodes_against_block_table(spark, tmp_path):
    table = BlockTable(spark, str(tmp_path))
    table.append(
        make_df(
            spark,
            "published_blocks",
            make_published_blocks(0, [9], forks=(1,))
            + make_published_blocks(1, range(10)),
        )
    )
    followers_df = spark.createDataFrame(
        [(1, 1, 9), (2, 7, 9)], "job_id bigint, chain_id bigint, head_block bigint"
    )
    chain = RpcChain(
        LiveNodes(endpoints(spark, "fine"), make_fake_nodes(12, forks=(8,)))
    )
    assert tuples(
        locate_forks(
            followers_df, make_published_hash_lookup(table), chain.headers
        ).forks
    ) == [
        (1, 1, 9, 8, 2, block_hash(8), block_hash(8, (8,)), [9, 8, 6, 7]),
        (2, 7, 9, None, None, None, None, [9]),
    ]
