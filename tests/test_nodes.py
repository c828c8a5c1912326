"""Tests for downloads and incremental ingestion. Fake nodes run inside the Spark task, so no socket is opened."""

import json
import urllib.error
from collections import Counter
from pathlib import Path

import pytest

from blockweir.blocks.payloads import with_payload_counts
from blockweir.jobs.download import Downloader, find_healthy_endpoints
from blockweir.jobs.node_ingest import NodeIngest
from blockweir.monitoring.progress import run_metrics
from blockweir.sources.answers import RoundRobinReplay, CooldownReplay
from blockweir.sources.nodes import (
    FetchSettings,
    LiveNodes,
    send_rpc_batch,
    build_request_body,
)
from blockweir.workspace import task_count
from tests.support import (
    NOON,
    Stop,
    block_hash,
    make_df,
    job,
    inject_commit_failure,
    tuples,
)

pytestmark = pytest.mark.overlapping


def make_fake_nodes(
    head: int, forks: tuple = (), journal: Path | None = None, **settings
) -> FetchSettings:
    """Return settings that simulate chain 1 nodes with two logs per block. A node's URL selects its failure mode.

    Each request body is appended to the `journal` file, if one is given.
    """
    hashes = {number: block_hash(number, forks) for number in range(-1, head + 1)}

    def make_rpc_result(url: str, method: str, params: list):
        if method == "eth_chainId":
            return "0x38" if url == "other-chain" else "0x1"
        if method == "eth_getLogs":
            logs = [
                {
                    "blockHash": hashes[int(params[0]["fromBlock"], 16)],
                    "logIndex": hex(index),
                }
                for index in (0, 1)
            ]
            logs = [log | {"transactionHash": "0x1"} for log in logs]
            return {"no-logs": None, "drops-logs": logs[1:], "cuts-logs": logs[:1]}.get(
                url, logs
            )
        number = head if params[0] == "latest" else int(params[0], 16)
        transactions = [{"hash": "0x1"} if params[1] else "0x1"]
        return {
            "number": hex(number),
            "hash": hashes[number],
            "parentHash": hashes[number - 1],
            "transactions": transactions,
        }

    attempt_counts = Counter()

    def transport(url: str, body: str, timeout: float) -> str:
        attempt_counts[body] += 1
        if journal:
            with journal.open("a") as journal_file:
                journal_file.write(f"{body}\n")
        if (
            url == "down"
            or (url == "busy" and attempt_counts[body] <= 150)
            or (url == "lacks-2" and '"0x2"' in body)
        ):
            raise urllib.error.HTTPError(url, 503, "Service Unavailable", None, None)
        return json.dumps(
            [
                {
                    "id": call["id"],
                    "result": make_rpc_result(url, call["method"], call["params"]),
                }
                for call in json.loads(body)
            ]
        )

    return FetchSettings(transport=transport, first_pause_s=0, **settings)


def endpoints(spark, *urls: str):
    rows = [
        {"endpoint_id": endpoint_id, "chain_id": 1, "url": url, "weight": 1}
        for endpoint_id, url in enumerate(urls)
    ]
    return make_df(spark, "rpc_endpoints", rows)


def make_blocks_reply(*ids_and_numbers: tuple[int, int]) -> str:
    def make_block(number: int) -> dict:
        return {
            "number": hex(number),
            "hash": block_hash(number),
            "parentHash": block_hash(number - 1),
        }

    return json.dumps(
        [
            {"id": request_id, "error": None, "result": make_block(number)}
            for request_id, number in ids_and_numbers
        ]
    )


@pytest.mark.parametrize(
    "answer, failure",
    [
        (urllib.error.HTTPError("", 429, "", None, None), ("http", 429)),
        (urllib.error.URLError("refused"), ("unreachable", None)),
        (TimeoutError(), ("timeout", None)),
        (ConnectionResetError(), ("transport", None)),
        ("<html>", ("decoder", None)),
        ('{"error": {"code": -32600}}', ("rpc", -32600)),
        ('[{"result": {}}, {"result": null}]', ("not_found", None)),
        (make_blocks_reply((0, 1)), ("invalid_response", None)),
        (make_blocks_reply((0, 99), (1, 99)), ("invalid_response", None)),
        (make_blocks_reply((0, 1), (0, 2)), ("invalid_response", None)),
        (
            make_blocks_reply((0, 1), (1, 2)).replace(block_hash(1), "0x", 1),
            ("invalid_response", None),
        ),
        (make_blocks_reply((1, 2), (0, 1)), (None, None)),
    ],
)
def test_send_rpc_batch_classifies_failures(answer, failure):
    def transport(*_):
        if isinstance(answer, Exception):
            raise answer
        return answer

    assert (
        send_rpc_batch(
            "node", build_request_body("get_blocks", 1, 2), FetchSettings(transport)
        )[1:]
        == failure
    )


def test_downloads_all_jobs_and_preserves_endpoint_cooldown_across_passes(
    spark, tmp_path
):
    jobs = [
        job(1, stop_block=398),
        job(2, chain_id=7, stop_block=0),
        job(3, start_block=390),
    ]
    nodes = LiveNodes(
        endpoints(spark, "down", "fine", "archive:fine"),
        make_fake_nodes(400, rest_turns=1000),
    )
    downloader = Downloader(spark, str(tmp_path), nodes)
    report = downloader.run(make_df(spark, "ingest_jobs", jobs), ranges=70)
    assert tuples(report, "job_id", "status", "block_count", "log_count") == [
        (1, "COMPLETE", 399, 798),
        (2, "NO_HEAD", 0, 0),
        (3, "WAITING", 11, 22),
    ]
    assert len(downloader.complete.versions()) == 3
    failures = downloader.calls.read().filter(
        "error_code = 503 AND endpoint_id = 0 AND rpc_method = 'get_blocks'"
    )
    assert 1 <= failures.count() <= task_count(spark)
    assert failures.filter("job_id = 1 AND first_block >= 140").isEmpty()
    blocks = downloader.landed.blocks.read()
    logs = downloader.landed.logs.read()
    assert [
        row[1]
        for row in tuples(blocks.filter("job_id = 1"), "fetch_id", "block_number")
    ] == list(range(399))
    assert (
        logs.select("log_id").distinct().count()
        == logs.filter("endpoint_id = 2").count()
        == 820
    )


def test_range_completes_after_150_transient_failures(spark, tmp_path):
    downloader = Downloader(
        spark,
        str(tmp_path),
        LiveNodes(endpoints(spark, "fine", "archive:busy"), make_fake_nodes(1)),
    )
    assert tuples(
        downloader.run(make_df(spark, "ingest_jobs", [job(stop_block=1)]))
    ) == [(1, "COMPLETE", 2, 1, 150, 2, 4)]


def test_download_stops_when_retries_are_exhausted_and_resumes_at_failed_range(
    spark, tmp_path, monkeypatch
):
    def make_downloader(log_node_url: str) -> Downloader:
        nodes = LiveNodes(
            endpoints(spark, "fine", log_node_url),
            make_fake_nodes(5, give_up_after_s=0),
        )
        return Downloader(spark, str(tmp_path), nodes)

    jobs = make_df(spark, "ingest_jobs", [job(stop_block=5)])
    interrupted_downloader = make_downloader("archive:lacks-2")
    inject_commit_failure(monkeypatch, interrupted_downloader.complete)
    with pytest.raises(Stop):
        interrupted_downloader.run(jobs)
    assert tuples(make_downloader("archive:fine").run(jobs)) == [
        (1, "NO_LOGS", 2, 5, 1, 2, 4)
    ]
    assert tuples(interrupted_downloader.ranges(), "first_block", "lacking") == [
        (0, None),
        (2, "NO_LOGS"),
    ]
    assert tuples(make_downloader("archive:fine").run(jobs)) == [
        (1, "COMPLETE", 6, 5, 0, 6, 12)
    ]
    assert tuples(interrupted_downloader.landed.blocks.read(), "block_number") == [
        (number,) for number in range(6)
    ]


@pytest.mark.parametrize("ranges_per_pass", [1, 1024])
def test_replayed_endpoint_cooldown_is_independent_of_pass_size(
    spark, tmp_path, ranges_per_pass
):
    """Endpoint 0 enters cooldown after its HTTP 429 on block 1, but not after its failed head request or timeout."""
    responses = []

    def record_response(
        endpoint_id: int, method: str, number: int | None, reply_text: str, **overrides
    ) -> None:
        request = {
            "job_id": 1,
            "chain_id": 1,
            "rpc_method": method,
            "first_block": number,
            "last_block": number,
        }
        metadata = {
            "answer_id": len(responses),
            "endpoint_id": endpoint_id,
            "asked_at": NOON,
            "http_status": 200,
        }
        responses.append(request | metadata | {"reply_text": reply_text} | overrides)

    record_response(0, "get_latest", None, "")
    record_response(1, "get_latest", None, make_blocks_reply((0, 3)))
    for number, overrides in enumerate(
        [{"duration_ms": 3001}, {"http_status": 429}, {}, {}]
    ):
        record_response(
            0, "get_blocks", number, make_blocks_reply((0, number)), **overrides
        )
        record_response(1, "get_blocks", number, make_blocks_reply((0, number)))
        record_response(2, "get_logs", number, '[{"id": 0, "result": []}]')
    endpoints_df = endpoints(spark, "a", "b", "archive:c")
    settings = FetchSettings(timeout_s=3, rest_turns=1)
    downloader = Downloader(
        spark,
        str(tmp_path),
        CooldownReplay(
            make_df(spark, "node_answers", responses), endpoints_df, settings
        ),
    )
    report = downloader.run(
        make_df(spark, "ingest_jobs", [job(batch_size=1)]), ranges_per_pass
    )
    assert tuples(report) == [(1, "WAITING", 4, 3, 2, 4, 0)]
    calls = downloader.calls.read().filter("rpc_method = 'get_blocks'")
    assert tuples(calls, "first_block", "endpoint_id", "failure") == [
        *((0, 0, "timeout"), (0, 1, None)),
        *((1, 0, "http"), (1, 1, None)),
        (2, 1, None),
        (3, 0, None),
    ]


def test_round_robin_replay_rotates_endpoints_until_success(spark):
    request = {
        "job_id": 1,
        "rpc_method": "get_blocks",
        "first_block": 1,
        "last_block": 1,
        "asked_at": NOON,
    }
    success = {"http_status": 200, "reply_text": make_blocks_reply((0, 1))}
    outcomes = [(4, {})] * 150 + [(9, {})] * 150 + [(6, {}), (9, success), (4, success)]
    responses = [
        request | {"answer_id": i, "endpoint_id": endpoint_id} | fields
        for i, (endpoint_id, fields) in enumerate(outcomes)
    ]
    replay = RoundRobinReplay(make_df(spark, "node_answers", responses))
    schema = "job_id bigint, rpc_method string, first_block bigint, last_block bigint, turn bigint"
    for turn, answer_id in ((3, 302), (4, 301)):
        replies = replay.ask(make_df(spark, schema, [request | {"turn": turn}]))
        assert tuples(replies, "reply_id", "attempt_count") == [(answer_id, 302)]


def test_health_check_selects_endpoints_by_verified_capability(spark):
    jobs = make_df(spark, "ingest_jobs", [job()])
    healthy_endpoints = find_healthy_endpoints(
        jobs,
        endpoints(spark, "fine", "archive:no-logs", "drops-logs", "down"),
        make_fake_nodes(5),
    )
    assert tuples(healthy_endpoints, "url") == [
        ("archive:fine",),
        ("fine",),
        ("no-logs",),
    ]
    with pytest.raises(ValueError, match="serves chain 56, not 1"):
        find_healthy_endpoints(
            jobs, endpoints(spark, "fine", "other-chain"), make_fake_nodes(5)
        )
    with pytest.raises(ValueError, match="lacks a working endpoint"):
        find_healthy_endpoints(
            jobs, endpoints(spark, "down", "no-logs"), make_fake_nodes(5)
        )


def test_known_counts_detect_endpoint_that_truncates_logs(spark):
    count_row = {
        "chain_id": 1,
        "block_number": 3,
        "block_hash": block_hash(3),
        "tx_hash": "0x1",
        "expected_count": 2,
    }
    known_counts = make_df(spark, "known_counts", [count_row])
    inputs = (
        make_df(spark, "ingest_jobs", [job()]),
        endpoints(spark, "fine", "cuts-logs"),
        make_fake_nodes(5),
    )
    assert tuples(find_healthy_endpoints(*inputs, known_counts), "url") == [
        ("archive:fine",),
        ("fine",),
    ]


def test_node_ingest_resumes_mid_range_without_duplicates(spark, tmp_path, monkeypatch):
    jobs = make_df(
        spark, "ingest_jobs", [job(1, batch_size=3), job(2, stop_block=3, batch_size=3)]
    )

    def make_ingest(head: int, forks: tuple = ()) -> NodeIngest:
        return NodeIngest(
            spark,
            str(tmp_path),
            LiveNodes(
                endpoints(spark, "fine", "archive:fine"), make_fake_nodes(head, forks)
            ),
        )

    interrupted_ingest = make_ingest(7)
    inject_commit_failure(monkeypatch, interrupted_ingest.timings)
    with pytest.raises(Stop):
        interrupted_ingest.run(jobs, ranges=1)
    assert tuples(make_ingest(7).run(jobs, ranges=2)) == [
        (1, "WAITING", 8, 7),
        (2, "COMPLETE", 4, 7),
    ]
    assert tuples(make_ingest(9, forks=(7,)).run(jobs))[0] == (1, "BROKEN_LINK", 8, 9)
    counts_before_rerun = [
        table.read().count()
        for table in (interrupted_ingest.downloads, interrupted_ingest.timings)
    ]
    make_ingest(9, forks=(7,)).run(jobs)
    assert [
        table.read().count()
        for table in (interrupted_ingest.downloads, interrupted_ingest.timings)
    ] == counts_before_rerun

    published_df = with_payload_counts(interrupted_ingest.table.read())
    assert tuples(published_df, "job_id", "block_number") == [
        (1, n) for n in range(8)
    ] + [(2, n) for n in range(4)]
    assert set(tuples(published_df, "tx_count", "log_count")) == {(1, 2)}
    range_counts = tuples(
        interrupted_ingest.downloads.read(),
        "first_block",
        "last_block",
        "tx_count",
        "log_count",
    )
    assert range_counts[-3:] == [(6, 7, 2, 4), (8, 8, 1, 2), (9, 9, 1, 2)]
    timings = interrupted_ingest.timings.read()
    assert tuples(
        run_metrics(jobs, timings), "blocks_published", "chain_latest_block"
    ) == [(4, 7), (8, 9)]
    assert timings.filter("duration_ms IS NULL").isEmpty()
    assert timings.select("timing_id").distinct().count() == timings.count()
