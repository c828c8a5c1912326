"""Tests for the streaming and table node sources, using fake nodes that run inside the Spark task."""

import json
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from blockweir.jobs.node_table import NodeTable, summarize_blocks, calls_made
from blockweir.sources.nodes import LiveNodes
from blockweir.streaming.node_landing import NodeLanding
from blockweir.workspace import materialize
from tests.support import Stop, block_hash, make_df, job, inject_commit_failure, tuples
from tests.test_nodes import endpoints, make_fake_nodes


class RequestLog:
    """Log of the block range requests received by the fake nodes."""

    def __init__(self, folder):
        self.path, self._seen = folder / "journal", 0

    def news(self) -> list[tuple]:
        lines = self.path.read_text().splitlines()
        new_params, self._seen = [
            json.loads(line)[0]["params"] for line in lines[self._seen :]
        ], len(lines)
        kinds = {True: "blocks", False: "headers"}
        requests = (
            (
                (kinds[params[1]], params[0])
                if params[1:]
                else ("logs", params[0]["fromBlock"])
            )
            for params in new_params
        )
        return sorted((kind, int(tag, 16)) for kind, tag in requests if tag != "latest")


def test_stream_resumes_from_offsets_and_continues_when_head_advances(
    spark, tmp_path, monkeypatch
):
    journal = RequestLog(tmp_path)
    jobs = [job(1), job(2, start_block=5, stop_block=5), job(3, chain_id=7)]
    endpoints_df = endpoints(spark, "fine", "archive:lacks-2")

    class AdvancingChain(Event):
        """Fake node source that advances the chain head and changes job settings between the stream's two polls."""

        head = 8

        def ask(self, requests):
            return LiveNodes(
                endpoints_df,
                make_fake_nodes(self.head, journal=journal.path, give_up_after_s=0),
            ).ask(requests)

        def wait(self, timeout=None) -> bool:
            self.head, jobs[0] = self.head + 4, job(1, batch_size=3, task_limit=1)
            return self.head > 12

    chain = AdvancingChain()
    landing = NodeLanding(spark, str(tmp_path), chain, rounds_per_batch=2)
    inject_commit_failure(monkeypatch, landing.landed.blocks)
    with pytest.raises(StreamingQueryException, match="Stop"):
        landing.run(lambda: make_df(spark, "ingest_jobs", jobs))
    restarted_landing = NodeLanding(spark, str(tmp_path), chain, rounds_per_batch=9)
    restarted_landing.run(
        lambda: make_df(spark, "ingest_jobs", jobs), every_s=1, stop=chain
    )

    assert tuples(landing.rounds()) == [
        (1, 0, 0, 3, 8, 2, 2, 2, 4),
        (1, 1, 4, 7, 8, 2, 4, 4, 8),
        (1, 2, 8, 8, 8, 1, 1, 1, 2),
        (1, 3, 9, 11, 12, 1, 3, 3, 6),
        (1, 4, 12, 12, 12, 1, 1, 1, 2),
        (2, 0, 5, 5, 8, 1, 1, 1, 2),
    ]
    assert [
        first_block for kind, first_block in journal.news() if kind == "blocks"
    ] == [0, 2, 4, 5, 6, 8, 9, 12]
    assert tuples(landing.set_aside()) == [(1, 0, 2, 3, 8, "NO_LOGS")]
    metrics = tuples(
        landing.metrics.table.read(), "batch_no", "range_count", "blocks_asked"
    )
    assert metrics == [(0, 5, 9), (1, 1, 1), (2, 2, 4)]
    ordered_rows = tuples(
        landing.landed.blocks.read().filter("job_id = 1"), "fetch_id", "block_hash"
    )
    assert [row[1] for row in ordered_rows] == [
        block_hash(number) for number in (0, 1, *range(4, 13))
    ]


def test_retry_writes_failed_range_exactly_once_after_node_recovers(
    spark, tmp_path, monkeypatch
):
    jobs = make_df(spark, "ingest_jobs", [job(1, stop_block=3)])

    def make_landing(archive_url: str) -> NodeLanding:
        nodes = LiveNodes(
            endpoints(spark, "fine", archive_url), make_fake_nodes(8, give_up_after_s=0)
        )
        return NodeLanding(spark, str(tmp_path), nodes)

    failing_landing = make_landing("archive:lacks-2")
    healthy_landing = make_landing("archive:fine")
    failing_landing.run(lambda: jobs)
    failing_landing.retry(jobs)
    assert tuples(failing_landing.set_aside()) == [(1, 0, 2, 3, 8, "NO_LOGS")]

    inject_commit_failure(monkeypatch, healthy_landing.ranges)
    with pytest.raises(Stop):
        healthy_landing.retry(jobs)
    healthy_landing.retry(jobs)
    assert healthy_landing.set_aside().isEmpty() and tuples(
        healthy_landing.rounds()
    ) == [(1, 0, 0, 3, 8, 2, 4, 4, 8)]


@pytest.fixture(scope="module")
def journal(tmp_path_factory):
    return RequestLog(tmp_path_factory.mktemp("scan"))


@pytest.fixture(scope="module")
def table(spark, journal):
    nodes = LiveNodes(
        endpoints(spark, "fine", "archive:lacks-2"),
        make_fake_nodes(20, journal=journal.path, give_up_after_s=0),
    )
    return NodeTable(
        make_df(
            spark,
            "ingest_jobs",
            [job(1, start_block=1, batch_size=4), job(2, start_block=19)],
        ),
        nodes,
    )


@pytest.mark.parametrize(
    ("condition", "numbers", "ranges"),
    [
        ("block_number > 7 AND block_number <= 9", [8, 9], [5, 9]),
        ("block_number IN (6, 7, 20, 99) AND job_id = 1", [6, 7, 20], [5, 17]),
        ("block_number = 19", [19, 19], [17, 19]),
        ("block_number < 1 OR block_number % 100 = 13", [13], [1, 5, 9, 13, 17, 19]),
        ("chain_id = 2", [], []),
    ],
)
def test_filter_pushdown_limits_calls_to_matching_ranges(
    table, journal, condition, numbers, ranges
):
    filtered_df = summarize_blocks(table.read()).filter(condition).drop("job_id")
    assert tuples(filtered_df) == [
        (number, block_hash(number), block_hash(number - 1), 1, 2) for number in numbers
    ]
    assert journal.news() == [
        (kind, first_block) for kind in ("blocks", "logs") for first_block in ranges
    ]


def test_light_read_fetches_only_headers_and_filters_do_not_leak_between_queries(
    table, journal
):
    headers = table.read(light=True)
    assert tuples(
        summarize_blocks(headers.filter("block_number = 2")), "hash", "log_count"
    ) == [(block_hash(2), None)]
    assert journal.news() == [("headers", 1)]
    assert (
        headers.count() == 22
        and len(journal.news()) == table.calls_of_a_full_scan(light=True) == 6
    )


@pytest.mark.parametrize(
    ("planned_spans", "ranges"), [(100, [1, 13]), (1, [1, 5, 9, 13])]
)
def test_read_spans_returns_each_block_once_and_reports_failed_calls(
    spark, table, journal, planned_spans, ranges
):
    spans = [
        (1, 0, 3),
        (1, 2, 2),
        (1, 3, 4),
        (1, 14, 14),
        (1, 9, 5),
        (1, None, 8),
        (2, 0, 99),
    ]
    spans_df = spark.createDataFrame(spans, "chain_id bigint, low bigint, high bigint")
    result_df = materialize(table.read_spans(spans_df, planned_spans=planned_spans))
    assert [
        first_block for kind, first_block in journal.news() if kind == "blocks"
    ] == ranges
    assert tuples(summarize_blocks(result_df), "block_number", "log_count") == [
        *((n, None) for n in range(1, 5)),
        (14, 2),
    ]
    assert tuples(calls_made(result_df).filter("NOT answered")) == [
        (1, 1, 4, "get_logs", False)
    ]
