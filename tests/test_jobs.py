import json

import pytest
from pyspark.ml import PipelineModel

from blockweir.blocks.assemble import HOT_BLOCK_COPY_THRESHOLD, encode_selected_blocks
from blockweir.functions.messages import EVM_BLOCK
from blockweir.jobs.backfill import backfill
from blockweir.jobs.exports import export_logs
from blockweir.jobs.refresh import CanonicalTable, append_changed_blocks
from blockweir.jobs.repair import repair_payloads
from blockweir.jobs.reply_ingest import ingest_replies
from blockweir.monitoring import models
from blockweir.monitoring.progress import throughput_by_range_size
from blockweir.plans.endpoints import admit_jobs, assign_calls
from blockweir.quality.block_table import reconcile_counts
from blockweir.quality.logs import audit_log_completeness
from blockweir.quality.quarantine import quarantine_malformed
from blockweir.quality.repairs import find_ranges_to_repair
from blockweir.sinks.block_table import BlockTable
from blockweir.sinks.checkpoints import Checkpoints, to_resume_points
from blockweir.sinks.table import Table
from blockweir.sources.replies import decode_replies, write_decoded_replies
from tests import wire
from tests.support import (
    Stop,
    block_hash,
    make_raw_blocks,
    make_df,
    job,
    make_raw_log,
    make_published_blocks,
    collect_rows,
    tuples,
)


def stored(spark, path, *columns):
    return tuples(Table(spark, str(path)).read(), *columns)


def make_payload(number: int, **fields) -> bytes:
    return wire.encode(
        EVM_BLOCK,
        {
            "chain_id": 1,
            "block_number": number,
            "block_hash": block_hash(number),
            **fields,
        },
    )


class TestBackfill:
    @pytest.fixture
    def load(self, spark, tmp_path):
        def run_backfill(jobs, blocks, **options):
            inputs = (
                make_df(spark, "ingest_jobs", jobs),
                make_df(spark, "raw_blocks", blocks),
                make_df(spark, "raw_logs", []),
            )
            return tuples(
                backfill(*inputs, str(tmp_path / "blocks"), str(tmp_path), **options)
            )

        return run_backfill

    def test_reports_last_block_and_status_per_job(self, load):
        blocks = (
            make_raw_blocks(0, range(4))
            + make_raw_blocks(0, [1, 3], job_id=2)
            + make_raw_blocks(0, [0, 1], job_id=3)
            + make_raw_blocks(1, [2], (1,), 3)
        )
        assert load(
            [job(job_id, stop_block=3) for job_id in (1, 2, 3, 4)] + [job(5)], blocks
        ) == [
            (1, 3, "COMPLETE"),
            (2, 1, "MISSING_BLOCK"),
            (3, 1, "BROKEN_LINK"),
            (4, None, "NOTHING_FETCHED"),
        ]

    def test_resumes_from_checkpoint_without_duplicates(
        self, spark, tmp_path, load, monkeypatch
    ):
        jobs = [job(stop_block=8)]
        blocks = make_raw_blocks(0, range(10))
        assert load(jobs, blocks, stop=5, partition_size=4) == [(1, 5, "COMPLETE")]
        assert load(jobs, make_raw_blocks(1, range(10), forks=(5,))) == [
            (1, 5, "BROKEN_LINK")
        ]

        def failing_save(*_):
            raise Stop

        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(Checkpoints, "save", failing_save)
            load(jobs, blocks)
        assert load(jobs, blocks) == [(1, 8, "COMPLETE")]
        rows = stored(
            spark, tmp_path / "blocks", "publish_seq", "block_number", "block_partition"
        )
        assert rows == [(number + 1, number, number // 4) for number in range(9)]
        resume_points = to_resume_points(
            Checkpoints(spark, str(tmp_path / "checkpoints")).read()
        )
        assert tuples(resume_points, "block_number") == [
            (number,) for number in range(4, 9)
        ]

    def test_loads_range_below_checkpoint(self, spark, tmp_path, load):
        jobs = [job(stop_block=9)]
        blocks = make_raw_blocks(0, range(10))
        assert load(jobs, blocks[5:]) == [(1, 9, "MISSING_START")]
        assert load(jobs, blocks, start=5, stop=9) == [(1, 9, "COMPLETE")]
        assert load(jobs, blocks, start=0, stop=4) == [(1, 4, "COMPLETE")]
        assert load(jobs, blocks) == [(1, 9, "COMPLETE")]
        assert stored(spark, tmp_path / "blocks", "block_number") == [
            (number,) for number in range(10)
        ]
        assert stored(spark, tmp_path / "checkpoints", "blocks.block_number") == [
            ([5, 6, 7, 8, 9],)
        ]


def reply(reply_id: int, method: str, number: int, result) -> dict:
    keys = {
        "reply_id": reply_id,
        "job_id": 1,
        "chain_id": 56,
        "first_block": number,
        "last_block": number,
    }
    return keys | {"rpc_method": method, "reply_text": json.dumps([{"result": result}])}


class TestReplies:
    # Synthetic JSON with a distinct value for each quantity, so that swapped fields are detected.
    HEADER = dict(
        zip(
            "miner stateRoot transactionsRoot receiptsRoot gasUsed gasLimit extraData logsBloom timestamp difficulty "
            "totalDifficulty sealFields size baseFeePerGas nonce".split(),
            [*map(hex, range(1, 12)), ["0xC"], "0xd", "0xe", "0xf"],
        )
    )
    TRANSACTION = dict(
        zip(
            "hash nonce blockHash blockNumber transactionIndex from to value gasPrice gas input v r s type accessList "
            "maxPriorityFeePerGas maxFeePerGas".split(),
            [
                *map(hex, range(1, 16)),
                [{"address": "0xA", "storageKeys": ["0xB"]}],
                "0x11",
                "0x12",
            ],
        )
    )
    LOG = dict(
        zip(
            "address topics data blockHash blockNumber transactionHash transactionIndex logIndex transactionLogIndex "
            "logType removed".split(),
            ["0x1", ["0x2"], "0x3", "0xAA", *map(hex, range(5, 10)), "Mined", False],
        )
    )

    @pytest.fixture
    def replies(self, spark):
        first_block = {
            "number": "0x7",
            "hash": "0xaa",
            "parentHash": "0x99",
            "transactions": [self.TRANSACTION],
            **self.HEADER,
        }
        rows = [
            reply(1, "get_blocks", 7, first_block),
            reply(2, "get_logs", 7, [self.LOG]),
            reply(
                3,
                "get_blocks",
                8,
                {"number": "0x8", "hash": "0xbb", "parentHash": "0xab"},
            ),
            reply(4, "get_logs", 8, []),
            reply(5, "get_blocks", 9, {"number": "0x9"}),
            reply(6, "get_logs", 9, None),
        ]
        return make_df(spark, "rpc_replies", rows)

    def test_maps_all_fields_to_payload_and_reports_errors(
        self, spark, tmp_path, replies
    ):
        table = BlockTable(spark, str(tmp_path / "blocks"))
        for _ in range(2):
            ingest_replies(replies, table, str(tmp_path))
        assert table.versions() == [0] and tuples(
            table.read(), "source_id", "block_number"
        ) == [(1, 7), (3, 8)]
        block = wire.decode(
            EVM_BLOCK, table.read().filter("block_number = 7").first().block_data
        )
        assert [
            list(message.values())
            for message in (block["header"], *block["transactions"], *block["logs"])
        ] == [
            [
                "0x1",
                "0x2",
                "0x3",
                "0x4",
                "5",
                "6",
                "0x7",
                "0x8",
                "9",
                "10",
                "11",
                ["0xc"],
                13,
                "14",
                "0xf",
            ],
            [
                *(
                    "0x1",
                    2,
                    "0x3",
                    4,
                    5,
                    "0x6",
                    "0x7",
                    "8",
                    "9",
                    "10",
                    "0xb",
                    12,
                    "13",
                    "14",
                    15,
                )
            ]
            + [{"item": [{"address": "0xa", "storage_keys": ["0xb"]}]}, "17", "18"],
            ["0x1", ["0x2"], "0x3", "0xaa", 5, "0x6", 7, 8, 9, "Mined", False],
        ]
        assert stored(spark, tmp_path / "quarantine", "reply_id", "outcome") == [
            (6, "DataNotFound")
        ]
        assert stored(spark, tmp_path / "refetch") == [(1, 9, 9, False, True)]
        assert stored(spark, tmp_path / "broken_links") == [(1, 8, 3, "0xab", "0xaa")]

    def test_writes_decoded_items_and_quarantines_failures(
        self, spark, tmp_path, replies
    ):
        write_decoded_replies(decode_replies(replies), str(tmp_path))
        assert stored(spark, tmp_path / "blocks", "reply_id", "block_number") == [
            (1, "0x7"),
            (3, "0x8"),
            (5, "0x9"),
        ]
        assert stored(spark, tmp_path / "logs", "reply_id", "block_hash") == [
            (2, "0xAA")
        ]
        assert stored(spark, tmp_path / "quarantine", "reply_text") == [
            ('[{"result": null}]',)
        ]

    def test_strict_mode_fails_unless_missing_results_are_accepted(self, replies):
        with pytest.raises(ValueError, match="reply 6 failed with DataNotFound"):
            decode_replies(replies, strict=True)
        assert tuples(
            decode_replies(replies, strict=True, accept_missing=True),
            "reply_id",
            "item_count",
        )[-1] == (6, 0)


def test_append_changed_blocks_is_idempotent(spark, tmp_path):
    table = BlockTable(spark, str(tmp_path))
    table.append(make_df(spark, "published_blocks", make_published_blocks(40, [1, 2])))
    log = {
        "log_id": 1,
        "chain_id": 1,
        "block_hash": block_hash(3, (2,)),
        "log_index": "0x0",
        "address": "0xA",
    }
    for _ in range(2):
        append_changed_blocks(
            table,
            make_df(spark, "raw_blocks", make_raw_blocks(0, [1, 2, 3], (2,))),
            make_df(spark, "raw_logs", [log]),
        )
    assert table.versions() == [0, 1]
    assert tuples(table.read(), "publish_seq", "block_number") == [
        (40, 1),
        (41, 2),
        (42, 2),
        (43, 3),
    ]
    assert (
        wire.decode(
            EVM_BLOCK, table.read().filter("publish_seq = 43").first().block_data
        )["logs"][0]["address"]
        == "0xa"
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1])
def test_joins_logs_to_every_hot_block_copy_with_or_without_broadcast(
    spark, broadcast_limit
):
    blocks = make_df(
        spark, "raw_blocks", make_raw_blocks(0, [5] * HOT_BLOCK_COPY_THRESHOLD)
    )
    logs = [
        {"chain_id": 1, "block_hash": block_hash(number), "log_index": "0x0"}
        for number in (5, 5, 6)
    ]
    selected_df = blocks.selectExpr(
        "fetch_id", "chain_id", "block_hash", "fetch_id AS position"
    )
    encoded_df = encode_selected_blocks(
        selected_df, blocks, make_df(spark, "raw_logs", logs), broadcast_limit
    )
    ((payload, copy_count),) = encoded_df.groupBy("block_data").count().collect()
    assert copy_count == HOT_BLOCK_COPY_THRESHOLD
    assert [log["block_hash"] for log in wire.decode(EVM_BLOCK, payload)["logs"]] == [
        block_hash(5)
    ]


def test_merge_does_not_rewrite_unchanged_partitions(spark, tmp_path):
    table = CanonicalTable(spark, str(tmp_path))
    table.rebuild(
        make_df(spark, "published_blocks", make_published_blocks(1, [99_999, 100_000]))
    )
    blocks = make_df(
        spark,
        "raw_blocks",
        make_raw_blocks(0, [99_999, 100_000, 100_001], forks=(100_000,)),
    )
    first_partition = table.folders([0])
    assert tuples(table.merge_fetched(blocks), "action") == [
        ("INSERTED",),
        ("UNCHANGED",),
        ("UPDATED",),
    ]
    folders_after_merge = table.folders()
    assert tuples(table.merge_fetched(blocks), "action") == [("UNCHANGED",)] * 3
    assert (
        table.folders([0]) == first_partition and table.folders() == folders_after_merge
    )


def test_export_overwrites_previous_output_and_quarantines_unreadable_payloads(
    spark, tmp_path
):
    rows = make_published_blocks(
        1, [1, 100_000], block_data=make_payload(1, logs=[{"address": "0xa"}])
    )
    assert (
        export_logs(make_df(spark, "published_blocks", rows), str(tmp_path))
        .read()
        .count()
        == 2
    )
    # Supersede a valid payload with a deliberately corrupted one.
    rows += make_published_blocks(3, [100_000], block_data=b"\x12\x05")
    assert tuples(
        export_logs(make_df(spark, "published_blocks", rows), str(tmp_path)).read(),
        "block_number",
    ) == [(1,)]
    assert stored(
        spark, tmp_path / "unreadable_payloads", "publish_seq", "block_data"
    ) == [(3, b"\x12\x05")]


def test_every_row_is_either_clean_or_quarantined(spark, tmp_path):
    blocks = (
        make_raw_blocks(0, [1], gas_used="0x1")
        + make_raw_blocks(1, [2], gas_used="")
        + make_raw_blocks(2, [3], transactions=[{}, {"r": "x"}])
    )
    logs = [{"log_id": 1, "log_index": "1"}] * 2 + [{"log_id": 2}]
    findings = quarantine_malformed(
        make_df(spark, "raw_blocks", blocks),
        make_df(spark, "raw_logs", logs),
        str(tmp_path),
    )
    assert tuples(findings, "field_name", "tx_position") == [
        ("gas_used", -1),
        ("log_index", -1),
        ("r", 1),
    ]
    assert stored(spark, tmp_path / "blocks", "block_number", "verdict") == [
        (1, "clean"),
        (2, "quarantine"),
        (3, "quarantine"),
    ]
    assert stored(spark, tmp_path / "logs", "log_id", "verdict") == [
        (1, "quarantine"),
        (1, "quarantine"),
        (2, "clean"),
    ]


def test_admit_jobs_writes_endpoint_pools_and_rejected_jobs(spark, tmp_path):
    passed_probes = {
        (1, 1, 5): "integrity chain_id blocks",
        (1, 2, 5): "integrity chain_id blocks logs",
        (2, 1, 5): "chain_id logs",
    }
    passed_probes |= {
        (3, 1, 5): "integrity chain_id logs",
        (3, 2, 6): "integrity chain_id blocks",
    }
    probes = [
        {
            "probe_id": 1,
            "job_id": job_id,
            "endpoint_id": endpoint_id,
            "probe": probe,
            "passed": True,
            "reported_chain_id": chain_id,
        }
        for (job_id, endpoint_id, chain_id), probe_names in passed_probes.items()
        for probe in probe_names.split()
    ]
    admit_jobs(make_df(spark, "endpoint_probes", probes), str(tmp_path))
    assert stored(spark, tmp_path / "pools") == [
        (1, "blocks", 1),
        (1, "blocks", 2),
        (1, "logs", 2),
    ]
    assert stored(spark, tmp_path / "refused_jobs") == [
        (2, "NO_USABLE_ENDPOINT"),
        (3, "CHAIN_MISMATCH"),
    ]


def test_assigns_calls_by_classic_and_interleaved_weighted_round_robin(spark):
    endpoints = [
        {"endpoint_id": ord(name), "chain_id": 1, "url": name, "weight": weight}
        for name, weight in zip("abcd", [2, 1, 3, 0])
    ]
    calls = make_df(
        spark,
        "rpc_calls",
        [
            {"call_id": call_id, "job_id": 1, "rpc_method": "get_blocks"}
            for call_id in range(12)
        ],
    )
    _, _, classic, interleaved = zip(
        *tuples(
            assign_calls(
                calls,
                make_df(spark, "ingest_jobs", [job()]),
                make_df(spark, "rpc_endpoints", endpoints),
            )
        )
    )
    assert (bytes(classic), bytes(interleaved)) == (b"baaccc" * 2, b"bacacc" * 2)


def test_audits_endpoints_against_known_log_counts(spark, tmp_path):
    log = {"chain_id": 1, "block_hash": "0xb", "tx_hash": "0xa"}
    logs = [
        log | {"endpoint_id": endpoint_id, "log_index": hex(index)}
        for endpoint_id in (2, 3)
        for index in range(endpoint_id)
    ]
    known_counts = make_df(
        spark,
        "tx_hash string, expected_logs bigint",
        [{"tx_hash": "0xA", "expected_logs": 4}],
    )
    report = audit_log_completeness(
        make_df(spark, "raw_logs", logs), str(tmp_path), known_counts
    )
    assert tuples(report) == [(2, 1, 1, 2, False), (3, 1, 1, 1, False)]
    assert stored(spark, tmp_path, "endpoint_id", "served_logs", "expected_logs") == [
        (2, 2, 4),
        (3, 3, 4),
    ]


def test_repaired_payloads_reconcile_and_repair_is_idempotent(spark, tmp_path):
    table = BlockTable(spark, str(tmp_path / "blocks"))
    # The second payload is deliberately corrupted, and the third belongs to another block.
    rows = [
        row | {"block_data": payload}
        for row, payload in zip(
            make_published_blocks(1, [1, 2, 3]),
            [make_payload(1), b"\xff", make_payload(9)],
        )
    ]
    table.append(make_df(spark, "published_blocks", rows))
    raw_dfs = make_df(
        spark, "raw_blocks", make_raw_blocks(0, [1, 2], job_id=5)
    ), make_df(spark, "raw_logs", [make_raw_log(1, 1, 0)])
    outcomes = tuples(
        repair_payloads(table, *raw_dfs, str(tmp_path)),
        "block_number",
        "fault",
        "repaired",
        "log_count",
    )
    assert outcomes == [
        (1, "INCOMPLETE", True, 1),
        (2, "UNREADABLE", True, 0),
        (3, "FOREIGN", False, 0),
    ]
    assert tuples(repair_payloads(table, *raw_dfs, str(tmp_path)), "block_number") == [
        (3,)
    ]
    assert tuples(table.read(), "publish_seq", "job_id") == [
        (seq, 1) for seq in range(1, 6)
    ]
    assert tuples(reconcile_counts(table.read(), *raw_dfs), "status") == [
        ("MATCH",),
        ("MATCH",),
        ("ONLY_PUBLISHED",),
    ]
    assert stored(spark, tmp_path / "refetch") == [(1, 3, 3, ["FOREIGN"])]


def test_tx_and_log_rates_use_only_durations_of_tasks_with_known_counts(spark):
    task = {"job_id": 1, "task_type": "single-task", "block_count": 2}
    timings = [(0, 500), (10, 1000), (1, 1500)]
    tasks = [
        task
        | {"timing_id": n, "first_block": n, "last_block": n + 1, "duration_ms": ms}
        for n, ms in timings
    ]
    tasks.append(
        task
        | {
            "timing_id": 99,
            "block_count": 1,
            "first_block": 99,
            "last_block": 99,
            "duration_ms": 250,
        }
    )
    counts = [{"timing_id": 0, "tx_count": 6, "log_count": 1}] * 2 + [
        {"timing_id": 10, "tx_count": 9}
    ]
    tables = {"task_timings": tasks, "ingest_jobs": [job()], "task_contents": counts}
    rates = throughput_by_range_size(
        *(make_df(spark, name, rows) for name, rows in tables.items())
    )
    assert tuples(rates) == [
        (1, 1, 1, 250.0, 4.0, 0, None, None),
        (1, 2, 3, 1000.0, 2.0, 1, 12.0, 2.0),
    ]


def test_merges_invalid_blocks_into_repair_ranges(spark):
    # Deliberately invalid payloads, except for block 5.
    payloads = {
        1: b"\xff",
        2: make_payload(9),
        4: make_payload(4, logs=[{"log_index": 0, "tx_hash": "0xa"}]),
        5: make_payload(
            5,
            transactions=[{"tx_hash": "0xa"}],
            logs=[{"log_index": 0, "tx_hash": "0xa"}],
        ),
        6: make_payload(6, logs=[{"log_index": 1}]),
    }
    rows = [
        row | {"block_data": payloads.get(number) or make_payload(number)}
        for number, row in enumerate(make_published_blocks(1, range(10)))
    ]
    rows[8]["parent_hash"] = "0x0"
    raw_dfs = make_df(spark, "raw_blocks", []), make_df(
        spark, "raw_logs", [make_raw_log(1, 0, 0), make_raw_log(2, 5, 0)]
    )
    assert tuples(
        find_ranges_to_repair(make_df(spark, "published_blocks", rows), *raw_dfs)
    ) == [
        (1, 0, 2, ["INCOMPLETE", "OTHER_BLOCK", "UNREADABLE"]),
        (1, 4, 4, ["FOREIGN_LOGS"]),
        (1, 6, 8, ["BROKEN_LINK", "MISSING_LOGS"]),
    ]


class TestModels:
    @staticmethod
    def calls(spark, holdout_ms: int):
        rows = [
            {
                "call_id": call_id,
                "endpoint_id": call_id % 2,
                "rpc_method": "get_logs",
                "duration_ms": 100 + 900 * (call_id % 2) if call_id % 5 else holdout_ms,
            }
            for call_id in range(60)
        ]
        return make_df(spark, "rpc_calls", rows)

    def test_saved_model_scores_new_calls_and_ignores_holdout_data(
        self, spark, tmp_path
    ):
        planned_calls = [
            {"endpoint_id": endpoint_id, "rpc_method": "get_logs"}
            for endpoint_id in (0, 1, 77, None)
        ]
        predictions = []
        for holdout_ms in (1, 10**6):
            models.fit_duration_model(
                models.timed_calls(self.calls(spark, holdout_ms))
            ).save(f"{tmp_path}/{holdout_ms}")
            scored_df = models.predict_durations(
                PipelineModel.load(f"{tmp_path}/{holdout_ms}"),
                make_df(spark, "rpc_calls", planned_calls),
            )
            predictions.append([row["predicted_ms"] for row in collect_rows(scored_df)])
        assert predictions[0] == pytest.approx(predictions[1])
        assert predictions[0][:2] == pytest.approx([100, 1000], rel=0.05)
        assert all(
            100 < unseen_endpoint_ms < 1000 for unseen_endpoint_ms in predictions[0][2:]
        )

    def test_failure_model_trains_on_data_without_failures(self, spark):
        outcomes = models.call_outcomes(self.calls(spark, 1))
        predictions = models.predict_failures(
            models.fit_failure_model(outcomes), outcomes
        )
        assert (
            models.evaluate_failure_predictions(predictions).first().predicted_rate
            < 0.01
        )
