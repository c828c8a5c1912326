"""Tests for grouping logs by block in a single shuffle, keeping the latest delivery of each log index."""

import pytest
from pyspark.sql.functions import broadcast

from blockweir.blocks.assemble import HOT_BLOCK_DELIVERY_THRESHOLD, group_logs_by_block
from tests.support import block_hash, make_df, make_raw_log, explain_plan, tuples


def make_log_deliveries_df(spark):
    log_specs = [(4, 5, 16), (9, 5, 2), (9, 5, 2), (1, 5, 2), (None, 5, 16), (3, 6, 2)]
    rows = [make_raw_log(*spec) for spec in log_specs]
    rows += [
        make_raw_log(7, 6, 2)
        | {"block_hash": block_hash(6).upper(), "log_index": "0x02"}
    ]
    rows += [
        make_raw_log(8, 6, 0) | {"log_index": "none"},
        make_raw_log(2, 6, 0) | {"block_hash": None},
    ]
    return make_df(
        spark, "raw_logs", [row | {"address": str(row["log_id"])} for row in rows]
    )


@pytest.mark.parametrize("only_some", [False, True])
def test_groups_logs_in_one_shuffle_and_keeps_latest_delivery(spark, only_some):
    logs = make_log_deliveries_df(spark)
    block_keys = (
        broadcast(logs.select("chain_id", "block_hash").filter("log_id = 9"))
        if only_some
        else None
    )
    grouped_logs = group_logs_by_block(logs, block_keys)
    assert explain_plan(grouped_logs, "simple").count("Exchange hashpartitioning") == 1
    expected = [(block_hash(5), ["9", "4"]), (block_hash(6), ["7"])]
    assert (
        tuples(grouped_logs, "block_hash", "logs.address") == expected[: 2 - only_some]
    )


def test_deduplicates_hot_block_logs_before_aggregation(spark):
    ids = spark.range(100, 100 + HOT_BLOCK_DELIVERY_THRESHOLD).selectExpr(
        "id AS log_id", "string(id) AS address"
    )
    duplicate_logs = ids.crossJoin(
        make_df(spark, "raw_logs", [make_raw_log(0, 5, 2)]).drop(*ids.columns)
    )
    grouped_logs = group_logs_by_block(
        make_log_deliveries_df(spark).unionByName(duplicate_logs)
    )
    assert "WindowGroupLimit" in explain_plan(grouped_logs, "simple")
    latest_address = str(99 + HOT_BLOCK_DELIVERY_THRESHOLD)
    assert tuples(grouped_logs, "block_hash", "logs.address") == [
        (block_hash(5), [latest_address, "4"]),
        (block_hash(6), ["7"]),
    ]
