"""A small synthetic chain history with manually calculated expected rows.

Job 1 fetched blocks a1 and a2, saw a reorg replace a2 with b2, advanced to b3, traced b4 and skipped to b6. Its table
has a duplicate b3 with an incorrect parent and a gap below b7, and its stale checkpoint still ends at a2.
"""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from blockweir.catalog import discover_queries
from blockweir.sources.tables import SCHEMAS
from tests.support import NOON, Dataset, make_arrow_table

DAY, WIDE = date(2024, 3, 1), 2**70
TIMESTAMPS = [NOON + timedelta(seconds=seconds) for seconds in range(6)]


def rows(columns: str, *values: tuple, **common_fields) -> list[dict]:
    return [
        {"job_id": 1, "chain_id": 1} | common_fields | dict(zip(columns.split(), row))
        for row in values
    ]


def make_block_timestamp(seconds_ago: int) -> str:
    return hex(int(NOON.timestamp()) - seconds_ago)


T1, T2, T3, T4 = rows(
    "tx_hash from_address to_address nonce tx_value tx_type gas_price max_fee_per_gas max_priority_fee_per_gas",
    ("t1", "Alice", "bob", "0x0", "0x5", "0x0", "0xa"),
    ("t2", "alice", None, "0x2", hex(WIDE), None, "0x14"),
    ("t3", "bob", "alice", "0x0", "0x1", "0x2", None, "0x64", "0x2"),
    ("t4", "carol", "bob", "0x0", "0x9"),
)
T3["access_list"] = [
    {"address": "C", "storage_keys": ["K"]},
    {"address": "d", "storage_keys": []},
]


@pytest.mark.overlapping
@pytest.mark.parametrize(
    "name",
    [
        "fetch_from_live_nodes",
        "follow_nodes_through_reorgs",
        "ingest_arrival_metrics",
        "ingest_backlog_by_budget",
        "locate_forks_by_probing",
        "lookup_blocks_by_hash",
        "pace_publish_groups",
        "query_block_catalog",
        "scan_nodes_as_table",
        "stream_chain_alerts",
        "stream_land_from_nodes",
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, []), tmp_path / f"{table_name}.parquet"
        )
    assert Dataset(spark, tmp_path).run(discover_queries()[name]) == []
