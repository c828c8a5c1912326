"""Test block table access: hash lookups, catalog registration, imports and rate-limited messages."""

import random
import uuid

import pytest
from pyspark.sql.functions import col, lit

from blockweir.chain.ancestry import compute_fork_tip_heights
from blockweir.chain.hash_lookup import (
    look_up_hashes,
    create_hash_df,
    filter_by_hashes,
    build_data_skipping_report,
)
from blockweir.jobs.plain_import import import_plain_tables
from blockweir.plans.pacing import pace_groups
from blockweir.plans.packing import GroupLimits
from blockweir.sinks.block_table import BlockTable
from blockweir.sinks.maintenance import compact
from blockweir.sinks.named_table import CatalogBlockTable
from blockweir.sinks.table import Table
from tests import brute_force
from tests.support import block_hash, make_df, make_published_blocks, tuples

pytestmark = pytest.mark.overlapping


def test_hash_lookup_skips_row_groups_before_and_after_compaction(spark, tmp_path):
    table = BlockTable(spark, str(tmp_path), partition_size=1000)
    blocks_df = spark.range(20_000).selectExpr(
        *(
            "id AS position",
            "id AS block_number",
            "1L AS job_id",
            "1L AS chain_id",
            "binary('data') AS block_data",
        ),
        *("upper(md5(string(id))) AS block_hash", "md5(string(id - 1)) AS parent_hash"),
    )
    for parity in (0, 1):
        table.publish(blocks_df.filter(col("position") % 2 == parity))
    existing_hash = blocks_df.filter("position = 12345").first().block_hash
    lookup_keys = [(1, existing_hash.lower()), (1, "8" * 32), (2, existing_hash)]
    for rows_per_file in (500, 1000):
        report = [
            tuple(row)[2:]
            for row in build_data_skipping_report(table, lookup_keys).collect()
        ]
        assert report == [
            (1, rows_per_file, 20_000 - rows_per_file),
            (0, 0, 20_000),
            (0, 0, 20_000),
        ]
        compact(table)
    matched_df = filter_by_hashes(table, create_hash_df(spark, 1, existing_hash))
    assert tuples(matched_df, "block_number", "block_data") == [(12345, b"data")]


@pytest.mark.parametrize("pushed_limit", [0, 100])
def test_hash_lookup_is_consistent_across_pushdown_join_and_files_without_bloom_filter(
    spark, tmp_path, pushed_limit
):
    table = BlockTable(spark, str(tmp_path))
    table.append(
        make_df(
            spark,
            "published_blocks",
            make_published_blocks(1, [4, 5, 5], block_data=b"abc"),
        )
    )
    reorg_df = make_df(
        spark,
        "published_blocks",
        make_published_blocks(4, [5], forks=(5,), block_data=b"z"),
    )
    Table(spark, str(tmp_path)).append(
        table.read().limit(0).unionByName(reorg_df, allowMissingColumns=True)
    )
    old_hash = block_hash(5)
    new_hash = block_hash(5, (5,))
    parent_hash = block_hash(4)
    hashes_df = spark.createDataFrame(
        [(1, old_hash), (1, old_hash.upper()), (1, new_hash), (2, new_hash)],
        "chain_id int, block_hash string",
    )
    assert tuples(look_up_hashes(table, hashes_df, pushed_limit)) == [
        (1, old_hash, "REPLACED", 2, 3, 5, parent_hash, 3, new_hash),
        (1, new_hash, "CANONICAL", 1, 4, 5, parent_hash, 1, new_hash),
        (2, new_hash, "NOT_FOUND", 0, None, None, None, None, None),
    ]


def test_catalog_table_exposes_only_committed_rows_and_reopens_idempotently(
    spark, tmp_path
):
    name = f"blocks_{uuid.uuid4().hex}"
    location = str(tmp_path / "it's named")
    table = BlockTable(spark, str(tmp_path / "blocks"))
    catalog_table = CatalogBlockTable(spark, name, location)
    assert spark.table(name).count() == 0
    table.append(make_df(spark, "published_blocks", make_published_blocks(1, [7, 8])))
    catalog_table.sync(table)
    assert spark.table(name).count() == 2

    table.append(
        make_df(
            spark,
            "published_blocks",
            make_published_blocks(3, [8, 100_000], forks=(8,)),
        )
    )
    table.stage(table.read().withColumn("publish_seq", col("publish_seq") + 100))
    for _ in range(2):
        CatalogBlockTable(spark, name, location).sync(table)
        assert tuples(spark.sql(f"SELECT publish_seq FROM {name}")) == [
            (1,),
            (2,),
            (3,),
            (4,),
        ]
    assert tuples(spark.sql(f"SELECT publish_seq FROM {catalog_table.canonical}")) == [
        (1,),
        (3,),
        (4,),
    ]
    assert tuples(
        spark.sql(f"SHOW TBLPROPERTIES {name}").filter(
            "key LIKE '%Only' OR key LIKE '%Retention'"
        )
    ) == [
        ("blockweir.appendOnly", "true"),
        ("blockweir.historyRetention", "interval 7 days"),
        ("blockweir.replacedFileRetention", "interval 2 days"),
    ]

    with pytest.raises(ValueError, match="exists at"):
        CatalogBlockTable(spark, name, str(tmp_path / "elsewhere"))
    spark.sql(f"CREATE TABLE {name}_other (block_number bigint) USING parquet")
    with pytest.raises(ValueError, match="other columns"):
        CatalogBlockTable(spark, f"{name}_other", location)


def test_range_join_prunes_partitions_and_counts_mispartitioned_rows_once(
    spark, tmp_path
):
    rows = make_published_blocks(1, [5, 6, 100_005, 200_005]) + make_published_blocks(
        5, [5, 100_005, 200_005], chain_id=2
    )
    rows += make_published_blocks(
        8, [6], forks=(6,), block_data=b"ab"
    ) + make_published_blocks(9, [5], block_partition=1)
    table = BlockTable(spark, str(tmp_path / "blocks"))
    table.append(make_df(spark, "published_blocks", rows))
    catalog_table = CatalogBlockTable(
        spark, f"blocks_{uuid.uuid4().hex}", str(tmp_path / "named")
    )
    catalog_table.sync(table)
    requests = [
        (1, 1, 0, 9),
        (2, 1, 5, 150_000),
        (3, 2, 200_000, 2**63 - 1),
        (4, 2, 9, 0),
        (5, 2, None, 9),
        (6, 9, 0, 9),
    ]
    ranges_df = spark.createDataFrame(
        requests,
        "request_id bigint, chain_id bigint, from_block bigint, to_block bigint",
    )
    assert catalog_table.partitions_opened(ranges_df) == (3, 6)
    assert tuples(catalog_table.range_contents(ranges_df)) == [
        (1, 3, 2, 3, 1, 2, 8),
        (2, 5, 3, 4, 2, 2, 9),
        (3, 1, 1, 1, 1, 0, 7),
        *((request_id, 0, 0, 0, 0, 0, None) for request_id in (4, 5, 6)),
    ]


def write_plain(
    spark, path, rows: list[dict], partition_by=("block_partition",)
) -> str:
    plain_df = make_df(spark, "published_blocks", rows).drop(
        "publish_seq", "job_id", "chain_id"
    )
    plain_df.write.parquet(str(path), mode="append", partitionBy=list(partition_by))
    return str(path)


def test_import_derives_publish_order_from_parent_links_and_is_idempotent(
    spark, tmp_path
):
    # All rows have the same timestamp, and block 1 is duplicated.
    source_path = write_plain(
        spark,
        tmp_path / "old",
        make_published_blocks(0, [1, 1, 2, 3], forks=(2,))
        + make_published_blocks(0, [2, 3, 4]),
    )
    table = BlockTable(spark, str(tmp_path / "blocks"))
    for _ in range(2):
        import_plain_tables(table, {source_path: 56}, job_id=7)
    orphaned_hashes = [block_hash(number, (2,)) for number in (2, 3)]
    expected_hashes = [
        block_hash(1),
        block_hash(1),
        orphaned_hashes[0],
        block_hash(2),
        orphaned_hashes[1],
        block_hash(3),
        block_hash(4),
    ]
    assert tuples(table.read(), "publish_seq", "hash") == list(
        enumerate(expected_hashes, 1)
    )
    assert (
        tuples(table.read().select("job_id", "chain_id").distinct()) == [(7, 56)]
        and table.last_seq() == 7
    )

    unpartitioned_path = write_plain(
        spark, tmp_path / "flat", make_published_blocks(0, [1]), partition_by=()
    )
    make_df(spark, "published_blocks", make_published_blocks(0, [1])).write.parquet(
        f"{tmp_path}/wide", partitionBy="block_partition"
    )
    write_plain(spark, source_path, make_published_blocks(0, [5]))
    expected_errors = {
        unpartitioned_path: "partitioned",
        f"{tmp_path}/wide": "columns",
        source_path: "had 7",
        f"{tmp_path}/no": "no Parquet",
    }
    for path, message in expected_errors.items():
        with pytest.raises(ValueError, match=message):
            import_plain_tables(table, {path: 1})
    with pytest.raises(ValueError, match="instead of 2"):
        table.append_counted(
            make_df(spark, "published_blocks", make_published_blocks(8, [5])), 2, {}
        )
    assert table.versions() == [0]


def test_fork_tip_heights_follow_all_parent_links_with_segments_and_gaps(spark):
    rng = random.Random(0)
    links = {
        (number, hash_value, rng.choice(["a"] * 9 + ["b", "c"]))
        for number in range(150)
        for hash_value in rng.choice([*["a"] * 12, "", "ab", "aab", "abc"])
    }
    tip_heights = {}
    for number, hash_value, _ in sorted(links, reverse=True):
        child_tip_heights = [
            tip_heights[height, child]
            for height, child, parent in links
            if (height, parent) == (number + 1, hash_value)
        ]
        tip_heights[number, hash_value] = max([number, *child_tip_heights])
    forked_heights = [
        number for number in range(150) if sum(link[0] == number for link in links) > 1
    ]
    blocks_df = spark.createDataFrame(
        list(links), "block_number bigint, block_hash string, parent_hash string"
    )
    result_df = compute_fork_tip_heights(blocks_df.withColumn("chain_id", lit(1))).drop(
        "chain_id"
    )
    assert tuples(result_df) == sorted(
        (*version, tip)
        for version, tip in tip_heights.items()
        if version[0] in forked_heights
    )


def test_segmented_rate_limiting_matches_sequential_for_high_volume_chain(spark):
    rng = random.Random(0)
    timestamps = [5] * 150 + [rng.choice([0, 6, 7, 400, 401, 9000]) for _ in range(150)]
    rows = [
        make_published_blocks(
            seq,
            [seq],
            created_at=timestamp,
            block_partition=timestamp,
            chain_id=seq % 5 // 4,
            block_data=bytes(size),
        )[0]
        for seq, (timestamp, size) in enumerate(
            zip(rng.sample(timestamps, 300), rng.choices([0, 3, 9, 40], k=300))
        )
    ]
    expected, available_at_us = [], {}
    for _, chain_id, timestamp, _, first_seq, _, count, size, _ in sorted(
        brute_force.packed_groups(rows, 30, 4)
    ):
        send_at_us = max(timestamp * 10**6, available_at_us.get(chain_id, 0))
        available_at_us[chain_id] = send_at_us + -(-size * 10**6 // 7)
        expected.append(
            (
                7,
                chain_id,
                first_seq,
                count,
                size,
                send_at_us,
                available_at_us[chain_id],
                send_at_us - timestamp * 10**6,
            )
        )
    assert tuples(
        pace_groups(
            make_df(spark, "published_blocks", rows), GroupLimits(30, 4), 7, stretch=8
        )
    ) == sorted(expected)
