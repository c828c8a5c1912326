"""Reorgs after the fact: what was rewritten, when a job rewound, and what became of the transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lower,
    min_by,
    struct,
)

from blockweir.blocks.selection import (
    BLOCK_NUMBER_KEYS,
    get_current_blocks,
    filter_full_blocks,
)
from blockweir.functions.common import lowercase_columns
from blockweir.operators.keyed import join_lookup, spread
from blockweir.operators.running import highest, over_earlier, with_run_id
from blockweir.workspace import materialize


def is_within_reorg_threshold(
    reorg_block: Column, head: Column, threshold: Column
) -> Column:
    """Whether a reorg from `reorg_block` up starts at or below the head, by no more than the threshold."""
    return (head - reorg_block).between(0, threshold)


def find_rewritten_ranges(published: DataFrame) -> DataFrame:
    """Each run of consecutive numbers at which a chain was published with more than one hash."""
    rewritten = (
        published.groupBy(*BLOCK_NUMBER_KEYS)
        .agg(count_distinct("hash").alias("versions"))
        .filter("versions > 1")
    )
    return (
        with_run_id(rewritten, ["chain_id"], "block_number")
        .groupBy("chain_id", "run")
        .agg(
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
            count("*").alias("depth"),
            F.max("versions").alias("max_versions"),
            F.sum(col("versions") - 1).alias("orphaned_blocks"),
        )
        .drop("run")
    )


def find_rewinds(published: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each row with which a job went back to a number and gave it another hash, checked against its threshold."""
    rows = published.select("publish_seq", "job_id", "block_number", "hash")
    position = highest(struct("publish_seq", "block_number"))
    rows = materialize(over_earlier(rows, ["job_id"], ["publish_seq"], head=position))
    rows = over_earlier(
        rows,
        ["job_id", "block_number"],
        ["publish_seq"],
        old=highest(struct("publish_seq", "hash")),
    )
    events = rows.filter(
        "block_number <= head.block_number AND old.hash <> hash"
    ).selectExpr(
        "publish_seq",
        "job_id",
        "block_number AS reorg_block",
        "head.block_number AS head_before",
        "head.block_number - block_number + 1 AS depth",
        "old.hash AS hash_before",
        "hash AS hash_after",
    )
    allowed = is_within_reorg_threshold(
        col("reorg_block"), col("head_before"), col("reorg_threshold")
    )
    return join_lookup(events, jobs, "job_id").select(
        *events.columns, allowed.alias("within_bounds")
    )


def classify_reorged_transactions(raw_blocks: DataFrame) -> DataFrame:
    """For each transaction of a replaced block: mined again at the SAME_NUMBER, MOVED, or DROPPED."""
    tx_hashes = col("transactions.tx_hash").alias("tx_hashes")

    def transactions(blocks: DataFrame) -> DataFrame:
        listed = blocks.select(
            *BLOCK_NUMBER_KEYS, "block_hash", explode("tx_hashes").alias("tx_hash")
        )
        return listed.withColumn("tx_hash", lower("tx_hash")).dropna(subset="tx_hash")

    fetched = filter_full_blocks(raw_blocks).select(
        *BLOCK_NUMBER_KEYS, *lowercase_columns("block_hash"), tx_hashes
    )
    current_hashes = get_current_blocks(
        raw_blocks, lower("block_hash").alias("current_hash")
    )
    stale = join_lookup(fetched, current_hashes, BLOCK_NUMBER_KEYS).filter(
        "block_hash <> current_hash"
    )
    # Usually few. Once stored their size is known, and they can filter the current transactions in place.
    displaced = materialize(spread(transactions(stale)).distinct())

    by_transaction = ["chain_id", "tx_hash"]
    mined_again = (
        transactions(
            get_current_blocks(raw_blocks, *lowercase_columns("block_hash"), tx_hashes)
        )
        .join(displaced, by_transaction, "left_semi")
        .transform(spread)
        .groupBy(*by_transaction)
        .agg(
            F.min("block_number").alias("new_number"),
            min_by("block_hash", "block_number").alias("new_hash"),
        )
    )
    return join_lookup(displaced, mined_again, by_transaction).selectExpr(
        "chain_id",
        "block_number AS stale_number",
        "block_hash AS stale_hash",
        "tx_hash",
        "new_number",
        "new_hash",
        """CASE WHEN new_number IS NULL THEN 'DROPPED'
                WHEN new_number = block_number THEN 'SAME_NUMBER'
                ELSE 'MOVED' END AS fate""",
    )
