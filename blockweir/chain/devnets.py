"""Devnet hashing and fork resolution. Each fork re-mines from some block number, and all hashes are content digests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count_distinct,
    format_string,
    greatest,
    lit,
    sha2,
    when,
)

from blockweir.functions.common import array_size_or_zero
from blockweir.operators.keyed import latest
from blockweir.operators.running import highest, over_earlier

_NETWORK_BLOCK_KEYS = ["net_id", "block_number"]


def digest(text: Column) -> Column:
    """Return the `0x`-prefixed hex SHA-256 digest of the text's UTF-8 bytes."""
    return concat(lit("0x"), sha2(text, 256))


def transaction_digest(block_number: Column, position: Column, tx: Column) -> Column:
    """Compute the expected hash of a transaction at the given block and position. Nulls are hashed as empty strings."""
    fields = [block_number, position, tx["from_addr"], tx["to_addr"], tx["amount"]]
    return digest(
        array_join(
            array(*(field.cast("string") for field in fields)), "-", null_replacement=""
        )
    )


def block_digest(
    block_number: Column, parent_hash: Column, memo: Column, tx_hashes: Column
) -> Column:
    """Compute the expected hash of a block. The genesis block has no parent."""
    parent = when(block_number == 0, "None").otherwise(parent_hash)
    # The hash input format used by devnets.
    template = 'block-number=%s, parent-hash="%s", data=%s, tx-collection=%s'
    return digest(
        format_string(template, block_number, parent, memo, array_join(tx_hashes, ""))
    )


def verify_digests(blocks: DataFrame) -> DataFrame:
    """Validate each mined block's hash against its content and count its invalid transaction hashes."""
    block_number = col("block_number")
    expected_hash = block_digest(
        block_number, col("parent_hash"), col("memo"), col("transactions.tx_hash")
    )
    invalid_txs = F.filter(
        "transactions",
        lambda tx, position: ~tx["tx_hash"].eqNullSafe(
            transaction_digest(block_number, position, tx)
        ),
    )
    return blocks.withColumn("expected_hash", expected_hash).select(
        "mined_seq",
        "expected_hash",
        (col("block_hash") == col("expected_hash")).alias("block_hash_ok"),
        array_size_or_zero(invalid_txs).alias("bad_transactions"),
    )


def resolve_forks(blocks: DataFrame) -> DataFrame:
    """Return the canonical fork and its block for each network and block number.

    The canonical fork is the highest-numbered fork that starts at or below that block number.
    """
    mined = blocks.withColumn(
        "tx_count", array_size_or_zero("transactions.amount")
    ).drop("transactions", "memo")
    fork_starts = blocks.groupBy("net_id", col("fork_no").alias("starting")).agg(
        F.min("block_number").alias("block_number")
    )
    fork_stats = (
        blocks.select(*_NETWORK_BLOCK_KEYS, "fork_no")
        .unionByName(fork_starts, allowMissingColumns=True)
        .groupBy(*_NETWORK_BLOCK_KEYS)
        .agg(
            count_distinct("fork_no").alias("forks"),
            F.max("starting").alias("starting"),
        )
    )
    with_prior_fork = over_earlier(
        fork_stats, ["net_id"], ["block_number"], started=highest("starting")
    )
    return (
        with_prior_fork.withColumn("fork_no", greatest("started", "starting"))
        .join(
            latest(mined, [*_NETWORK_BLOCK_KEYS, "fork_no"], "mined_seq"),
            [*_NETWORK_BLOCK_KEYS, "fork_no"],
            "left",
        )
        .selectExpr(
            *_NETWORK_BLOCK_KEYS,
            "fork_no",
            "block_hash",
            "parent_hash",
            "tx_count",
            "forks - int(mined_seq IS NOT NULL) AS losing_forks",
        )
    )
