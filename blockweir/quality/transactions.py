"""Checks for missing or duplicate transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from blockweir.blocks.selection import get_current_transactions
from blockweir.functions.common import lowercase_columns
from blockweir.functions.quantities import as_bigint


def find_nonce_anomalies(raw_blocks: DataFrame) -> DataFrame:
    """Return senders with missing or duplicate nonces on the current chain, where nonces should be consecutive."""
    distinct_nonce_count = count_distinct("nonce")
    return (
        get_current_transactions(raw_blocks, "from_address", "nonce")
        .select(
            "chain_id",
            *lowercase_columns("from_address"),
            as_bigint(col("nonce")).alias("nonce")
        )
        .dropna()
        .groupBy("chain_id", "from_address")
        .agg(
            count("*").alias("tx_count"),
            F.min("nonce").alias("first_nonce"),
            F.max("nonce").alias("last_nonce"),
            (F.max("nonce") - F.min("nonce") - (distinct_nonce_count - 1)).alias(
                "missing_nonces"
            ),
            (count("*") - distinct_nonce_count).alias("reused_nonces"),
        )
        .filter("missing_nonces > 0 OR reused_nonces > 0")
    )
