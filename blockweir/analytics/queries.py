"""Chain activity queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blockweir.analytics import activity, addresses, emitters, segments
from blockweir.functions.common import block_partition
from blockweir.sinks.table import Table
from blockweir.sources.tables import read_table, read_tables
from blockweir.workspace import materialize, new_folder


def daily_chain_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return block, transaction, sender and log counts and the gas used per chain and day."""
    return activity.compute_daily_activity(
        *read_tables(spark, data_dir, "raw_blocks", "raw_logs")
    )


def fees_by_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gas price statistics per chain, day and transaction type."""
    return activity.compute_gas_price_stats(read_table(spark, data_dir, "raw_blocks"))


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active addresses per chain."""
    return activity.estimate_active_addresses(read_table(spark, data_dir, "raw_blocks"))


def top_contracts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten addresses by log count per chain and day."""
    return emitters.find_top_emitters(
        *read_tables(spark, data_dir, "raw_blocks", "raw_logs")
    )


def approx_heavy_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that emit at least 1% of a chain's delivered logs, with estimated counts."""
    return emitters.find_heavy_emitters(read_table(spark, data_dir, "raw_logs"))


def address_value_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact native value that each address sent and received."""
    return addresses.compute_value_flows(read_table(spark, data_dir, "raw_blocks"))


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of each address in the payment graph."""
    return addresses.find_payment_components(read_table(spark, data_dir, "raw_blocks"))


def address_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's PageRank in its chain's transaction graph."""
    return addresses.compute_pagerank(read_table(spark, data_dir, "raw_blocks"))


def sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a k-means model of sender behaviour, and return each sender with its segment."""
    sender_features = materialize(
        segments.compute_sender_features(read_table(spark, data_dir, "raw_blocks"))
    )
    if sender_features.isEmpty():
        return sender_features.withColumn("segment", lit(0))
    model = segments.fit_segments(sender_features)
    model.save(new_folder(spark, "sender-segments"))
    return segments.assign_segments(model, sender_features)
