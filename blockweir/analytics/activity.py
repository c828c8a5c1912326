"""Daily metrics per chain, computed from current blocks so that duplicates and superseded blocks are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    posexplode_outer,
    sequence,
    when,
    xxhash64,
)

from blockweir.blocks.selection import (
    get_dated_blocks,
    explode_transactions,
    project_transaction_fields,
    with_log_count,
)
from blockweir.functions.common import array_size_or_zero, lowercase_columns, or_zero
from blockweir.functions.labels import transaction_type_name
from blockweir.functions.quantities import (
    as_decimal_text,
    as_double,
    as_int,
    exact_sum,
    is_quantity,
)
from blockweir.operators.quantiles import exact_quantiles
from blockweir.workspace import materialize

DAY_KEYS = ["chain_id", "block_day"]

# 2^14 registers give a standard error of 0.8% in at most 16 KB per sketch.
_SKETCH_PRECISION = 14


def compute_daily_activity(raw_blocks: DataFrame, raw_logs: DataFrame) -> DataFrame:
    """Aggregate block, transaction, sender and log counts and the exact gas used per chain and day."""
    blocks = get_dated_blocks(
        raw_blocks,
        *lowercase_columns("block_hash"),
        as_decimal_text(col("gas_used")).alias("gas"),
        array_size_or_zero("transactions.to_address").alias("tx_count"),
        array_size_or_zero(F.filter("transactions.to_address", isnull)).alias(
            "creations"
        ),
    )
    totals = (
        with_log_count(blocks, raw_logs)
        .groupBy(*DAY_KEYS)
        .agg(
            count("*").alias("block_count"),
            count_if(col("tx_count") == 0).alias("empty_blocks"),
            F.sum("tx_count").alias("tx_count"),
            F.sum("creations").alias("contract_creations"),
            F.sum("log_count").alias("log_count"),
            exact_sum(col("gas")).alias("gas_used"),
        )
    )
    sender_counts = (
        explode_transactions(
            get_dated_blocks(raw_blocks, project_transaction_fields("from_address")),
            *DAY_KEYS,
        )
        .groupBy(*DAY_KEYS)
        .agg(count_distinct(lower("tx.from_address")).alias("sender_count"))
    )
    return totals.join(sender_counts, DAY_KEYS, "left").select(
        *totals.drop("log_count", "gas_used").columns,
        or_zero("sender_count"),
        "log_count",
        "gas_used",
    )


def get_priced_transactions(raw_blocks: DataFrame) -> DataFrame:
    """Return the chain, day, `type_name` and gas `price` of each current transaction.

    A missing gas price falls back to the block's base fee plus the priority fee, capped at `max_fee_per_gas`.
    """
    fields = project_transaction_fields(
        "tx_type", "gas_price", "max_fee_per_gas", "max_priority_fee_per_gas"
    )
    tx = col("tx")
    tx_type = when(is_quantity(tx["tx_type"]), as_int(tx["tx_type"])).otherwise(0)
    fees = explode_transactions(
        get_dated_blocks(raw_blocks, "base_fee_per_gas", fields),
        *DAY_KEYS,
        "base_fee_per_gas",
    ).select(
        *DAY_KEYS,
        coalesce(transaction_type_name(tx_type), lit("OTHER")).alias("type_name"),
        as_double(tx["gas_price"]).alias("stated"),
        as_double(tx["max_fee_per_gas"]).alias("cap"),
        (
            as_double(col("base_fee_per_gas"))
            + as_double(tx["max_priority_fee_per_gas"])
        ).alias("offered"),
    )
    fallback_price = when(
        isnotnull("cap") & isnotnull("offered"), least("cap", "offered")
    )
    return fees.select(
        *DAY_KEYS, "type_name", coalesce("stated", fallback_price).alias("price")
    )


def compute_gas_price_stats(raw_blocks: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum gas price per chain, day and transaction type."""
    group_keys = [*DAY_KEYS, "type_name"]
    price_counts = materialize(
        get_priced_transactions(raw_blocks).groupBy(*group_keys, "price").count()
    )
    priced_count = F.sum(when(isnotnull("price"), col("count")))
    totals = price_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("tx_count"),
        priced_count.alias("priced_count"),
        (F.sum(col("price") * col("count")) / priced_count).alias("mean_price"),
        F.max("price").alias("max_price"),
    )
    return totals.join(
        exact_quantiles(price_counts, group_keys, "price", median_price=50),
        group_keys,
        "left",
    ).select(
        *group_keys,
        "tx_count",
        or_zero("priced_count"),
        "mean_price",
        "median_price",
        "max_price",
    )


def estimate_active_addresses(raw_blocks: DataFrame) -> DataFrame:
    """Estimate the distinct senders and receivers per chain, for each day and its trailing seven-day window.

    Each day is aggregated into one HyperLogLog sketch and windows are unions of these, so addresses are hashed once.
    """
    address_array = concat(
        "transactions.from_address", "transactions.to_address"
    ).alias("parties")
    addresses = get_dated_blocks(raw_blocks, address_array).select(
        *DAY_KEYS, posexplode_outer("parties").alias("place", "address")
    )
    address_hash = when(isnotnull("address"), xxhash64(lower("address")))
    daily_sketches = addresses.groupBy(*DAY_KEYS).agg(
        expr("count(place) div 2").alias("tx_count"),
        hll_sketch_agg(address_hash, _SKETCH_PRECISION).alias("sketch"),
    )

    def get_same_day_value(value: Column) -> Column:
        return F.max(when(col("days_later") == 0, value))

    return (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy("chain_id", date_add("block_day", "days_later").alias("block_day"))
        .agg(
            get_same_day_value(col("tx_count")).alias("tx_count"),
            get_same_day_value(hll_sketch_estimate("sketch")).alias("active_1d"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_7d"),
        )
        .dropna(subset="tx_count")
    )
