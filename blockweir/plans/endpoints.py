"""Validate each job's endpoints and load-balance requests across endpoint pools."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    collect_list,
    explode,
    expr,
    get,
    max_by,
    sort_array,
    struct,
    when,
)

from blockweir.functions.common import is_true
from blockweir.functions.labels import endpoint_address, endpoint_kind, kind_for_method
from blockweir.functions.quantities import div
from blockweir.operators.keyed import join_lookup
from blockweir.operators.running import over_earlier, row_count
from blockweir.sinks.table import Table
from blockweir.workspace import materialize

POOL_KEY = ["chain_id", "node_kind"]

_CALLS_PER_SEGMENT = 65_536


def validate_endpoints(probes: DataFrame) -> DataFrame:
    """Return capability flags and the `job_verdict` per job and endpoint, based on each probe's latest result."""

    def latest_result(probe: str, value_col: str = "passed") -> Column:
        return max_by(value_col, when(col("probe") == probe, col("probe_id")))

    is_trusted = is_true(latest_result("integrity") & latest_result("chain_id"))
    endpoints = probes.groupBy("job_id", "endpoint_id").agg(
        (is_trusted & is_true(latest_result("blocks"))).alias("serves_blocks"),
        (is_trusted & is_true(latest_result("logs"))).alias("serves_logs"),
        (is_trusted & is_true(latest_result("blocks") | latest_result("logs"))).alias(
            "usable"
        ),
        when(
            latest_result("chain_id"), latest_result("chain_id", "reported_chain_id")
        ).alias("reported_chain_id"),
    )
    # Window partitions stay small: each job now has one row per endpoint, and only a few are configured.
    job_window = Window.partitionBy("job_id")
    usable_chain_id = when(col("usable"), col("reported_chain_id"))
    job_verdict = (
        when(~F.max("usable").over(job_window), "NO_USABLE_ENDPOINT")
        .when(
            F.min(usable_chain_id).over(job_window)
            != F.max(usable_chain_id).over(job_window),
            "CHAIN_MISMATCH",
        )
        .otherwise("OK")
    )
    return endpoints.withColumn("job_verdict", job_verdict)


def admit_jobs(probes: DataFrame, output_dir: str) -> DataFrame:
    """Validate endpoints and write the `pools` (for admitted jobs) and `refused_jobs` tables under `output_dir`."""
    spark = probes.sparkSession
    validated = materialize(validate_endpoints(probes))
    pools = array_compact(
        array(when(col("serves_blocks"), "blocks"), when(col("serves_logs"), "logs"))
    )
    admitted = validated.filter("job_verdict = 'OK'").select(
        "job_id", explode(pools).alias("pool"), "endpoint_id"
    )
    rejected = (
        validated.filter("job_verdict <> 'OK'")
        .selectExpr("job_id", "job_verdict AS reason")
        .distinct()
    )
    Table(spark, f"{output_dir}/pools").replace(admitted)
    Table(spark, f"{output_dir}/refused_jobs").replace(rejected)
    return validated


def endpoint_pools(endpoints: DataFrame) -> DataFrame:
    """Collect endpoints with a positive weight into a `pool` per chain and node kind, sorted by weight and id."""
    url = col("url")
    member = struct(
        col("weight").cast("bigint").alias("weight"),
        "endpoint_id",
        endpoint_address(url).alias("url"),
    )
    return (
        endpoints.filter("weight > 0")
        .groupBy("chain_id", endpoint_kind(url).alias("node_kind"))
        .agg(
            sort_array(collect_list(member)).alias("pool"),
            F.sum("weight").alias("cycle_length"),
        )
    )


def assign_calls(calls: DataFrame, jobs: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Assign each call to an endpoint by weighted round-robin, in `call_id` order within each pool.

    Weights a=2, b=1, c=3 give the classic cycle baaccc and the interleaved cycle bac-ac-c. The cycles are never
    materialized: the endpoint is computed from the call's position in the cycle and the pool's weights.
    """
    unique_calls = calls.select(
        "call_id", "job_id", kind_for_method(col("rpc_method")).alias("node_kind")
    ).distinct()
    enriched_calls = materialize(
        join_lookup(unique_calls, jobs.select("job_id", "chain_id"), "job_id")
    )
    segment_id = div("call_id", _CALLS_PER_SEGMENT)
    ranked_calls = over_earlier(
        enriched_calls.dropna(subset="chain_id"),
        POOL_KEY,
        ["call_id"],
        segment_id,
        turn=row_count(),
    )

    slot = col("turn") % col("cycle_length")

    def find_interval_index(starts_col: str) -> Column:
        return array_size(F.filter(starts_col, lambda start: start <= slot)) - 1

    band = col("band")
    band_offset = (slot - get("band_starts", band)) % (array_size("pool") - band)
    assigned_calls = (
        join_lookup(ranked_calls, _cycles(endpoints), POOL_KEY)
        .withColumn("band", find_interval_index("band_starts"))
        .select(
            "call_id",
            "node_kind",
            get("pool", find_interval_index("run_starts")).alias("classic_endpoint_id"),
            get("pool", (band + band_offset).cast("int")).alias(
                "interleaved_endpoint_id"
            ),
        )
    )
    unmatched_calls = enriched_calls.filter("chain_id IS NULL").select(
        "call_id", "node_kind"
    )
    return assigned_calls.unionByName(unmatched_calls, allowMissingColumns=True)


def _cycles(endpoints: DataFrame) -> DataFrame:
    """Return each pool as an array of endpoint ids, with the offsets that define both round-robin cycles.

    In the classic cycle, endpoint i's slots begin at `run_starts[i]`. From `band_starts[i]` on, the interleaved
    cycle rotates through endpoints i and above, because those with lower weights have exhausted their slots.
    """
    run_starts = "transform(pool, (_, i) -> reduce(slice(pool.weight, 1, i), 0L, (turns, weight) -> turns + weight))"
    band_starts = "transform(run_starts, (turns, i) -> turns + coalesce(get(pool, i - 1).weight, 0) * (size(pool) - i))"
    return (
        endpoint_pools(endpoints)
        .withColumn("run_starts", expr(run_starts))
        .withColumn("band_starts", expr(band_starts))
        .withColumn("pool", col("pool.endpoint_id"))
    )
