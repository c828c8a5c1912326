"""Reports on the request log. The log may contain duplicate rows, so calls are deduplicated before aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    min_by,
    percentile_approx,
    struct,
    unix_seconds,
    when,
)

from blockweir.functions.common import or_zero
from blockweir.functions.labels import endpoint_address, endpoint_kind, error_class
from blockweir.functions.quantities import div
from blockweir.operators.running import over_earlier, total

OUTAGE_MIN_CALLS = 3

# A quantile's rank error is at most 1 / accuracy of the calls in its group.
_QUANTILE_ACCURACY = 2_000


def deduplicate_calls(calls: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `call_id` and the given columns, dropping duplicate rows."""
    return calls.select("call_id", *columns).distinct()


def failed() -> Column:
    """Return a boolean `failed` column that is true for failed calls."""
    return isnotnull("failure").alias("failed")


def counts_by_endpoint(calls: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Count calls by endpoint address, method, node kind and status."""
    status = when(failed(), "error").otherwise("success").alias("status")
    counts = (
        deduplicate_calls(calls, "endpoint_id", "rpc_method", status)
        .groupBy("endpoint_id", "rpc_method", "status")
        .count()
    )
    url = col("url")
    endpoint_labels = endpoints.select(
        "endpoint_id",
        endpoint_address(url).alias("endpoint"),
        endpoint_kind(url).alias("node_kind"),
    )
    return (
        counts.join(endpoint_labels, "endpoint_id", "left")
        .fillna("unknown", ["endpoint", "node_kind"])
        .groupBy("endpoint", "rpc_method", "node_kind", "status")
        .agg(F.sum("count").alias("request_count"))
    )


def errors_by_class(calls: DataFrame) -> DataFrame:
    """Count failed calls and affected jobs per endpoint and error class, with the first and last occurrence."""
    error_class_col = error_class(col("failure"), col("error_code")).alias(
        "error_class"
    )
    return (
        deduplicate_calls(
            calls.filter(failed()),
            "endpoint_id",
            error_class_col,
            "job_id",
            "started_at",
        )
        .groupBy("endpoint_id", "error_class")
        .agg(
            count("*").alias("call_count"),
            count_distinct("job_id").alias("job_count"),
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
        )
    )


def retries(calls: DataFrame) -> DataFrame:
    """Summarize retries, requests that never succeeded and time spent on failed calls, per job and method."""
    request_keys = ["job_id", "rpc_method", "round_no", "first_block"]
    wasted_ms = when(failed(), col("duration_ms")).alias("wasted_ms")
    requests = (
        deduplicate_calls(calls, *request_keys, failed(), wasted_ms)
        .groupBy(*request_keys)
        .agg(
            count("*").alias("attempts"),
            bool_and("failed").alias("lost"),
            F.sum("wasted_ms").alias("wasted_ms"),
        )
    )
    return requests.groupBy("job_id", "rpc_method").agg(
        count("*").alias("request_count"),
        F.sum("attempts").alias("call_count"),
        count_if(col("attempts") > 1).alias("retried_requests"),
        count_if("lost").alias("unanswered_requests"),
        F.max("attempts").alias("max_attempts"),
        F.sum(or_zero("wasted_ms")).alias("wasted_ms"),
    )


def find_outages(calls: DataFrame, min_calls: int = OUTAGE_MIN_CALLS) -> DataFrame:
    """Find runs of at least `min_calls` consecutive failures per endpoint, with their recovery times.

    Uses gaps-and-islands grouping: a run's failures and the success that ends it share the same count of prior
    successes.
    """
    deduplicated = deduplicate_calls(
        calls, "endpoint_id", "job_id", "started_at", failed()
    )
    time_bucket = div(unix_seconds("started_at"), 600)
    success_count = total((~col("failed")).cast("int"))
    runs = over_earlier(
        deduplicated,
        ["endpoint_id"],
        ["started_at", "call_id"],
        time_bucket,
        run=success_count,
    )

    def when_failed(column: str) -> Column:
        return when(col("failed"), col(column))

    return (
        runs.groupBy("endpoint_id", "run")
        .agg(
            min_by("call_id", struct("started_at", "call_id")).alias("first_call_id"),
            count_if("failed").alias("failed_calls"),
            F.min("started_at").alias("began_at"),
            F.max(when_failed("started_at")).alias("last_failed_at"),
            F.max(when(~col("failed"), col("started_at"))).alias("recovered_at"),
            count_distinct(when_failed("job_id")).alias("job_count"),
        )
        .filter(col("failed_calls") >= min_calls)
        .drop("run")
    )


def latency_quantiles(calls: DataFrame) -> DataFrame:
    """Estimate median and tail latencies per endpoint and method using mergeable sketches."""
    quantiles = percentile_approx("duration_ms", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        deduplicate_calls(
            calls.filter("duration_ms IS NOT NULL"),
            "endpoint_id",
            "rpc_method",
            "duration_ms",
        )
        .groupBy("endpoint_id", "rpc_method")
        .agg(
            count("*").alias("call_count"),
            F.max("duration_ms").alias("max_ms"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(["p50_ms", "p90_ms", "p99_ms"])
            ),
        )
    )
