"""Job metrics, request reports and request models, run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from blockweir.monitoring import models, progress, requests
from blockweir.sources.tables import read_table, read_tables
from blockweir.workspace import materialize, new_folder


def job_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's downloaded and published block counts, latest positions, target block and chain head."""
    return progress.run_metrics(
        *read_tables(spark, data_dir, "ingest_jobs", "task_timings")
    )


def duration_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative histograms of download and publish durations."""
    return progress.task_histograms(read_table(spark, data_dir, "task_timings"))


def download_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blocks, transactions and logs downloaded per second, by chain and range size."""
    inputs = read_tables(
        spark, data_dir, "task_timings", "ingest_jobs", "task_contents"
    )
    return progress.throughput_by_range_size(*inputs)


def ingest_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between mining a block and first fetching it, per chain and day."""
    return progress.daily_lag(read_table(spark, data_dir, "raw_blocks"))


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by endpoint, method, node kind and status."""
    return requests.counts_by_endpoint(
        *read_tables(spark, data_dir, "rpc_calls", "rpc_endpoints")
    )


def request_error_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed requests by endpoint and error class."""
    return requests.errors_by_class(read_table(spark, data_dir, "rpc_calls"))


def retry_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's retry overhead and the number of requests that never succeeded."""
    return requests.retries(read_table(spark, data_dir, "rpc_calls"))


def endpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of consecutive failed calls for each endpoint."""
    return requests.find_outages(read_table(spark, data_dir, "rpc_calls"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail latencies per endpoint and method."""
    return requests.latency_quantiles(read_table(spark, data_dir, "rpc_calls"))


def request_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the duration model, save it with its held-out metrics, and return a predicted duration per call."""
    output_dir = new_folder(spark, "duration-model")
    timed_calls = materialize(
        models.timed_calls(read_table(spark, data_dir, "rpc_calls"))
    )
    model = models.fit_duration_model(timed_calls)
    model.save(f"{output_dir}/model")
    predictions = models.predict_durations(model, timed_calls)
    models.evaluate_duration_predictions(predictions).write.json(
        f"{output_dir}/quality"
    )
    return predictions.drop(*models.INPUTS)


def request_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the failure model, save it with its held-out metrics, and return a failure probability per call."""
    output_dir = new_folder(spark, "failure-model")
    outcomes = materialize(
        models.call_outcomes(read_table(spark, data_dir, "rpc_calls"))
    )
    model = models.fit_failure_model(outcomes)
    model.save(f"{output_dir}/model")
    predictions = models.predict_failures(model, outcomes)
    models.evaluate_failure_predictions(predictions).write.json(f"{output_dir}/quality")
    return predictions.drop(*models.INPUTS)
