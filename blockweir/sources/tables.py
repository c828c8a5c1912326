"""Schemas and readers for the input tables. Schemas are always explicit, never inferred from files."""

from pyspark.sql import DataFrame, SparkSession

RAW_TRANSACTION = """struct<
    tx_hash string, nonce string, block_hash string, block_number string, transaction_index string,
    from_address string, to_address string, tx_value string, gas_price string, gas string, tx_input string,
    v string, r string, s string, tx_type string,
    access_list array<struct<address string, storage_keys array<string>>>,
    max_priority_fee_per_gas string, max_fee_per_gas string>"""

RAW_HEADER_FIELDS = """
    miner string, state_root string, transactions_root string, receipts_root string, gas_used string,
    gas_limit string, extra_data string, logs_bloom string, block_timestamp string, difficulty string,
    total_difficulty string, seal_fields array<string>, block_size string, base_fee_per_gas string,
    nonce string"""

RAW_LOG_FIELDS = """
    address string, topics array<string>, log_data string, block_hash string, block_number string,
    tx_hash string, transaction_index string, log_index string, transaction_log_index string,
    log_type string, removed boolean"""

SCHEMAS = {
    "ingest_jobs": """
        job_id bigint, chain_id bigint, start_block bigint, stop_block bigint, batch_size int,
        task_limit int, reorg_threshold int""",
    "raw_blocks": f"""
        fetch_id bigint, job_id bigint, chain_id bigint, round_no bigint, is_light boolean,
        fetched_at timestamp, block_number bigint, block_hash string, parent_hash string,
        {RAW_HEADER_FIELDS}, transactions array<{RAW_TRANSACTION}>""",
    "raw_logs": f"""
        log_id bigint, job_id bigint, chain_id bigint, round_no bigint, endpoint_id bigint,
        fetched_at timestamp, {RAW_LOG_FIELDS}""",
    "rpc_replies": """
        reply_id bigint, job_id bigint, chain_id bigint, rpc_method string, first_block bigint,
        last_block bigint, received_at timestamp, reply_text string""",
    "published_blocks": """
        publish_seq bigint, job_id bigint, chain_id bigint, block_number bigint, block_partition bigint,
        hash string, parent_hash string, block_data binary, created_at bigint""",
    "resume_points": "job_id bigint, block_number bigint, hash_pair string",
    "devnet_blocks": """
        mined_seq bigint, net_id bigint, fork_no int, block_number bigint, block_hash string,
        parent_hash string, memo string,
        transactions array<struct<tx_hash string, from_addr string, to_addr string, amount bigint>>""",
    "read_requests": """
        request_id bigint, chain_id bigint, kind string, from_block bigint, to_block bigint,
        block_numbers array<bigint>""",
    "rpc_endpoints": "endpoint_id bigint, chain_id bigint, url string, weight int",
    "endpoint_probes": """
        probe_id bigint, job_id bigint, endpoint_id bigint, probe string, passed boolean,
        reported_chain_id bigint, probed_at timestamp""",
    "rpc_calls": """
        call_id bigint, job_id bigint, endpoint_id bigint, round_no bigint, rpc_method string,
        first_block bigint, block_count int, started_at timestamp, duration_ms bigint, failure string,
        error_code int""",
    "task_timings": """
        timing_id bigint, job_id bigint, round_no bigint, task_type string, first_block bigint,
        last_block bigint, block_count int, chain_latest bigint, finished_at timestamp, duration_ms bigint""",
    "task_contents": "timing_id bigint, tx_count bigint, log_count bigint",
    "node_answers": """
        answer_id bigint, job_id bigint, chain_id bigint, endpoint_id bigint, rpc_method string, first_block bigint,
        last_block bigint, asked_at timestamp, duration_ms bigint, http_status int, reply_text string""",
    "known_counts": """
        known_id bigint, chain_id bigint, block_number bigint, block_hash string, tx_hash string,
        expected_count bigint""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from `data_dir`, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
