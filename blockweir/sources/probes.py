"""Health checks that run against endpoints before a job relies on them."""

import json
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    create_map,
    explode,
    from_json,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blockweir.functions.labels import endpoint_address
from blockweir.functions.quantities import as_bigint
from blockweir.sources.nodes import FetchSettings, send_rpc_batch, build_request_body
from blockweir.workspace import materialize, task_count

_PROBE_RESPONSES_SCHEMA = "job_id bigint, endpoint_id bigint, probed_at timestamp, chain_id string, blocks string, logs string"
_CHAIN_ID_CALL = [{"jsonrpc": "2.0", "id": 0, "method": "eth_chainId", "params": []}]


def probe_endpoints(
    targets: DataFrame, settings: FetchSettings = FetchSettings()
) -> DataFrame:
    """Request each target's chain id, one block and its logs, without retries. Return `endpoint_probes` rows.

    A target has job_id, endpoint_id, url and block_number. The integrity probe fails if the returned log indexes
    are not contiguous from 0, which indicates that the node silently drops logs.
    """
    schema = StructType.fromDDL(_PROBE_RESPONSES_SCHEMA)
    responses = (
        targets.withColumn("url", endpoint_address(col("url")))
        .repartition(task_count(targets.sparkSession), "job_id", "endpoint_id")
        .mapInArrow(
            partial(_probe_batches, settings=settings, schema=to_arrow_schema(schema)),
            schema,
        )
    )
    reported_chain_id = as_bigint(get_json_object("chain_id", "$"))
    log_indexes = transform(
        from_json("logs", "array<struct<logIndex string>>"),
        lambda log: as_bigint(log["logIndex"]),
    )
    mismatched_indexes = F.filter(
        sort_array(log_indexes),
        lambda log_index, position: ~log_index.eqNullSafe(position),
    )
    outcomes = {
        "integrity": isnull("logs") | (array_size(mismatched_indexes) == 0),
        "chain_id": reported_chain_id.isNotNull(),
        "blocks": isnotnull("blocks"),
        "logs": isnotnull("logs"),
    }
    probes = explode(
        create_map(*(lit(item) for pair in outcomes.items() for item in pair))
    )
    return materialize(
        responses.select("*", probes.alias("probe", "passed")).select(
            monotonically_increasing_id().alias("probe_id"),
            "job_id",
            "endpoint_id",
            "probe",
            "passed",
            when(col("probe") == "chain_id", reported_chain_id).alias(
                "reported_chain_id"
            ),
            "probed_at",
        )
    )


def record_responses(
    targets: DataFrame, settings: FetchSettings = FetchSettings()
) -> DataFrame:
    """Request each target's block and its logs, without retries. Return `node_answers` rows.

    A target has job_id, chain_id, endpoint_id, url and block_number. An incomplete reply is recorded as null.
    """

    @arrow_udf("string")
    def fetch_reply_texts(
        urls: pa.Array, methods: pa.Array, block_numbers: pa.Array
    ) -> pa.Array:
        request_args = zip(
            urls.to_pylist(), methods.to_pylist(), block_numbers.to_pylist()
        )
        texts = [
            send_rpc_batch(url, build_request_body(method, number, number), settings)[0]
            for url, method, number in request_args
        ]
        return pa.array(texts, pa.string())

    requests = targets.withColumn(
        "rpc_method", explode(lit(["get_blocks", "get_logs"]))
    )
    reply_text = fetch_reply_texts.asNondeterministic()(
        endpoint_address(col("url")), "rpc_method", "block_number"
    )
    repartitioned = requests.repartition(
        task_count(targets.sparkSession), "endpoint_id", "block_number"
    )
    return materialize(
        repartitioned.withColumn("reply_text", reply_text).selectExpr(
            "monotonically_increasing_id() AS answer_id",
            "job_id",
            "chain_id",
            "endpoint_id",
            "rpc_method",
            "block_number AS first_block",
            "block_number AS last_block",
            "current_timestamp() AS asked_at",
            "bigint(NULL) AS duration_ms",
            "if(reply_text IS NULL, NULL, 200) AS http_status",
            "reply_text",
        )
    )


def _probe_batches(
    batches: Iterator[pa.RecordBatch], settings: FetchSettings, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def fetch_result(url: str, calls: list[dict]) -> str | None:
        text, _, _ = send_rpc_batch(url, calls, settings)
        return text and json.dumps(json.loads(text)[0]["result"])

    for batch in batches:
        for target in batch.to_pylist():
            url, number = target["url"], target["block_number"]
            responses = {
                name: fetch_result(
                    url, build_request_body(f"get_{name}", number, number)
                )
                for name in ("blocks", "logs")
            }
            responses |= {
                "chain_id": fetch_result(url, _CHAIN_ID_CALL),
                "probed_at": datetime.now(UTC),
            }
            yield pa.RecordBatch.from_pylist([target | responses], schema)
