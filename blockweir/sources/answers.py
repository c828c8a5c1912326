"""Validate recorded node responses and replay them in place of live nodes."""

from abc import ABC, abstractmethod
from collections import deque
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    forall,
    get,
    is_variant_null,
    isnotnull,
    least,
    lit,
    lower,
    nullif,
    pmod,
    row_number,
    schema_of_variant,
    size,
    sort_array,
    struct,
    timestamp_millis,
    transform,
    try_sum,
    try_variant_get,
    unix_millis,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blockweir.functions.common import is_true
from blockweir.functions.labels import kind_for_method
from blockweir.functions.quantities import as_bigint
from blockweir.operators.keyed import join_lookup, latest, spread
from blockweir.operators.running import over_earlier, row_count
from blockweir.plans.endpoints import POOL_KEY, endpoint_pools
from blockweir.session import session_settings
from blockweir.sources.nodes import FetchSettings
from blockweir.sources.replies import (
    JSON_SETTINGS,
    decode_replies,
    parse_reply_elements,
)
from blockweir.sources.rotation import TIMEOUT, WeightedRoundRobin
from blockweir.workspace import materialize, create_empty_df, task_count

TIMEOUT_MS = 10_000

# Sentinel for a missing request bound; safe because block numbers are never negative.
_NO_BOUND = -1
_REQUEST_KEY = ["job_id", "rpc_method", "first_block", "last_block"]
_CYCLE_KEY = ["job_id", "node_kind"]
_ROTATION_TYPE = "struct<position bigint, rests array<bigint>>"
_ROUND_ROBIN_SCHEMA = f"""
    job_id bigint, rpc_method string, first_block bigint, last_block bigint, node_kind string, given array<int>,
    rotation {_ROTATION_TYPE}"""


def validate_answers(
    responses: DataFrame, *columns: Column | str, timeout_ms: int = TIMEOUT_MS
) -> DataFrame:
    """Parse each response once and materialize `columns` with an `is_good` validity flag.

    A valid response arrives within the timeout with HTTP 200 and has exactly one error-free result per call. Blocks
    must match the request and be hash-linked, logs must be arrays of objects, and a head must have a parseable number.
    `columns` may reference `results`, which holds each call's block number, hash and tx_count, or its log hashes.
    """
    method = col("rpc_method")
    num_calls = expr(
        "if(rpc_method = 'get_latest', 1, try_add(try_subtract(last_block, first_block), 1))"
    )

    def is_invalid(result: Column, index: Column) -> Column:
        is_valid_block = (
            (result["number"] - index == col("first_block"))
            & result["hash"].isNotNull()
            & (
                result["parent_hash"]
                == coalesce(get("results", index - 1)["hash"], result["parent_hash"])
            )
        )
        matches_request = (
            when(method == "get_latest", result["number"].isNotNull())
            .when(method == "get_blocks", is_valid_block)
            .when(method == "get_logs", forall(result["logs"], isnotnull))
        )
        return ~is_true((result["id"] == index) & matches_request)

    http_succeeded = (col("http_status") == 200) & (
        coalesce("duration_ms", lit(0)) <= timeout_ms
    )
    results = sort_array(
        transform(
            parse_reply_elements(when(http_succeeded, col("reply_text"))),
            _summarize_element,
        )
    )
    is_valid = (
        (num_calls > 0)
        & (size("results") == num_calls)
        & (size(F.filter("results", is_invalid)) == 0)
    )
    with session_settings(responses.sparkSession, JSON_SETTINGS):
        return materialize(
            responses.withColumn("results", results).select(
                *columns, is_true(is_valid).alias("is_good")
            )
        )


def _summarize_element(element: Column) -> Column:
    """Extract the fields needed to validate a reply element. `id` is null on error or if it is not an integer."""

    def cast_if_type(value: Column, json_type: str) -> Column:
        return when(schema_of_variant(value) == json_type, value.cast(json_type))

    def get_field(path: str, data_type: str) -> Column:
        return try_variant_get(element["result"], path, data_type)

    succeeded = element["error"].isNull() | is_variant_null(element["error"])
    return struct(
        when(succeeded, cast_if_type(element["id"], "BIGINT")).alias("id"),
        as_bigint(get_field("$.number", "string")).alias("number"),
        lower(cast_if_type(get_field("$.hash", "variant"), "STRING")).alias("hash"),
        lower(cast_if_type(get_field("$.parentHash", "variant"), "STRING")).alias(
            "parent_hash"
        ),
        coalesce(
            array_size(get_field("$.transactions", "array<boolean>")), lit(0)
        ).alias("tx_count"),
        get_field("$", "array<struct<blockHash string, transactionHash string>>").alias(
            "logs"
        ),
    )


class _ReplaySource(ABC):
    """Base class for sources that serve requests by replaying the responses recorded in `node_answers`."""

    def __init__(self, responses: DataFrame, timeout_ms: int = TIMEOUT_MS):
        self._texts = responses.selectExpr("answer_id AS reply_id", "reply_text")
        received_at = timestamp_millis(
            unix_millis("asked_at") + least("duration_ms", lit(timeout_ms))
        )
        metadata_cols = [
            "answer_id",
            *_REQUEST_KEY,
            "endpoint_id",
            "asked_at",
            "duration_ms",
            "http_status",
        ]
        validated = validate_answers(
            responses,
            *metadata_cols,
            received_at.alias("received_at"),
            timeout_ms=timeout_ms,
        )
        self._judged = validated.fillna(_NO_BOUND, ["first_block", "last_block"])

    def ask(self, requests: DataFrame) -> DataFrame:
        """Replay `requests` (see `Nodes`). Replies use the selected response's id and the recorded timings."""
        normalized = materialize(
            requests.fillna(_NO_BOUND, ["first_block", "last_block"])
        )
        bounds = {
            name: nullif(name, lit(_NO_BOUND)) for name in ("first_block", "last_block")
        }
        replies = (
            normalized.join(self._outcomes(normalized), _REQUEST_KEY, "left")
            .withColumns(bounds)
            .fillna(0, "attempt_count")
        )
        replies = materialize(replies.drop("turn"))
        min_id, max_id = replies.agg(F.min("reply_id"), F.max("reply_id")).first()
        matched = self._texts.where(col("reply_id").between(min_id, max_id)).join(
            replies, "reply_id"
        )
        return matched.unionByName(
            replies.where("reply_id IS NULL"), allowMissingColumns=True
        )

    @abstractmethod
    def _outcomes(self, requests: DataFrame) -> DataFrame:
        """Return reply_id, endpoint_id, received_at, attempt_count and duration_ms for each request with responses."""


class FirstAnswerReplay(_ReplaySource):
    """Replays the first valid response recorded for each request."""

    def _outcomes(self, requests: DataFrame) -> DataFrame:
        return self._taken.selectExpr(
            *_REQUEST_KEY,
            "reply_id",
            "endpoint_id",
            "received_at",
            "1L AS attempt_count",
            "duration_ms",
        )

    def answer_numbers(
        self, block_numbers: DataFrame, light: bool = False
    ) -> DataFrame:
        """Left-join `block` and, unless `light`, `logs` onto `block_numbers` by job, request range and block number."""
        range_key = ["job_id", "first_block", "last_block"]
        blocks = self._decoded.select(*range_key, explode("blocks").alias("block"))
        logs = self._decoded.where(
            (col("rpc_method") == "get_logs") & lit(not light)
        ).select(*range_key, "logs")
        block_logs = F.filter(
            "logs", lambda log: lower(log["block_hash"]) == lower("block.block_hash")
        )
        columns = {
            "block_number": as_bigint(col("block.block_number")),
            "block": col("block").withField(
                "transactions", when(lit(not light), col("block.transactions"))
            ),
            "logs": block_logs,
        }
        # Force sort-merge joins: Spark estimates every array at one element and could wrongly choose a broadcast.
        enriched = (
            blocks.join(logs.hint("merge"), range_key, "left")
            .withColumns(columns)
            .hint("merge")
        )
        return block_numbers.join(
            enriched, [*range_key, "block_number"], "left"
        ).select(*block_numbers.columns, "block", "logs")

    @cached_property
    def _taken(self) -> DataFrame:
        valid = self._judged.where("is_good").withColumns(
            {"reply_id": col("answer_id"), "age": -col("answer_id")}
        )
        return materialize(latest(valid, _REQUEST_KEY, "age"), keep=True)

    @cached_property
    def _decoded(self) -> DataFrame:
        return decode_replies(
            self._texts.join(self._taken.select("reply_id", *_REQUEST_KEY), "reply_id"),
            keep=True,
        )


class RoundRobinReplay(_ReplaySource):
    """Tries a request's recorded endpoints round-robin by ascending id, starting at the request's `turn` offset.
    Each attempt consumes that endpoint's next response, until one is valid or all are exhausted.
    """

    def __init__(self, responses: DataFrame):
        super().__init__(responses)
        # Window partitions stay small because a request has only a few configured endpoints.
        endpoint_window = Window.partitionBy(*_REQUEST_KEY).orderBy("endpoint_id")
        endpoint_positions = (
            self._judged.select(*_REQUEST_KEY, "endpoint_id")
            .distinct()
            .select(
                "*",
                (row_number().over(endpoint_window) - 1).alias("seat"),
                count("*").over(Window.partitionBy(*_REQUEST_KEY)).alias("seats"),
            )
        )
        ranked_responses = over_earlier(
            self._judged, [*_REQUEST_KEY, "endpoint_id"], ["answer_id"], lap=row_count()
        )
        self._attempts = materialize(
            join_lookup(
                ranked_responses, endpoint_positions, [*_REQUEST_KEY, "endpoint_id"]
            )
        )

    def _outcomes(self, requests: DataFrame) -> DataFrame:
        attempt_index = col("lap") * col("seats") + pmod(
            col("seat") - col("turn"), "seats"
        )
        start_offsets = requests.select(*_REQUEST_KEY, "turn")
        attempts = join_lookup(
            self._attempts, start_offsets, _REQUEST_KEY, "inner"
        ).withColumn("place", attempt_index)
        first_valid = (
            spread(attempts.where("is_good"))
            .groupBy(*_REQUEST_KEY)
            .agg(F.min("place").alias("taken"))
        )
        return (
            join_lookup(attempts, first_valid, _REQUEST_KEY)
            .where("taken IS NULL OR place <= taken")
            .transform(spread)
            .groupBy(*_REQUEST_KEY)
            .agg(
                F.max(when(col("is_good"), col("answer_id"))).alias("reply_id"),
                F.max(when(col("is_good"), col("endpoint_id"))).alias("endpoint_id"),
                F.max("received_at").alias("received_at"),
                count("*").alias("attempt_count"),
                try_sum("duration_ms").alias("duration_ms"),
            )
        )


class CooldownReplay(_ReplaySource):
    """Replays the configured `endpoints` round-robin with failure cooldowns. Replies also include their `attempts`.

    Each job has one rotation for log endpoints and one for the rest, ordered by ascending id. Each attempt consumes the
    endpoint's next recorded response, and a failure triggers the same cooldown as on a live endpoint. Only the timeout
    and cooldown length are read from `settings`. Positions and cooldowns persist across requests and `ask` calls, so
    each call processes a job's requests sequentially, in one task per rotation, without loading response bodies.
    """

    def __init__(
        self,
        responses: DataFrame,
        endpoints: DataFrame,
        settings: FetchSettings = FetchSettings(),
    ):
        timeout_ms = round(1000 * settings.timeout_s)
        super().__init__(responses, timeout_ms)
        failure = expr(f"""
            CASE WHEN is_good THEN NULL
                 WHEN duration_ms > {timeout_ms} THEN '{TIMEOUT}'
                 WHEN http_status IS NULL THEN 'unreachable'
                 WHEN http_status <> 200 THEN 'http'
                 ELSE 'invalid_response' END AS failure""")
        metadata_cols = [
            "answer_id",
            "endpoint_id",
            "asked_at",
            "received_at",
            "duration_ms",
            failure,
            "http_status",
        ]
        self._answers = self._judged.select(
            *_REQUEST_KEY, struct(metadata_cols).alias("answer")
        )
        self._cycles = endpoint_pools(endpoints).select(
            *POOL_KEY, sort_array("pool.endpoint_id").alias("members")
        )
        self._rotations = create_empty_df(
            responses.sparkSession,
            f"job_id bigint, node_kind string, rotation {_ROTATION_TYPE}",
        )
        self._rest_turns = settings.rest_turns

    def _outcomes(self, requests: DataFrame) -> DataFrame:
        matched = join_lookup(
            self._answers, requests.select(_REQUEST_KEY), _REQUEST_KEY, "left_semi"
        )
        responses = materialize(
            matched.groupBy(_REQUEST_KEY).agg(
                sort_array(collect_list("answer")).alias("answers")
            )
        )
        with_node_kind = requests.join(responses, _REQUEST_KEY).withColumn(
            "node_kind", kind_for_method(col("rpc_method"))
        )
        schema = StructType.fromDDL(_ROUND_ROBIN_SCHEMA)
        simulate = partial(
            _simulate_round_robin,
            rest_turns=self._rest_turns,
            schema=to_arrow_schema(schema),
        )
        simulated = materialize(
            join_lookup(
                join_lookup(with_node_kind, self._cycles, POOL_KEY, "inner"),
                self._rotations,
                _CYCLE_KEY,
            )
            .repartition(task_count(requests.sparkSession), *_CYCLE_KEY)
            .groupBy(_CYCLE_KEY)
            .applyInArrow(lambda requests: simulate(requests), schema)
        )
        updated = simulated.where("rotation IS NOT NULL").select(
            self._rotations.columns
        )
        self._rotations = materialize(
            self._rotations.join(updated, _CYCLE_KEY, "left_anti").unionByName(updated),
            keep=True,
        )

        attempts = transform("given", lambda index: col("answers")[index])
        return (
            simulated.join(responses, _REQUEST_KEY)
            .withColumn("given", attempts)
            .selectExpr(
                *_REQUEST_KEY,
                "get(filter(given, answer -> answer.failure IS NULL), 0).answer_id AS reply_id",
                "get(filter(given, answer -> answer.failure IS NULL), 0).endpoint_id AS endpoint_id",
                "array_max(given.received_at) AS received_at",
                "bigint(size(given)) AS attempt_count",
                "aggregate(array_compact(given.duration_ms), 0L, (total, more) -> try_add(total, more)) AS duration_ms",
                """transform(given, answer -> struct(
                answer.endpoint_id AS endpoint_id, answer.asked_at AS started_at, answer.duration_ms AS duration_ms,
                answer.failure AS failure, if(answer.failure = 'http', answer.http_status, NULL) AS error_code))
               AS attempts""",
            )
        )


def _simulate_round_robin(
    requests: pa.Table, rest_turns: int, schema: pa.Schema
) -> pa.Table:
    """Simulate one endpoint pool. `given` indexes the attempted `answers`; the last row holds the `rotation` state."""
    rows = requests.sort_by(
        [("first_block", "ascending"), ("rpc_method", "ascending")]
    ).to_pylist()
    endpoint_ids = rows[0]["members"]
    rotation = WeightedRoundRobin([1] * len(endpoint_ids), **rows[0]["rotation"] or {})
    for row in rows:
        responses = row["answers"]
        queues = [
            deque(
                i
                for i, response in enumerate(responses)
                if response["endpoint_id"] == endpoint_id
            )
            for endpoint_id in endpoint_ids
        ]
        row.update(given=[], rotation=None)
        while any(queues):
            if queues[endpoint_index := rotation.next_seat()]:
                row["given"].append(queues[endpoint_index].popleft())
                if not (failure := responses[row["given"][-1]]["failure"]):
                    break
                rotation.note_failure(
                    endpoint_index, row["rpc_method"], failure, rest_turns
                )
    rows[-1]["rotation"] = rotation.position, rotation.rests
    return pa.Table.from_pylist(rows, schema)
