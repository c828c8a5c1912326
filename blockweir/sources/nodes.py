"""Download from live nodes. Spark distributes the requests across tasks, and each task calls the nodes directly."""

import json
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property, partial
from http.client import HTTPException
from itertools import pairwise
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blockweir.functions.labels import ARCHIVE, LIGHT
from blockweir.operators.running import with_row_numbers
from blockweir.plans.endpoints import endpoint_pools
from blockweir.sources.rotation import TIMEOUT, WeightedRoundRobin
from blockweir.sources.tables import SCHEMAS
from blockweir.workspace import materialize, task_count

# Takes a URL, a request body and a timeout in seconds, and returns the reply text. Raises the same errors as `urllib`.
Transport = Callable[[str, str, float], str]

_RESULT_TYPES = {"eth_getBlockByNumber": dict, "eth_getLogs": list, "eth_chainId": str}
_QUANTITY_PATTERN = "0[xX][0-9a-fA-F]{1,64}"

ATTEMPTS_TYPE = """array<struct<
    endpoint_id bigint, started_at timestamp, duration_ms bigint, failure string, error_code int>>"""
_FETCHED_SCHEMA = f"{SCHEMAS['rpc_replies']}, round_no bigint, attempts {ATTEMPTS_TYPE}, rest_changes array<bigint>"


def post_json(url: str, body: str, timeout: float) -> str:
    """Send a JSON body by HTTP POST and return the response text. This is the default transport."""
    request = urllib.request.Request(
        url, body.encode(), {"Content-Type": "application/json"}
    )
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read().decode(errors="replace")


@dataclass(frozen=True)
class FetchSettings:
    """Transport, retry and cooldown settings for node calls.

    An endpoint that returns a bad response for a range enters a cooldown and skips its next `rest_turns` turns.
    Requests are retried indefinitely, with exponential backoff that doubles from `first_pause_s` to `longest_pause_s`.
    If `give_up_after_s` is set, a request that is still failing after that time is reported as unanswered instead.
    """

    transport: Transport = post_json
    timeout_s: float = 10
    rest_turns: int = 10
    first_pause_s: float = 0.005
    longest_pause_s: float = 30
    give_up_after_s: float | None = None


class Nodes(Protocol):
    """Interface for executing RPC requests."""

    def ask(self, requests: DataFrame) -> DataFrame:
        """Try each request on its endpoints in turn until one returns a complete reply.

        A request has job_id, chain_id, round_no, rpc_method (get_blocks, get_logs, get_light_blocks or get_latest),
        the inclusive first_block and last_block, and `turn`, its range's index in the job. The result has one row per
        request, with the `rpc_replies` columns plus round_no, the `endpoint_id` that responded, `attempt_count` and
        `duration_ms`. `reply_text` is null for an unanswered request.
        """


class LiveNodes:
    """Calls each chain's weighted `endpoints` over HTTP. Replies also include their `attempts`.

    Cooldowns persist across calls to `ask`, so tasks do not each have to rediscover a dead endpoint.
    """

    def __init__(self, endpoints: DataFrame, settings: FetchSettings = FetchSettings()):
        self._settings = settings
        # The endpoints are a short configured list, so collecting them to the driver is safe.
        pools = endpoint_pools(endpoints).toArrow().to_pylist()
        self._pools = {
            (pool["chain_id"], pool["node_kind"]): pool["pool"] for pool in pools
        }
        self._rests = [0] * sum(map(len, self._pools.values()))
        self._calls = 0

    def client(self) -> "NodeClient":
        """Create a client for calling these nodes from a Spark task."""
        self._calls += 1
        return NodeClient(
            self._pools, self._settings, list(self._rests), first_turn=self._calls
        )

    def ask(self, requests: DataFrame) -> DataFrame:
        """See `Nodes`."""
        numbered_requests = with_row_numbers(
            requests, ["job_id", "round_no", "first_block", "rpc_method"], "reply_id"
        )
        schema = StructType.fromDDL(_FETCHED_SCHEMA)
        # Offset the ids by the current time in microseconds, so later downloads get higher ids.
        first_id = time.time_ns() // 1000
        fetched = materialize(
            numbered_requests.repartition(task_count(requests.sparkSession), "reply_id")
            .mapInArrow(
                partial(
                    _fetch_batches, client=self.client(), schema=to_arrow_schema(schema)
                ),
                schema,
            )
            .withColumn("reply_id", col("reply_id") + first_id)
        )
        for endpoint_index, delta in (
            fetched.select(posexplode("rest_changes"))
            .groupBy("pos")
            .sum("col")
            .collect()
        ):
            self._rests[endpoint_index] = min(
                max(self._rests[endpoint_index] + delta, 0), self._settings.rest_turns
            )
        return fetched.where("rest_changes IS NULL").selectExpr(
            "* EXCEPT (rest_changes)",
            "if(reply_text IS NULL, NULL, try_element_at(attempts, -1).endpoint_id) AS endpoint_id",
            "bigint(size(attempts)) AS attempt_count",
            "unix_millis(received_at) - unix_millis(get(attempts, 0).started_at) AS duration_ms",
        )


class NodeClient:
    """Calls nodes from within one task. `cooldowns` lists each endpoint's remaining cooldown turns, in pool order."""

    def __init__(
        self,
        pools: dict[tuple, list[dict]],
        settings: FetchSettings,
        cooldowns: list[int],
        first_turn: int,
    ):
        self._pools = pools
        self._settings = settings
        self._first_rests = cooldowns
        self._first_turn = first_turn

    @cached_property
    def _rotations(self) -> dict[tuple, WeightedRoundRobin]:
        """One round-robin per pool, offset by partition id so that tasks do not all call the same endpoint first."""
        turn = self._first_turn + TaskContext.get().partitionId()
        cooldowns = iter(self._first_rests)
        return {
            key: WeightedRoundRobin(
                [endpoint["weight"] for endpoint in pool],
                turn,
                [next(cooldowns) for _ in pool],
            )
            for key, pool in self._pools.items()
        }

    def fetch(
        self,
        chain_id: int,
        rpc_method: str,
        first_block: int | None,
        last_block: int | None,
    ) -> tuple[str | None, list]:
        """Send a request with retries and return the complete reply text and the attempts.

        The text is None if there is no endpoint or the retry deadline has passed.
        """
        pool_key = (chain_id, ARCHIVE if rpc_method == "get_logs" else LIGHT)
        settings = self._settings
        calls = build_request_body(rpc_method, first_block, last_block)
        attempts = []
        backoff_s = settings.first_pause_s
        request_start = time.monotonic()
        while pool_key in self._pools:
            endpoint_index = self._rotations[pool_key].next_seat()
            endpoint = self._pools[pool_key][endpoint_index]
            started_at = datetime.now(UTC)
            attempt_start = time.monotonic()
            text, failure, code = send_rpc_batch(endpoint["url"], calls, settings)
            attempt_end = time.monotonic()
            attempts.append(
                (
                    endpoint["endpoint_id"],
                    started_at,
                    round(1000 * (attempt_end - attempt_start)),
                    failure,
                    code,
                )
            )
            if failure is None:
                return text, attempts
            self._rotations[pool_key].note_failure(
                endpoint_index, rpc_method, failure, settings.rest_turns
            )
            if (
                settings.give_up_after_s is not None
                and attempt_end - request_start >= settings.give_up_after_s
            ):
                break
            time.sleep(backoff_s)
            backoff_s = min(2 * backoff_s, settings.longest_pause_s)
        return None, attempts

    def results(
        self, chain_id: int, rpc_method: str, first_block: int, last_block: int
    ) -> list | None:
        """Fetch a range and return one result per block number in order, or None if the request is unanswered."""
        text, _ = self.fetch(chain_id, rpc_method, first_block, last_block)
        return text and [
            response["result"]
            for response in sorted(
                json.loads(text), key=lambda response: response["id"]
            )
        ]

    def rest_changes(self) -> list[int]:
        """Return the net change in each endpoint's cooldown during this task."""
        cooldowns = (
            turns for rotation in self._rotations.values() for turns in rotation.rests
        )
        return [
            current - initial for current, initial in zip(cooldowns, self._first_rests)
        ]


def build_request_body(
    rpc_method: str, first_block: int | None, last_block: int | None
) -> list[dict]:
    """Build the JSON-RPC batch for a request, with one call per block number."""
    tags = (
        ["latest"]
        if rpc_method == "get_latest"
        else list(map(hex, range(first_block, last_block + 1)))
    )
    if rpc_method == "get_logs":
        calls = [("eth_getLogs", [{"fromBlock": tag, "toBlock": tag}]) for tag in tags]
    else:
        calls = [
            ("eth_getBlockByNumber", [tag, rpc_method == "get_blocks"]) for tag in tags
        ]
    return [
        {"jsonrpc": "2.0", "id": call_id, "method": name, "params": params}
        for call_id, (name, params) in enumerate(calls)
    ]


def send_rpc_batch(
    url: str, calls: list[dict], settings: FetchSettings
) -> tuple[str | None, str | None, int | None]:
    """Send a batch without retries. Return the complete reply text, or else the failure type and error code."""
    try:
        text = settings.transport(url, json.dumps(calls), settings.timeout_s)
        responses = json.loads(text)
    except urllib.error.HTTPError as error:
        return None, "http", error.code
    except urllib.error.URLError as error:
        return (
            None,
            TIMEOUT if isinstance(error.reason, TimeoutError) else "unreachable",
            None,
        )
    except (OSError, HTTPException) as error:
        return None, TIMEOUT if isinstance(error, TimeoutError) else "transport", None
    except json.JSONDecodeError:
        return None, "decoder", None
    for response in responses if isinstance(responses, list) else [responses]:
        match response:
            case {"error": {"code": int(code)}}:
                return None, "rpc", code
            case {"error": error} if error is not None:
                return None, "rpc", None
            case {"result": result} if isinstance(
                result, _RESULT_TYPES[calls[0]["method"]]
            ):
                continue
        return (
            None,
            "not_found" if isinstance(response, dict) else "invalid_response",
            None,
        )
    return (
        (text, None, None)
        if _is_valid_batch_reply(responses, calls)
        else (None, "invalid_response", None)
    )


def _is_valid_batch_reply(responses: list[dict] | dict, calls: list[dict]) -> bool:
    """Check that each call has exactly one response, and that blocks match the request and are linked by parent hash."""
    if not isinstance(responses, list) or any(
        type(response.get("id")) is not int for response in responses
    ):
        return False
    responses = sorted(responses, key=lambda response: response["id"])
    if [response["id"] for response in responses] != [call["id"] for call in calls]:
        return False
    if calls[0]["method"] != "eth_getBlockByNumber":
        return True
    blocks = [response["result"] for response in responses]
    return all(
        _is_requested_block(block, call["params"][0])
        for block, call in zip(blocks, calls)
    ) and all(
        child["parentHash"].lower() == parent["hash"].lower()
        for parent, child in pairwise(blocks)
    )


def _is_requested_block(block: dict, tag: str) -> bool:
    match block:
        case {
            "number": str(number),
            "hash": str(),
            "parentHash": str(),
        } if re.fullmatch(_QUANTITY_PATTERN, number):
            return tag == "latest" or int(number, 16) == int(tag, 16)
    return False


def _fetch_batches(
    batches: Iterator[pa.RecordBatch], client: NodeClient, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield one row per request, then a final row with only the task's cooldown deltas (`rest_changes`)."""
    for batch in batches:
        for request in batch.to_pylist():
            text, attempts = client.fetch(
                *map(
                    request.get, ["chain_id", "rpc_method", "first_block", "last_block"]
                )
            )
            reply = {
                "received_at": datetime.now(UTC),
                "reply_text": text,
                "attempts": attempts,
            }
            yield pa.RecordBatch.from_pylist([request | reply], schema)
    yield pa.RecordBatch.from_pylist([{"rest_changes": client.rest_changes()}], schema)
