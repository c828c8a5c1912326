"""Row-by-row reference implementations shared by several tests, written for clarity rather than speed."""

import json
import re
from collections import defaultdict
from itertools import batched, cycle, zip_longest


def quantity(text, limit=2**256):
    if (
        text is not None
        and re.fullmatch("0x[0-9a-f]{1,64}", text.lower())
        and int(text, 16) < limit
    ):
        return int(text, 16)
    return None


def bigint(text):
    return quantity(text, 2**63)


def decimal(text):
    return None if quantity(text) is None else str(quantity(text))


def lower(text):
    return text and text.lower()


def group_rows(rows, *keys, order=None) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order]) if order else rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def get_latest_by_key(rows, *keys, order) -> dict[tuple, dict]:
    return {
        key: group[-1] for key, group in group_rows(rows, *keys, order=order).items()
    }


def current_blocks(raw_blocks) -> dict[tuple, dict]:
    return get_latest_by_key(
        [row for row in raw_blocks if not row["is_light"]],
        "chain_id",
        "block_number",
        order="fetch_id",
    )


def canonical_rows(published) -> dict[tuple, dict]:
    return get_latest_by_key(published, "chain_id", "block_number", order="publish_seq")


def _convert_fields(raw, **fields_by_converter) -> dict:
    converters = {"lower": lower, "bigint": bigint, "decimal": decimal}
    return {
        name: converters[kind](raw.get(name))
        for kind, names in fields_by_converter.items()
        for name in names.split()
    }


def _with_defaults(fields, **defaults) -> dict:
    return {
        name: defaults.get(name) if value is None else value
        for name, value in fields.items()
    }


def normal_log(raw) -> dict:
    fields = _convert_fields(
        raw,
        lower="address log_data block_hash tx_hash",
        bigint="block_number transaction_index log_index transaction_log_index",
    )
    return raw | fields | {"topics": [topic.lower() for topic in raw["topics"]]}


def normalize_transaction(raw) -> dict:
    fields = _convert_fields(
        raw,
        lower="tx_hash block_hash from_address to_address tx_input",
        bigint="nonce block_number transaction_index v",
        decimal="tx_value gas_price gas r s max_priority_fee_per_gas max_fee_per_gas",
    )
    items = [
        {
            "address": lower(item["address"]),
            "storage_keys": [key.lower() for key in item["storage_keys"] or []],
        }
        for item in raw["access_list"] or []
    ]
    fields["access_list"] = None if raw["access_list"] is None else {"item": items}
    fields["tx_type"] = quantity(raw["tx_type"], 2**31)
    return _with_defaults(fields, from_address="0x" + "0" * 40, v=0, r="0", s="0")


def normalize_block(raw, logs) -> dict:
    header = _convert_fields(
        raw | {"author": raw["miner"]},
        lower="author state_root transactions_root receipts_root extra_data logs_bloom nonce",
        bigint="block_size",
        decimal="gas_used gas_limit block_timestamp difficulty total_difficulty base_fee_per_gas",
    )
    header["seal_fields"] = [field.lower() for field in raw["seal_fields"] or []]
    return {
        "chain_id": raw["chain_id"],
        "block_number": raw["block_number"],
        **_convert_fields(raw, lower="block_hash parent_hash"),
        "header": _with_defaults(header, total_difficulty="0", nonce="0x" + "0" * 16),
        "transactions": [normalize_transaction(tx) for tx in raw["transactions"] or []],
        "logs": logs,
    }


def get_valid_logs(raw_logs) -> list[dict]:
    return [
        log
        for log in map(normal_log, raw_logs)
        if log["block_hash"] is not None and log["log_index"] is not None
    ]


def logs_by_block(raw_logs) -> dict[tuple, list]:
    deduplicated = get_latest_by_key(
        get_valid_logs(raw_logs), "chain_id", "block_hash", "log_index", order="log_id"
    )
    return group_rows(
        deduplicated.values(), "chain_id", "block_hash", order="log_index"
    )


def validate_round(
    window: dict[int, str], blocks: list[tuple[int, str, str]]
) -> tuple[str, int | None]:
    """Validate (number, hash, parent) tuples against a window; return the status and lowest unknown block number."""
    blocks = sorted(blocks)
    if any(
        (child[0], child[2]) != (parent[0] + 1, parent[1])
        for parent, child in zip(blocks, blocks[1:])
    ):
        return "INTERRUPTED", None
    if not window:
        return "OK", None
    if blocks[0][0] > max(window) + 1:
        return "INTERRUPTED", None
    if blocks[-1][0] < min(window):
        return "TOO_DEEP", None
    unknown_blocks = [
        block
        for block in blocks
        if block[0] >= min(window) and window.get(block[0]) != block[1]
    ]
    if not unknown_blocks:
        return "OK", None
    number, _, parent_hash = unknown_blocks[0]
    if window.get(number - 1) == parent_hash:
        return "OK" if number - 1 == max(window) else "REORG", number
    return "TOO_DEEP" if number <= min(window) + 1 else "STEP_BACK", number


def replay(
    jobs, resume_points, raw_blocks
) -> tuple[list[tuple], list[dict], list[tuple]]:
    """Return each round's status and next step, the rows to publish, and the final resume points of jobs that ran."""
    round_results = []
    accepted_rows = []
    final_points = []
    points_by_job = group_rows(resume_points, "job_id")
    fetches_by_job = group_rows(raw_blocks, "job_id")
    for job in jobs:
        key, window_size = (job["job_id"],), max(job["reorg_threshold"], 1)
        window = dict(
            sorted(
                (row["block_number"], row["hash_pair"].split(":")[0].lower())
                for row in points_by_job[key]
            )[-window_size:]
        )
        for (round_no,), rows in group_rows(
            fetches_by_job[key], "round_no", order="round_no"
        ).items():
            blocks = [
                (
                    row["block_number"],
                    row["block_hash"].lower(),
                    row["parent_hash"].lower(),
                )
                for row in rows
            ]
            status, first_unknown = validate_round(window, blocks)
            if status == "REORG":
                window = {
                    number: window[number]
                    for number in window
                    if number < first_unknown
                }
            if status == "OK" and not any(row["is_light"] for row in rows):
                accepted_rows += rows
                new_blocks = [
                    block[:2] for block in blocks if block[0] > max(window, default=-1)
                ]
                window = dict(sorted([*window.items(), *new_blocks])[-window_size:])
            next_step = (max(window) + 1 if window else job["start_block"], None, None)
            if status == "STEP_BACK":
                next_step = (
                    None,
                    max(0, first_unknown - 1 - max(job["batch_size"], 1)),
                    first_unknown - 1,
                )
            round_results.append(
                (
                    *key,
                    round_no,
                    status,
                    *((None,) * 3 if status == "TOO_DEEP" else next_step),
                )
            )
            if status == "TOO_DEEP":
                break
        if fetches_by_job[key]:
            final_points += [
                (*key, number, f"{window[number]}:{window.get(number - 1, '')}")
                for number in window
            ]
    return round_results, accepted_rows, final_points


def parse_reply(text) -> tuple[str, int | None, list | None]:
    """Parse a JSON-RPC batch response into its outcome, error code and result items."""
    try:
        elements = json.loads(text or "")
    except ValueError:
        return "Serialization", None, None
    if not isinstance(elements, list) or not all(
        isinstance(element, dict) for element in elements
    ):
        return "Serialization", None, None
    items = []
    for element in elements:
        error = element.get("error")
        result = element.get("result")
        if error is not None:
            code = (
                error.get("code")
                if isinstance(error, dict) and type(error.get("code")) is int
                else None
            )
            return (
                "UnsupportedRequest" if code in range(-32601, -31999) else "Unknown",
                code,
                None,
            )
        if not isinstance(result, dict | list):
            return "DataNotFound", None, None
        items += result if isinstance(result, list) else [result]
    return "OK", None, items


def feed_events(published) -> list[tuple]:
    events = []
    for (job_id,), rows in group_rows(published, "job_id", order="publish_seq").items():
        applied = {}
        for row in rows:
            seq, number = row["publish_seq"], row["block_number"]
            if applied.get(number) != row["hash"]:
                events += [
                    (seq, "RETRACT", n, job_id, applied.pop(n))
                    for n in list(applied)
                    if n >= number
                ]
                events.append((seq, "APPLY", number, job_id, row["hash"]))
                applied[number] = row["hash"]
    return events


def packed_groups(published, max_bytes, max_rows) -> list[tuple]:
    result = []
    for key, rows in group_rows(
        published, "chain_id", "block_partition", order="publish_seq"
    ).items():
        groups = []
        for row in rows:
            size = len(row["block_data"])
            if (
                not groups
                or len(groups[-1]) == max_rows
                or sum(groups[-1].values()) + size > max_bytes
            ):
                groups.append({})
            groups[-1][row["publish_seq"]] = size
        for group_no, group in enumerate(groups):
            total_bytes = sum(group.values())
            result.append(
                (
                    max_bytes,
                    *key,
                    group_no,
                    min(group),
                    max(group),
                    len(group),
                    total_bytes,
                    total_bytes > max_bytes,
                )
            )
    return result


def good_results(answer: dict) -> list | None:
    """Return a recorded response's results ordered by request ID, or None if the response is invalid."""
    method, first, last = (
        answer[name] for name in ("rpc_method", "first_block", "last_block")
    )
    try:
        elements = sorted(
            json.loads(answer["reply_text"]), key=lambda element: element["id"]
        )
        num_calls = 1 if method == "get_latest" else last - first + 1
        results = [element["result"] for element in elements]
        is_valid = (
            answer["http_status"] == 200
            and (answer["duration_ms"] or 0) <= 10_000
            and len(results) == num_calls > 0
        )
        is_valid &= all(
            type(e["id"]) is int and e["id"] == i and e.get("error") is None
            for i, e in enumerate(elements)
        )
        if method == "get_latest":
            is_valid &= bigint(results[0]["number"]) is not None
        elif method == "get_blocks":
            parents, hashes = (
                [block[name].lower() for block in results]
                for name in ("parentHash", "hash")
            )
            is_valid &= parents[1:] == hashes[:-1] and all(
                bigint(b["number"]) == n for n, b in enumerate(results, first)
            )
        else:
            is_valid &= method == "get_logs" and all(
                type(r) is list and {*map(type, r)} <= {dict} for r in results
            )
    except (TypeError, ValueError, LookupError, AttributeError):
        return None
    return results if is_valid else None


def replay_node_ingest(jobs, responses) -> list[tuple]:
    """Return the rows that ingestion publishes from the recorded RPC responses."""
    by_request = group_rows(
        responses,
        "job_id",
        "rpc_method",
        "first_block",
        "last_block",
        order="answer_id",
    )

    def fetch_with_failover(batch_no: int, *request) -> tuple:
        queues = [
            queue
            for _, queue in sorted(
                group_rows(by_request[request], "endpoint_id").items()
            )
        ]
        offset = batch_no % max(len(queues), 1)
        for response in (
            r
            for attempts in zip_longest(*queues[offset:], *queues[:offset])
            for r in attempts
            if r
        ):
            if results := good_results(response):
                return response["answer_id"], results
        return None, None

    rows = []
    for job in jobs:
        job_id = job["job_id"]
        batch_size = max(job["batch_size"], 1)
        last_hash = None
        _, latest = fetch_with_failover(0, job_id, "get_latest", None, None)
        head = bigint(latest[0]["number"]) if latest else -1
        end = head if job["stop_block"] is None else min(head, job["stop_block"])
        for batch_no, first in enumerate(
            range(job["start_block"], end + 1, batch_size)
        ):
            block_range = first, min(first + batch_size - 1, end)
            blocks_id, blocks = fetch_with_failover(
                batch_no, job_id, "get_blocks", *block_range
            )
            logs_id, logs = fetch_with_failover(
                batch_no, job_id, "get_logs", *block_range
            )
            if (
                not blocks
                or not logs
                or last_hash not in (None, blocks[0]["parentHash"].lower())
            ):
                break
            log_block_hashes = [
                str(log.get("blockHash")).lower()
                for block_logs in logs
                for log in block_logs
            ]
            for number, block in enumerate(blocks, first):
                last_hash = block["hash"].lower()
                counts = count_transactions(block), log_block_hashes.count(last_hash)
                rows.append(
                    (
                        job_id,
                        number,
                        last_hash,
                        block["parentHash"].lower(),
                        *counts,
                        blocks_id,
                        logs_id,
                    )
                )
    return rows


def count_transactions(block: dict) -> int:
    return (
        len(block["transactions"]) if isinstance(block.get("transactions"), list) else 0
    )


def job_ranges(job: dict, head: int):
    end = head if job["stop_block"] is None else min(head, job["stop_block"])
    batch_size = max(job["batch_size"], 1)
    return (
        (first, min(first + batch_size - 1, end))
        for first in range(job["start_block"], end + 1, batch_size)
    )


def first_valid_results(responses) -> dict[tuple, list]:
    by_request = group_rows(
        responses,
        "job_id",
        "rpc_method",
        "first_block",
        "last_block",
        order="answer_id",
    )
    return {
        request: next(filter(None, map(good_results, attempts)), None)
        for request, attempts in by_request.items()
    }


def get_available_ranges(jobs, results: dict[tuple, list]):
    """Yield (job, chain head, block ranges) for each job whose chain head is known."""
    for job in jobs:
        if latest := results.get((job["job_id"], "get_latest", None, None)):
            yield job, bigint(latest[0]["number"]), job_ranges(
                job, bigint(latest[0]["number"])
            )


def download_with_cooldown(jobs, endpoints, responses) -> list[tuple]:
    """Return the block ranges of a round-robin download that skips an endpoint ten times after an invalid response."""
    pending = group_rows(
        responses,
        "endpoint_id",
        "job_id",
        "rpc_method",
        "first_block",
        "last_block",
        order="answer_id",
    )

    def make_client(job: dict, for_logs: bool):
        active = (
            row
            for row in endpoints
            if row["chain_id"] == job["chain_id"] and row["weight"] > 0
        )
        endpoint_ids = sorted(
            row["endpoint_id"]
            for row in active
            if row["url"].startswith("archive:") == for_logs
        )
        round_robin = cycle(endpoint_ids)
        cooldowns = dict.fromkeys(endpoint_ids, 0)

        def call(*request) -> tuple:
            num_failures = 0
            while any(
                pending[endpoint_id, job["job_id"], *request]
                for endpoint_id in endpoint_ids
            ):
                endpoint_id = next(round_robin)
                if cooldowns[endpoint_id]:
                    cooldowns[endpoint_id] -= 1
                elif queue := pending[endpoint_id, job["job_id"], *request]:
                    if results := good_results(response := queue.pop(0)):
                        return response["answer_id"], num_failures, results
                    num_failures += 1
                    cooldowns[endpoint_id] = 10 * (
                        request[0] != "get_latest"
                        and (response["duration_ms"] or 0) <= 10_000
                    )
            return None, num_failures, None

        return call

    rows = []
    for job in jobs:
        call_node = make_client(job, False)
        call_archive = make_client(job, True)
        latest = call_node("get_latest", None, None)[2]
        for block_range in (
            job_ranges(job, bigint(latest[0]["number"])) if latest else ()
        ):
            blocks = call_node("get_blocks", *block_range)
            logs = call_archive("get_logs", *block_range)
            rows.append(
                (job["job_id"], *block_range, blocks[0], logs[0], blocks[1] + logs[1])
            )
            if None in (blocks[0], logs[0]):
                break
    return rows


def apply_block(chain: dict[int, dict], row: dict) -> int | None:
    """Apply a block to a testnet node or window in place. Return the number of blocks dropped, or None if rejected."""
    number = row["block_number"]
    previous_hash, existing_hash = (
        chain.get(n, {}).get("block_hash") for n in (number - 1, number)
    )
    if chain and (
        previous_hash != row["parent_hash"] or existing_hash == row["block_hash"]
    ):
        return None
    dropped = [chain.pop(n) for n in list(chain) if n >= number]
    chain[number] = row
    return len(dropped)


def chain_alerts(mined_blocks, window_size: int = 200) -> list[tuple]:
    alerts = []
    last_seq = max(row["mined_seq"] for row in mined_blocks)
    for (net_id,), rows in group_rows(
        mined_blocks, "net_id", order="mined_seq"
    ).items():
        window, high_water_marks = {}, []
        for row in rows:
            if (depth := apply_block(window, row)) is None:
                continue
            window = dict(sorted(window.items())[-window_size:])
            alerts += [
                (
                    row["mined_seq"],
                    "REORG",
                    net_id,
                    row["block_number"],
                    row["block_hash"],
                    depth,
                )
            ] * (depth > 0)
            high_water_marks += [row] * (
                not high_water_marks
                or row["block_number"] > high_water_marks[-1]["block_number"]
            )
        for mark, next_mark in zip(
            high_water_marks, [*high_water_marks[1:], {"mined_seq": last_seq}]
        ):
            if next_mark["mined_seq"] > mark["mined_seq"] + 5:
                alerts.append(
                    (
                        mark["mined_seq"],
                        "STALL",
                        net_id,
                        mark["block_number"],
                        mark["block_hash"],
                        None,
                    )
                )
    return alerts


def followed_blocks(mined_blocks, reorg_threshold: int) -> list[tuple]:
    """Return the blocks published by followers that poll their network's node after every fifth row and the last."""
    published = []
    for (net_id,), rows in group_rows(
        mined_blocks, "net_id", order="mined_seq"
    ).items():
        node, window = {}, {}
        for poll_no, batch in enumerate(batched(rows, 5), 1):
            for row in batch:
                apply_block(node, row)
            if window and max(node) <= max(window):
                continue
            reorged = [
                number
                for number, block_hash in window.items()
                if node[number]["block_hash"] != block_hash
            ]
            start = min(reorged, default=max(window) + 1 if window else min(node))
            if window and start == min(window):
                break
            for number in range(start, max(node) + 1):
                block_hash, parent_hash = (
                    node[number]["block_hash"],
                    node[number]["parent_hash"],
                )
                published.append(
                    (
                        reorg_threshold,
                        net_id,
                        poll_no,
                        number,
                        block_hash,
                        parent_hash,
                        number in window,
                    )
                )
                window[number] = block_hash
            window = dict(sorted(window.items())[-reorg_threshold:])
    return published


def get_effective_counts(known_counts) -> list[dict]:
    entries = (
        row | {name: lower(row[name]) for name in ("block_hash", "tx_hash")}
        for row in known_counts
    )
    return list(
        get_latest_by_key(
            entries,
            "chain_id",
            "block_number",
            "block_hash",
            "tx_hash",
            order="known_id",
        ).values()
    )
