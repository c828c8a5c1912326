"""Monitor multiple networks for reorgs and stalls, keeping each network's block window in Spark's state store."""

from collections import OrderedDict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import StructType

from blockweir.chain import window
from blockweir.chain.canonical import FINALITY_DEPTH
from blockweir.session import session_settings
from blockweir.streaming.runner import STATE_SETTINGS, start_query
from blockweir.workspace import materialize

REORG, STALL = "REORG", "STALL"

# A single task sorts all of a network's rows in a micro-batch, so batches should not be much larger than this.
ROWS_PER_BATCH = 4_000_000

_ALERTS_SCHEMA = "mined_seq bigint, kind string, net_id bigint, block_number bigint, block_hash string, depth bigint"


class ChainAlerts:
    """Appends alerts for test networks under `folder`, with exactly-once semantics.

    Each network retains its `window_size` highest blocks and accepts any new child of one of them. If that orphans
    blocks, a REORG alert reports their count as `depth`. A STALL alert reports the highest block so far once event time
    has advanced by more than `stall_timeout` without a higher one. Event time is `mined_seq`, which all networks share,
    so an idle network is detected as the others advance the watermark.

    Micro-batches must arrive in `mined_seq` order, starting above `origin`; Spark drops late rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_size: int = FINALITY_DEPTH,
        stall_timeout: int = 5,
        origin: int = -1,
    ):
        self._spark, self._origin = spark, origin
        self._alerts_folder = f"{folder}/alerts"
        self.progress_folder = f"{folder}/progress"
        self._watcher = _ChainAlertProcessor(
            window_size, stall_timeout, origin, StructType.fromDDL(_ALERTS_SCHEMA).names
        )

    def start(
        self, mined_blocks: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the alert query on a stream with the `devnet_blocks` schema."""
        event_time = timestamp_millis(
            _event_time_ms(col("mined_seq"), self._origin)
        ).alias("clock")
        alerts = (
            mined_blocks.select(
                "net_id",
                "mined_seq",
                "block_number",
                "block_hash",
                "parent_hash",
                event_time,
            )
            .withWatermark("clock", "0 seconds")
            .groupBy("net_id")
            .transformWithStateInPandas(
                self._watcher, _ALERTS_SCHEMA, "append", "eventTime"
            )
        )
        writer = alerts.writeStream.format("parquet").option(
            "path", self._alerts_folder
        )
        return start_query(
            mined_blocks.sparkSession, writer, self.progress_folder, every
        )

    def alerts(self) -> DataFrame:
        """Return all alerts written so far. The stream must have been started."""
        return self._spark.read.schema(_ALERTS_SCHEMA).parquet(self._alerts_folder)

    def windows(self) -> DataFrame:
        """Read each network's block window from the state store, as of the last batch."""
        with session_settings(self._spark, STATE_SETTINGS):
            state = (
                self._spark.read.format("statestore")
                .option("stateVarName", "window")
                .load(self.progress_folder)
            )
            return materialize(
                state.select(
                    "key.net_id",
                    "user_map_key.block_number",
                    "user_map_value.block_hash",
                )
            )


def _event_time_ms(mined_seq, origin: int):
    """Convert `mined_seq` to event time in milliseconds. Rows use even values and timers odd ones to avoid ties."""
    return 2 * (mined_seq - origin)


class _ChainHead(NamedTuple):
    """A network's highest block so far. `is_watched` is true until it is superseded or reported as stalled."""

    mined_seq: int
    block_number: int
    block_hash: str
    is_watched: bool


class _ChainAlertProcessor(StatefulProcessor):
    """Detects reorgs and stalls per network.

    Each state store call is a round trip, so a batch reads the window once and writes only the changes.
    """

    def __init__(
        self, window_size: int, stall_timeout: int, origin: int, columns: list[str]
    ):
        self._window_size = window_size
        self._patience = stall_timeout
        self._origin = origin
        self._columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers = handle
        self._window = handle.getMapState(
            "window", "block_number bigint", "block_hash string"
        )
        self._peak = handle.getValueState(
            "peak", "seq bigint, number bigint, hash string, is_watched boolean"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator:
        stored_window = {
            number: block_hash for (number,), (block_hash,) in self._window.iterator()
        }
        current_window = OrderedDict(sorted(stored_window.items()))
        alerts = []
        head = previous_head = self._stored_peak()
        blocks = pd.concat(list(rows)).sort_values("mined_seq")
        for seq, number, block_hash, parent_hash in zip(
            *(blocks[name].tolist() for name in blocks.columns[1:5])
        ):
            if head and head.is_watched and seq > head.mined_seq + self._patience:
                alerts.append(_build_stall_alert(key, head))
                head = head._replace(is_watched=False)
            candidate = {
                "first_block": number,
                "parent_hash": parent_hash,
                "hashes": [block_hash],
            }
            if window.follow_forks(current_window, candidate)[0] != window.OK:
                continue
            if depth := window.truncate_window(current_window, number):
                alerts.append((seq, REORG, *key, number, block_hash, depth))
            window.extend(current_window, candidate, self._window_size)
            if not head or number > head.block_number:
                head = _ChainHead(seq, number, block_hash, is_watched=True)

        for number in stored_window.keys() - current_window.keys():
            self._window.removeKey((number,))
        for number, block_hash in current_window.items() - stored_window.items():
            self._window.updateValue((number,), (block_hash,))
        if head != previous_head:
            self._peak.update(tuple(head))
            if previous_head and previous_head.is_watched:
                self._timers.deleteTimer(self._deadline(previous_head))
            if head.is_watched:
                self._timers.registerTimer(self._deadline(head))
        yield pd.DataFrame(alerts, columns=self._columns, dtype=object)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator:
        head = self._stored_peak()
        if head.is_watched and expiredTimerInfo.getExpiryTimeInMs() == self._deadline(
            head
        ):
            self._peak.update(tuple(head._replace(is_watched=False)))
            yield pd.DataFrame(
                [_build_stall_alert(key, head)], columns=self._columns, dtype=object
            )

    def _stored_peak(self) -> _ChainHead | None:
        stored = self._peak.get()
        return stored and _ChainHead(*stored)

    def _deadline(self, head: _ChainHead) -> int:
        return _event_time_ms(head.mined_seq + self._patience, self._origin) + 1


def _build_stall_alert(key: tuple, head: _ChainHead) -> tuple:
    return head.mined_seq, STALL, *key, head.block_number, head.block_hash, None
