"""Block formats supported by streaming ingestion."""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blockweir.blocks.assemble import encode_selected_blocks
from blockweir.chain import window
from blockweir.chain.canonical import FINALITY_DEPTH
from blockweir.chain.rounds import ROUND_KEYS, extract_round_keys
from blockweir.functions.encoding import with_encoded_message
from blockweir.functions.messages import DEVNET_BLOCK
from blockweir.functions.quantities import as_bigint
from blockweir.plans.downloads import with_default_settings
from blockweir.sinks.table import Batch
from blockweir.sources.log_index import LogIndex, block_key, shelf, with_source_file
from blockweir.streaming.runner import run_batches


class RoundFormat(Protocol):
    """Schema-specific operations needed to admit rounds for processing."""

    round_columns: Sequence[str]
    """The source columns that identify a row's job and round."""

    def keys(self, raw_blocks: DataFrame) -> DataFrame:
        """Return the source rows with the columns produced by `extract_round_keys`."""

    def jobs(self, seen_jobs: DataFrame) -> DataFrame:
        """Return the jobs to ingest with their current settings. Only those with a `job_id` in `seen_jobs` are required."""


class BlockFormat(RoundFormat, Protocol):
    """Extends `RoundFormat` with the operations needed to ingest blocks."""

    rule: window.Rule

    def prepare(self, raw_blocks: DataFrame) -> None:
        """Prepare for source rows that will be processed across several batches."""

    def encode(self, selected_blocks: DataFrame, raw_blocks: DataFrame) -> DataFrame:
        """Encode rows for `BlockTable.publish`. `selected_blocks` identifies them by `fetch_id` and sets their `position`."""


class RawRoundFormat:
    """Format for rows with the `raw_blocks` schema. Accepts every job and applies the default settings."""

    round_columns = ROUND_KEYS

    def keys(self, raw_blocks: DataFrame) -> DataFrame:
        return extract_round_keys(raw_blocks)

    def jobs(self, seen_jobs: DataFrame) -> DataFrame:
        return with_default_settings(seen_jobs.select("job_id").distinct())


class EvmBlockFormat(RawRoundFormat):
    """Format for `raw_blocks` rows fetched by the jobs from `read_jobs`, which is called for every batch.

    `read_logs` takes the chain, number and hash of a batch's blocks and returns a superset of their raw logs.
    """

    rule = staticmethod(window.verify_first)

    def __init__(
        self,
        read_jobs: Callable[[], DataFrame],
        read_logs: Callable[[DataFrame], DataFrame],
    ):
        self.read_jobs = read_jobs
        self.read_logs = read_logs

    def jobs(self, seen_jobs: DataFrame) -> DataFrame:
        return self.read_jobs()

    def prepare(self, raw_blocks: DataFrame) -> None:
        if isinstance(self.read_logs, IndexedLogReader):
            self.read_logs.expect(raw_blocks)

    def encode(self, selected_blocks: DataFrame, raw_blocks: DataFrame) -> DataFrame:
        return encode_selected_blocks(
            selected_blocks, raw_blocks, self.read_logs(selected_blocks)
        )


class IndexedLogReader:
    """Implements `read_logs` for a file stream of logs. Indexes each new file once and reads only the files it needs."""

    def __init__(self, raw_logs: DataFrame, folder: str):
        self.index = LogIndex(raw_logs.sparkSession, f"{folder}/index")
        reported_number = as_bigint(col("block_number")).alias("block_number")
        self._places = with_source_file(raw_logs).select(
            "log_id", "chain_id", reported_number, "block_hash", "file"
        )
        self._progress_folder = f"{folder}/progress"

    def __call__(self, blocks: DataFrame) -> DataFrame:
        self._catch_up()
        self.index.note_numbers(blocks)
        return self.index.logs_of(blocks)

    def expect(self, blocks: DataFrame) -> None:
        """Move the index entries of queued blocks to their `shelf` partitions so that every batch need not scan them all."""
        self._catch_up()
        self.index.shelve(blocks.select(block_key(), shelf()))

    def _catch_up(self) -> None:
        tables = [self.index, self.index.numbers]
        run_batches(
            self._places, self._add, self._progress_folder, tables=tables
        ).awaitTermination()

    def _add(self, logs: DataFrame, batch: Batch) -> None:
        self.index.note_claims(logs)
        self.index.add(logs, batch)


class DevnetBlockFormat:
    """Format for `devnet_blocks` rows. Each network maps to one job and one chain, and each mined block to one round."""

    rule = staticmethod(window.follow_forks)
    round_columns = ("net_id", "mined_seq")

    def __init__(self, window_size: int = FINALITY_DEPTH):
        self.window_size = window_size

    def keys(self, raw_blocks: DataFrame) -> DataFrame:
        return _as_rounds(raw_blocks).selectExpr(
            "*", "false AS is_light", "size(transactions) AS tx_count"
        )

    def jobs(self, seen_jobs: DataFrame) -> DataFrame:
        return with_default_settings(
            seen_jobs.select("job_id").distinct(), reorg_threshold=self.window_size
        )

    def prepare(self, raw_blocks: DataFrame) -> None:
        """No-op: devnet blocks are complete on arrival."""

    def encode(self, selected_blocks: DataFrame, raw_blocks: DataFrame) -> DataFrame:
        blocks = _as_rounds(raw_blocks).join(
            selected_blocks.select("fetch_id", "position"), "fetch_id"
        )
        encoded = with_encoded_message(
            blocks, DEVNET_BLOCK, "block_data", drop=["transactions"]
        )
        return encoded.withColumnRenamed("fetch_id", "source_id")


def _as_rounds(devnet_blocks: DataFrame) -> DataFrame:
    id_columns = [
        "mined_seq AS fetch_id",
        "net_id AS job_id",
        "mined_seq AS round_no",
        "net_id AS chain_id",
    ]
    return devnet_blocks.selectExpr(
        *id_columns, *(field.name for field in DEVNET_BLOCK)
    )
