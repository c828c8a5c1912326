"""Dry-run ingestion: validate and summarize every incoming round without publishing to a block table."""

from threading import Event

from pyspark.sql import DataFrame, SparkSession

from blockweir.chain.rounds import extract_round_keys, summarize_rounds
from blockweir.sinks.table import Batch, Table
from blockweir.sources.tables import SCHEMAS
from blockweir.streaming.backlog import Backlog
from blockweir.streaming.formats import RawRoundFormat
from blockweir.workspace import new_folder, create_empty_df

SINKS = ("console", "memory")


class DryRun:
    """Writes one summary per round to the given `sink`.

    "console" prints the summaries as JSON lines. "memory" exposes them through `summaries` for the lifetime of the
    session. They are stored in the session workspace, so they do not have to fit in one machine's memory.
    With a `checkpoint_folder`, a later dry run resumes where this one stopped; otherwise it starts from the beginning.
    """

    def __init__(
        self, spark: SparkSession, sink: str, checkpoint_folder: str | None = None
    ):
        if sink not in SINKS:
            raise ValueError(f"unknown sink {sink!r}; choose one of {', '.join(SINKS)}")
        self.sink = sink
        schema = _build_summaries(
            create_empty_df(spark, SCHEMAS["raw_blocks"])
        ).schema.toDDL()
        self._kept = Table(spark, new_folder(spark, "dry-run-memory"), schema=schema)
        folder = checkpoint_folder or new_folder(spark, "dry-run")
        self.backlog = Backlog(
            spark, folder, RawRoundFormat(), self._check, [self._kept]
        )

    def run(
        self,
        raw_blocks: DataFrame,
        every_s: float | None = None,
        stop: Event | None = None,
    ) -> None:
        """Validate a raw block stream, either once over the available data or every `every_s` seconds until `stop` is set."""
        self.backlog.run(raw_blocks, every_s, stop)

    def summaries(self) -> DataFrame:
        """Return the summaries written to the memory sink."""
        return self._kept.read()

    def _check(self, raw_blocks: DataFrame, batch: Batch) -> None:
        if self.sink == "memory":
            self._kept.append(_build_summaries(raw_blocks), batch)
        else:
            for line in _build_summaries(raw_blocks).toJSON().toLocalIterator():
                print(line)


def _build_summaries(raw_blocks: DataFrame) -> DataFrame:
    return summarize_rounds(extract_round_keys(raw_blocks)).drop("first_id")
