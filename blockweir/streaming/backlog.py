"""Process complete landed rounds in bounded batches, regardless of file boundaries or backlog size.

A job's row budget is `batch_size` times `task_limit`. Its rounds are packed in order into releases that fit the budget;
an oversized round gets a release of its own. Each batch takes up to a configured number of releases per job.

Blocks stay in their landed files. The backlog stores one entry per round and file, partitioned into tranches of about
one batch each, so the cost of a batch does not depend on the size of the backlog.
"""

from collections.abc import Callable, Sequence
from threading import Event

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    count_if,
    expr,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from blockweir.chain.rounds import ROUND_KEYS
from blockweir.functions.common import job_size_setting
from blockweir.functions.quantities import div
from blockweir.monitoring.observed import ObservedBatches
from blockweir.operators.keyed import join_lookup
from blockweir.operators.running import over_earlier, row_count, total
from blockweir.sinks.maintenance import run_periodic_maintenance
from blockweir.sinks.table import Batch, StagedWrite, Table
from blockweir.sources.log_index import read_file_ranges, with_source_file
from blockweir.streaming.formats import RoundFormat
from blockweir.streaming.runner import run_batches
from blockweir.workspace import materialize, temporary_steps

RELEASES_PER_BATCH = 1024

# Sentinel tranche values (regular tranches start at 0): newly arrived, not ready for release, and in the current batch.
_NEW, _WAITING, _RELEASED = -1, -2, -3

_ENTRY_COLUMNS = [*ROUND_KEYS, "file", "block_count", "tx_count", "last_block"]
_PENDING_SCHEMA = """
    job_id bigint, round_no bigint, file string, block_count bigint, tx_count bigint, last_block bigint,
    last_ready bigint, release struct<first_round bigint, batch_size int, task_limit int>, tranche bigint"""
_RELEASES_SCHEMA = """
    job_id bigint, first_round bigint, last_round bigint, block_count bigint, tx_count bigint, last_block bigint,
    batch_size int, task_limit int, batch_no bigint"""


class Backlog:
    """Queues a file stream of landed blocks under `folder` and calls `process_batch` on each batch in order.

    Rows do not record the size of their round. A bounded run assumes all landed rounds are complete. A continuous run
    may poll during a write, so it defers a job's newly updated rounds until a poll finds no more rows for them.
    Rounds of an unconfigured job wait until it is configured. Landed files must be retained until they are processed.

    After an interruption, the in-flight batch is retried with the same `Batch`, even if settings have changed.
    The `tables` that `process_batch` writes get periodic maintenance. `arrivals` records input metrics per micro-batch.
    Before a backlog of several batches is processed, `prepare` is called with a superset of the pending rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        round_format: RoundFormat,
        process_batch: Callable[[DataFrame, Batch], None],
        tables: Sequence[Table] = (),
        releases_per_batch: int = RELEASES_PER_BATCH,
        prepare: Callable[[DataFrame], None] | None = None,
    ):
        if releases_per_batch < 1:
            raise ValueError("a batch must take at least one release")
        self.held = Table(spark, f"{folder}/held", "tranche", schema=_PENDING_SCHEMA)
        self.released = Table(spark, f"{folder}/releases", schema=_RELEASES_SCHEMA)
        self.arrivals = ObservedBatches(
            spark,
            f"{folder}/arrivals",
            block_count=count("*"),
            light_blocks=count_if("is_light"),
            tx_count=F.sum("tx_count"),
            first_block=F.min("block_number"),
            last_block=F.max("block_number"),
            first_fetch_id=F.min("fetch_id"),
            last_fetch_id=F.max("fetch_id"),
        )
        self._progress_folder = f"{folder}/progress"
        self._rounds = round_format
        self._handle = process_batch
        self._prepare = prepare
        self._tables = tables
        self._releases_per_batch = releases_per_batch

    def run(
        self,
        landing_stream: DataFrame,
        every_s: float | None = None,
        stop: Event | None = None,
    ) -> None:
        """Process all available data and return, or keep polling every `every_s` seconds if given.

        Once `stop` is set, the run ends after its current batch.
        """
        keys = with_source_file(self._rounds.keys(landing_stream))
        stop = stop or Event()
        self._work_off(landing_stream.schema, stop)
        while not stop.is_set():
            self.arrivals.run(
                keys,
                lambda observed: run_batches(
                    observed, self._gather, self._progress_folder
                ),
            )
            self._file(is_final=every_s is None)
            self._work_off(landing_stream.schema, stop)
            if every_s is None or stop.wait(every_s):
                return

    def releases(self) -> DataFrame:
        """Return each job's releases so far, numbered from 0, with their counts, settings and batch number."""
        df = self.released.read()
        numbered = over_earlier(
            df,
            ["job_id"],
            ["batch_no", "first_round"],
            col("batch_no"),
            release_no=row_count(),
        )
        return numbered.select("job_id", "release_no", *df.columns[1:])

    def _gather(self, keys: DataFrame, batch: Batch) -> None:
        entries = keys.groupBy(*ROUND_KEYS, "file").agg(
            count("*").alias("block_count"),
            F.sum("tx_count").alias("tx_count"),
            F.max("block_number").alias("last_block"),
        )
        # Read the batch even if it is already committed, so that its observed metrics are collected on a retry.
        base = self.held.head()
        staged = self._stage(entries.withColumn("tranche", lit(_NEW)))
        if not base.includes(batch):
            self.held.commit(base, "append", staged, batch=batch)

    @temporary_steps()
    def _file(self, is_final: bool) -> None:
        """Assign ready rounds to tranches and mark the rest as waiting."""
        base, entries = self.held.head(), self.held.read()
        if not base.folders:
            return
        may_be_incomplete = (col("tranche") == _NEW) & lit(not is_final)
        jobs = entries.groupBy("job_id").agg(
            F.min(when(may_be_incomplete, col("round_no"))).alias("open_from")
        )
        round_sizes = entries.groupBy(*ROUND_KEYS).agg(
            F.sum("block_count").alias("size")
        )
        rounds = join_lookup(
            round_sizes, jobs.join(self._settings(entries), "job_id"), "job_id", "inner"
        )
        ready = materialize(rounds.filter("open_from IS NULL OR round_no < open_from"))

        with_offsets = over_earlier(
            ready, ["job_id"], ["round_no"], rows_before=total(least("size", "budget"))
        )
        tranches = with_offsets.select(
            *ROUND_KEYS,
            div(div("rows_before", col("budget")), self._releases_per_batch),
        )
        last_ready = ready.groupBy("job_id").agg(F.max("round_no").alias("last_ready"))
        assigned = join_lookup(
            entries.select(_ENTRY_COLUMNS),
            tranches.toDF(*ROUND_KEYS, "tranche"),
            ROUND_KEYS,
        ).fillna(_WAITING, "tranche")
        self.held.commit(
            base,
            "replace",
            self._stage(join_lookup(assigned, last_ready, "job_id")),
            base.folders,
        )

    def _work_off(self, schema: StructType, stop: Event) -> None:
        if (
            self._prepare
            and not stop.is_set()
            and len(tranches := self._tranches()) > 1
        ):
            with temporary_steps():
                self._prepare(
                    self._landed(self.held.read([_RELEASED, *tranches]), schema)
                )
        while self.held.folders([_RELEASED]) or (not stop.is_set() and self._admit()):
            self._hand_on(schema)

    def _tranches(self) -> list[int]:
        return sorted(
            number for number in map(int, self.held.partitions()) if number >= 0
        )

    def _landed(self, entries: DataFrame, schema: StructType) -> DataFrame:
        """Read a superset of the landed rows that `entries` refer to."""
        file_ranges = entries.selectExpr(
            "file", "round_no AS first_id", "round_no AS last_id"
        )
        return read_file_ranges(file_ranges, schema, self._rounds.round_columns[1])

    def _admit(self) -> bool:
        """Select and commit the entries of the next batch, and return whether there is one.

        Two tranches are enough to fill a batch, unless budgets have increased since the tranches were assigned.
        """
        lookahead = 2
        while tranches := self._tranches():
            base = self.held.head()
            next_tranches = tranches[:lookahead]
            staged = self._stage(self._with_releases(self.held.read(next_tranches)))
            self.held.commit(base, "release", staged, self.held.folders(next_tranches))
            if self.held.folders([_RELEASED]):
                return True
            if lookahead >= len(tranches):
                break
            lookahead *= 2
        return False

    def _with_releases(self, entries: DataFrame) -> DataFrame:
        """Mark each job's first releases, deferring any that could still include rounds beyond `entries`."""
        max_releases = self._releases_per_batch
        is_complete = (col("place") < size("firsts") - 1) | (
            array_max("rounds.round_no") == col("last_ready")
        )
        release = struct(
            col("round_no").alias("first_round"), "batch_size", "task_limit"
        ).alias("release")
        release_starts = (
            entries.groupBy(*ROUND_KEYS, "last_ready")
            .agg(F.sum("block_count").alias("size"))
            .groupBy("job_id", "last_ready")
            .agg(sort_array(collect_list(struct("round_no", "size"))).alias("rounds"))
            .join(self._settings(entries), "job_id")
            .withColumn("firsts", _release_start_rounds(max_releases + 1))
            .select("*", posexplode("firsts").alias("place", "round_no"))
            .select(
                *ROUND_KEYS,
                struct(
                    release,
                    (is_complete & (col("place") < max_releases)).alias("is_due"),
                ).alias("opening"),
            )
        )
        latest_start = F.max("opening").over(
            Window.partitionBy("job_id").orderBy("round_no")
        )
        return (
            entries.join(release_starts, ROUND_KEYS, "left")
            .withColumn("opening", latest_start)
            .selectExpr(
                *_ENTRY_COLUMNS,
                "last_ready",
                "if(opening.is_due, opening.release, NULL) AS release",
                f"if(opening.is_due, {_RELEASED}, tranche) AS tranche",
            )
        )

    @temporary_steps()
    def _hand_on(self, schema: StructType) -> None:
        base = self.held.head()
        entries = self.held.read([_RELEASED])
        batch = Batch("backlog", base.properties.get("batches", 0))
        landed = self._landed(entries, schema)
        join_keys = [*self._rounds.round_columns, "file"]
        batch_df = with_source_file(landed).join(
            entries.select(*ROUND_KEYS, "file").toDF(*join_keys), join_keys, "left_semi"
        )
        self._handle(batch_df.select(schema.names), batch)

        summaries = (
            entries.select("*", "release.*")
            .groupBy("job_id", "first_round", "batch_size", "task_limit")
            .agg(
                F.max("round_no").alias("last_round"),
                *(F.sum(name).alias(name) for name in ("block_count", "tx_count")),
                F.max(struct("round_no", "last_block"))["last_block"].alias(
                    "last_block"
                ),
                lit(batch.number).cast("bigint").alias("batch_no"),
            )
        )
        self.released.append(
            summaries.select(StructType.fromDDL(_RELEASES_SCHEMA).names), batch
        )
        processed_folders = self.held.folders([_RELEASED])
        self.held.commit(
            base,
            "hand-on",
            StagedWrite(base.schema, []),
            processed_folders,
            batches=batch.number + 1,
        )
        run_periodic_maintenance(batch, self.held, self.released, *self._tables)

    def _settings(self, entries: DataFrame) -> DataFrame:
        """Return each job's current `batch_size`, `task_limit` and row budget."""
        size_cols = {
            name: job_size_setting(name).cast("int")
            for name in ("batch_size", "task_limit")
        }
        jobs = self._rounds.jobs(entries).select("job_id", *size_cols)
        return jobs.withColumns(
            size_cols
            | {
                "budget": job_size_setting("batch_size")
                * job_size_setting("task_limit")
            }
        )

    def _stage(self, entries: DataFrame) -> StagedWrite:
        schema = StructType.fromDDL(_PENDING_SCHEMA)
        null_padded = entries.withColumns(
            {name: lit(None) for name in schema.names if name not in entries.columns}
        )
        return self.held.stage(
            null_padded.select(
                *(col(field.name).cast(field.dataType) for field in schema)
            )
        )


def _release_start_rounds(max_releases: int) -> Column:
    """Pack a job's `rounds` into releases and return the starting round numbers of the first `max_releases`."""
    return expr(f"""
        aggregate(
            rounds,
            (budget AS filled, cast(array() AS array<bigint>) AS firsts),
            (open, next) -> if(
                open.filled + next.size <= budget OR size(open.firsts) = {max_releases:d},
                (open.filled + next.size AS filled, open.firsts AS firsts),
                (next.size AS filled, array_append(open.firsts, next.round_no) AS firsts)),
            open -> open.firsts)""")
