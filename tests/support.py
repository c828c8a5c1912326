"""Helpers for building inputs and comparing results."""

import math
from concurrent.futures import Executor, Future
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blockweir.sources.replay import read_landing_stream
from blockweir.sources.tables import SCHEMAS

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


class Dataset:
    """A folder of input tables, readable through Spark, through DuckDB or as Python rows."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self._started: dict[object, Future] = {}

    def start(self, queries, pool: Executor) -> None:
        """Submit queries in the background. Planning dominates on small tables, so they run well concurrently."""
        self._started = {query: pool.submit(self._compute, query) for query in queries}

    def run(self, query) -> list[dict]:
        return (
            self._started.pop(query).result()
            if query in self._started
            else self._compute(query)
        )

    def _compute(self, query) -> list[dict]:
        return collect_rows(query(self.spark.newSession(), str(self.folder)))

    def sql(self, statement: str) -> list[dict]:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.register(name, ds.dataset(self.folder / f"{name}.parquet"))
            return connection.sql(statement).to_arrow_table().to_pylist()

    def __getitem__(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. `schema` is an input table name or a DDL string. Missing fields are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def make_df(spark, schema: str, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_rows(result) -> list[dict]:
    return result.toArrow().to_pylist()


def tuples(result, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in result.select(*columns or ["*"]).collect()),
        key=_sort_key,
    )


def explain_plan(result, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        result.explain(mode)
    return output.getvalue()


def executed_plan(result) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    result.collect()
    return explain_plan(result, "simple")


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that rows match in any order, within float tolerance. Rows are tuples or dicts, whose keys must match."""
    if actual and expected and isinstance(expected[0], dict):
        assert list(actual[0]) == list(expected[0])
    left, right = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(left, right):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def _normalize_row(row) -> tuple:
    values = row.values() if isinstance(row, dict) else row
    return tuple(
        _to_utc(value) if isinstance(value, datetime) else value for value in values
    )


def _to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _sort_key(row: tuple) -> list:
    return [
        (value is None, str(value) if isinstance(value, list) else value)
        for value in row
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right


def block_hash(number: int, forks: tuple[int, ...] = ()) -> str:
    """Return a synthetic hash for block `number` on the branch that forked at each height in `forks` in turn."""
    branch = max(
        (index for index, start in enumerate(forks, start=1) if start <= number),
        default=0,
    )
    return f"0x{branch:02x}{number % 2**64:062x}"


def job(job_id: int = 1, **settings) -> dict:
    defaults = {
        "chain_id": 1,
        "start_block": 0,
        "batch_size": 2,
        "task_limit": 2,
        "reorg_threshold": 5,
    }
    return {"job_id": job_id, **defaults, **settings}


def make_raw_blocks(
    round_no: int, numbers, forks: tuple[int, ...] = (), job_id: int = 1, **fields
) -> list[dict]:
    """Build the `raw_blocks` rows for one round."""
    return [
        {
            "fetch_id": (job_id * 1000 + round_no) * 1000 + index,
            "job_id": job_id,
            "chain_id": 1,
            "round_no": round_no,
            "is_light": False,
            "fetched_at": NOON,
            "block_number": number,
            "block_hash": block_hash(number, forks),
            "parent_hash": block_hash(number - 1, forks),
            **fields,
        }
        for index, number in enumerate(numbers)
    ]


def make_raw_log(log_id: int, number: int, log_index: int) -> dict:
    """Build a `raw_logs` row for block `number`."""
    return {
        "log_id": log_id,
        "chain_id": 1,
        "block_hash": block_hash(number),
        "log_index": hex(log_index),
    }


def make_published_blocks(
    first_seq: int, numbers, forks: tuple[int, ...] = (), **fields
) -> list[dict]:
    """Build `published_blocks` rows with consecutive sequence numbers."""
    return [
        {
            "publish_seq": seq,
            "job_id": 1,
            "chain_id": 1,
            "block_number": number,
            "block_partition": number // 100_000,
            "hash": block_hash(number, forks),
            "parent_hash": block_hash(number - 1, forks),
            "block_data": b"",
            "created_at": 0,
            **fields,
        }
        for seq, number in enumerate(numbers, first_seq)
    ]


class LandingFolder:
    """A landing folder for one input table, read as a file stream."""

    def __init__(self, spark, folder, name, files_per_batch=None):
        self.spark = spark
        self.name = name
        self.path = folder / name
        self.path.mkdir()
        self.stream = read_landing_stream(
            spark, str(self.path), SCHEMAS[name], files_per_batch
        )

    def add(self, rows):
        make_df(self.spark, self.name, rows).coalesce(1).write.parquet(
            str(self.path), mode="append"
        )
        return self.stream


class Stop(Exception):
    """Simulates a process crash."""


def inject_commit_failure(monkeypatch, table, committed: bool = False) -> None:
    """Fail the table's next write once its files are written: before the commit, or just after it if `committed`."""
    original_commit = table.commit

    def failing_commit(*args, **kwargs):
        monkeypatch.setattr(table, "commit", original_commit)
        if committed:
            original_commit(*args, **kwargs)
        raise Stop

    monkeypatch.setattr(table, "commit", failing_commit)
