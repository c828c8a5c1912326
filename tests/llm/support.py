"""Helpers for building small corpora to test the corpus operators. All texts here are synthetic."""

import os
import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from blockweir.llm.corpus import SCHEMAS, WORD_PATTERN
from tests.support import make_df

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = [
    "size",
    "score",
    "digest",
    "place",
    "evidence",
    "repeats",
    "copy",
    "rank",
    "component",
    "start",
    "a.b",
]


def get_dataset_path(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            if file.stem in SCHEMAS:
                connection.register(file.stem, pq.read_table(file))
        return connection.sql(statement).to_arrow_table().to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark, rows: list[tuple], partitions: int = 3):
    """Build a repartitioned documents DataFrame from (doc_id, text[, source]) rows, adding all conflicting columns."""
    schema = ", ".join(
        [SCHEMAS["documents"], *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    records = [
        dict(zip(["doc_id", "text", "source"], row))
        | dict.fromkeys(CONFLICTING_COLUMNS, "mine")
        for row in rows
    ]
    return make_df(spark, schema, records).repartition(partitions)


def with_edge_case_rows(texts: dict[int, str | None]) -> list[tuple]:
    """Return the texts as shuffled rows, adding a duplicate, empty and null texts for an existing ID, and null IDs."""
    first_id = next(doc_id for doc_id, text in texts.items() if text)
    rows = [
        *texts.items(),
        (first_id, texts[first_id]),
        (first_id, ""),
        (first_id, None),
        (None, texts[first_id]),
        (None, None),
    ]
    random.Random(0).shuffle(rows)
    return rows


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random, vocabulary: list[str]
) -> list[str]:
    """Return a copy of the words with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = rng.sample(
            vocabulary, rng.randrange(2)
        )
    return words
