"""Detect license texts and notices in documents by template matching."""

import tomllib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from blockweir.llm.corpus import select_id_and_text
from blockweir.llm.license_markup import Automaton, tokenize_license_texts
from blockweir.llm.words import counts_to_offsets, text_chunks

_SCHEMA = """
    doc_id bigint, n_words bigint, n_covered bigint,
    matches array<struct<start bigint, end bigint, template string, label string>>"""


class Template(NamedTuple):
    """A license template in `license_markup` syntax, and the label assigned to its matches."""

    name: str
    label: str
    markup: str


def load_templates(
    path: str | Path = Path(__file__).with_name("license_templates.toml"),
) -> list[Template]:
    """Load templates from a TOML file. Defaults to the bundled templates for common open licenses."""
    tables = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    return [
        Template(name, table["label"], table["markup"])
        for name, table in tables.items()
    ]


def scan_licenses(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Scan each document in full for exact matches of the templates' required text, without a shuffle.

    Returns, for each row, `doc_id`, `n_words`, `n_covered` (words covered by any match) and `matches`: `start` and
    `end` (0-based word offsets, end exclusive), `template` and `label`, ordered by start, end and template. Matches may
    overlap, but a match nested in a longer match of the same template is dropped.

    Null and empty texts have no words or matches, and there is no length limit. Rows are scanned independently, so null
    and duplicate ids are passed through. Other columns are ignored. Empty input produces empty output.
    """
    compiled = [
        (template, Automaton.compile(template.markup)) for template in sorted(templates)
    ]
    return select_id_and_text(docs).mapInArrow(partial(_scan, compiled), _SCHEMA)


def _scan(
    compiled: list[tuple[Template, Automaton]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    names = pa.array([template.name for template, _ in compiled], pa.string())
    labels = pa.array([template.label for template, _ in compiled], pa.string())
    first_words = [
        np.array(sorted(automaton.first_words()), np.uint64)
        for _, automaton in compiled
    ]
    first_word_index = pd.Index(
        np.unique(np.concatenate([np.empty(0, np.uint64), *first_words]))
    )
    for docs in text_chunks(batches):
        words = tokenize_license_texts(docs["text"])
        fingerprints = words.fingerprints()
        find_row = partial(np.searchsorted, words.first[1:], side="right")
        candidate_starts = np.flatnonzero(
            first_word_index.get_indexer(fingerprints) >= 0
        )
        all_spans = [np.empty((0, 3), np.int64)]
        for template_id, (_, automaton) in enumerate(compiled):
            starts = candidate_starts[
                np.isin(fingerprints[candidate_starts], first_words[template_id])
            ]
            spans = _drop_nested_spans(
                automaton.run(fingerprints, starts, words.first[find_row(starts) + 1])
            )
            all_spans.append(np.column_stack([spans, np.full(len(spans), template_id)]))
        start, end, template_id = np.unique(np.concatenate(all_spans), axis=0).T

        row = find_row(start)
        newly_covered = np.maximum(
            end - np.maximum(start, np.append(0, np.maximum.accumulate(end))[:-1]), 0
        )
        fields = [
            start - words.first[row],
            end - words.first[row],
            names.take(template_id),
            labels.take(template_id),
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["start", "end", "template", "label"]
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_words": words.counts,
                "n_covered": np.bincount(row, newly_covered, len(docs)).astype(
                    np.int64
                ),
                "matches": pa.ListArray.from_arrays(
                    counts_to_offsets(np.bincount(row, minlength=len(docs))), matches
                ),
            }
        )


def _drop_nested_spans(spans: np.ndarray) -> np.ndarray:
    spans = spans[np.lexsort((-spans[:, 1], spans[:, 0]))]
    return spans[spans[:, 1] > np.append(0, np.maximum.accumulate(spans[:, 1]))[:-1]]
