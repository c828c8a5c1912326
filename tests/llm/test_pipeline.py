import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from blockweir.llm.corpus import SCHEMAS, read_corpus_table, store
from blockweir.llm.jaccard import jaccard_components
from tests.llm.support import CONFLICTING_COLUMNS, documents, get_dataset_path
from tests.support import make_arrow_table, collect_rows, tuples


def write_table(data_dir, name: str, rows: list[dict]) -> None:
    pq.write_table(make_arrow_table(SCHEMAS[name], rows), data_dir / f"{name}.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = [f"word{i}" for i in range(500)]
    clean = {doc_id: " ".join(rng.choices(vocabulary, k=100)) for doc_id in range(100)}
    # "grub" is a synthetic toxic term.
    toxic = {
        n: " grub ".join(" ".join(rng.choices(vocabulary, k=20)) for _ in range(5))
        for n in range(100, 130)
    }
    edge_cases = {
        200: clean[1],
        201: f"{clean[2]} with three more",
        202: f"own first line\n{clean[3]} more",
        203: None,
        204: "",
        205: " ".join(rng.choices(vocabulary, k=20_000)),
    }
    rows = [
        (n, text, ["a", "b", None][n % 3])
        for n, text in (clean | toxic | edge_cases).items()
    ]
    write_table(
        tmp_path,
        "labels",
        [{"doc_id": n, "toxic": int(n in toxic)} for n in range(20, 120)],
    )

    docs = documents(spark, [*rows, rows[0], (None, "no id", "a")])
    results = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, str(tmp_path)))
        results[name] = collect_rows(docs)
        assert name == "packing" or docs.dtypes == input_dtypes
        assert name == "packing" or {
            row[column] for row in results[name] for column in CONFLICTING_COLUMNS
        } == {"mine"}
    ids = {
        name: Counter(row["doc_id"] for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert ids["toxicity"] == Counter([*clean, *edge_cases, 0, None])
    assert ids["line_dedup"] == Counter([*clean, 201, 202, 203, 204, 205])
    (shortened,) = (row for row in results["line_dedup"] if row["doc_id"] == 202)
    assert (shortened["text"], shortened["n_chars"]) == ("own first line", 14)
    assert ids["jaccard_join"] == Counter([*clean, 202, 203, 204, 205])
    assert (
        ids["mixing"].keys() < {*clean, 202, 205}
        and 1 < max(ids["mixing"].values()) <= 3
    )
    assert (
        Counter(row["doc_id"] for row in results["packing"] if row["piece"] == 0)
        == ids["mixing"]
    )


def test_removes_near_duplicates_after_line_dedup(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = [f"word{i}" for i in range(5000)]

    def make_lines(count: int) -> list[str]:
        return [" ".join(rng.choices(vocabulary, k=20)) for _ in range(count)]

    first = make_lines(30)
    second = make_lines(30)
    third = make_lines(30)
    texts = {
        1: first,
        2: first + make_lines(2),
        3: make_lines(1) + first[1:],
        4: second,
        5: second[:-2] + make_lines(2),
    }
    # Neither a 50% overlap nor a match with a document dropped by an earlier stage counts as a near-duplicate.
    texts |= {6: second[:15] + make_lines(15), 7: third, 8: third + make_lines(1)}
    rows = [(doc_id, "\n".join(text)) for doc_id, text in texts.items()] + [
        (9, None),
        (10, ""),
    ]
    write_table(
        tmp_path,
        "documents",
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
    )

    def get_retained_ids(docs) -> list[int]:
        deduped_df = corpus_pipeline.without_near_duplicates(spark, docs, str(tmp_path))
        assert deduped_df.dtypes == docs.dtypes
        return sorted(row["doc_id"] for row in collect_rows(deduped_df))

    input_df = documents(spark, [row for row in rows if row[0] != 7])
    line_deduped_df = store(
        corpus_pipeline.without_repeated_lines(spark, input_df, str(tmp_path))
    )
    assert line_deduped_df.count() == 9 and get_retained_ids(line_deduped_df) == [
        1,
        4,
        6,
        8,
        9,
        10,
    ]
    assert get_retained_ids(
        documents(spark, [(1, "some other corpus"), (2, "with the same ids")])
    ) == [1, 2]


def test_keeps_one_document_per_component_in_sample_corpus(spark):
    data_dir = get_dataset_path("sf0.1")
    docs = read_corpus_table(spark, data_dir, "documents")
    components_df = jaccard_components(docs)
    line_deduped_df = store(
        corpus_pipeline.without_repeated_lines(spark, docs, data_dir)
    )
    deduped_df = corpus_pipeline.without_near_duplicates(
        spark, line_deduped_df, data_dir
    )
    # An entire component is dropped if line deduplication makes it a near-duplicate of an earlier one.
    duplicates_df = (
        jaccard_components(line_deduped_df)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    before, after, merged = (
        Counter(tuples(components_df.join(df, "doc_id"), "component_id"))
        for df in (line_deduped_df, deduped_df, duplicates_df)
    )
    assert max(before.values()) > 1 and set(after.values()) == {1}
    assert before.keys() - after.keys() <= merged.keys()


def test_empty_input(spark, tmp_path):
    for name in ("documents", "labels"):
        write_table(tmp_path, name, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
