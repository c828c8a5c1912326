import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blockweir.llm.license_markup import Automaton, tokenize_license_texts
from blockweir.llm.licenses import Template, load_templates, scan_licenses
from tests.llm.support import documents
from tests.support import explain_plan, collect_rows

# Maps each markup fragment to the equivalent regex over single-letter words.
PIECES = {
    "a": "a",
    "b c": "bc",
    '<<var;name="n";words="1-3">>': ".{1,3}",
    '<<var;name="n";words="0-2">>': ".{0,2}",
    '<<var;name="n";match="a b|c|">>': "(ab|c|)",
    '<<var;name="n";original="c";match="(b\\.|c a)?">>': "(b|ca)?",
    '<<var;name="n";original="c";match=".{1,5}">>': ".{1,3}",
    "<<beginOptional>> b <<beginOptional>> a a <<endOptional>> <<endOptional>>": "(b(aa)?)?",
}


def fill_template(markup: str, with_optional: bool) -> str:
    """Render text that matches the template, using a placeholder name for free-text variables."""
    text = re.sub(r'<<var[^>]*match="([^|"]*)[^>]*>>', r"\1", markup)
    text = re.sub("<<var[^>]*>>", "Exampleton", text)
    while not with_optional and "<<" in text:
        text = re.sub("<<beginOptional>>[^<]*<<endOptional>>", " ", text)
    return re.sub("<<[^>]*>>", " ", text)


@settings(deadline=None)
@given(st.lists(st.sampled_from(list(PIECES)), max_size=4), st.text("abc", max_size=14))
def test_automaton_matches_equivalent_regex(fragments, letters):
    automaton = Automaton.compile(" ".join(["a", *fragments]))
    pattern = re.compile("a" + "".join(map(PIECES.get, fragments)))
    fingerprints = tokenize_license_texts(pa.array([" ".join(letters)])).fingerprints()
    matches = automaton.run(
        fingerprints, np.arange(len(letters)), np.full(len(letters), len(letters))
    )
    ends = range(len(letters) + 1)
    starts_by_end = {
        end: [start for start in range(end) if pattern.fullmatch(letters, start, end)]
        for end in ends
    }
    assert sorted(matches.tolist()) == sorted(
        [starts[0], end] for end, starts in starts_by_end.items() if starts
    )


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<endOptional>>",
        "a <<beginOptional>> b",
        "a <<bold>>",
        "<<var>> a",
        "<<beginOptional>>a<<endOptional>>",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton.compile(markup)


@pytest.mark.parametrize(
    ("pattern", "may_be_empty"), [(".{0,5000}", 1), (".*", 1), (".+", 0), (".{3,}", 0)]
)
def test_wildcard_pattern_matches_copyright_holder(pattern, may_be_empty):
    automaton = Automaton.compile(
        f'Copyright <<var;name="holder";match="{pattern}">> All rights reserved'
    )
    # The copyright holder is fictional.
    for holder, should_match in (
        ("(c) 2031 Ada Exampleton and Friends", True),
        ("", may_be_empty),
        ("x " * 2501, False),
    ):
        fingerprints = tokenize_license_texts(
            pa.array([f"Copyright {holder}. All rights reserved."])
        ).fingerprints()
        assert (
            len(
                automaton.run(
                    fingerprints, np.array([0]), np.array([len(fingerprints)])
                )
            )
            == should_match
        )


@pytest.mark.parametrize(
    "pattern", ["[0-9]{4}", "authors?", r"\d+", "(a|b) c", "name .+"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError, match="neither a choice"):
        Automaton.compile(f'Copyright <<var;name="holder";match="{pattern}">> reserved')


def test_templates_match_rendered_text_but_not_altered_text(spark):
    templates, cases = load_templates(), []
    for template in templates:
        required_text = fill_template(template.markup, with_optional=False)
        commented = "// " + fill_template(
            template.markup, with_optional=True
        ).upper().replace(" ", "\n// ")
        words = required_text.split()
        words[2] = "never"
        cases += [
            (required_text, {template.label}),
            (commented, {template.label}),
            (" ".join(words), set()),
        ]
    rows = collect_rows(
        scan_licenses(
            documents(spark, [(n, text) for n, (text, _) in enumerate(cases)]),
            templates,
        )
    )
    assert len(rows) == len(cases)
    for row in rows:
        assert {match["label"] for match in row["matches"]} == cases[row["doc_id"]][
            1
        ], cases[row["doc_id"]]
        assert row["n_covered"] == (row["n_words"] if row["matches"] else 0)


def test_scan_handles_edge_case_rows_overlaps_and_long_text(spark):
    templates = [Template("twice", "x", "go go"), Template("same", "y", "go, GO")]
    rows = [
        (1, None),
        (2, ""),
        (3, "go"),
        (3, "go"),
        (None, "go go go"),
        (5, "filler " * 200_000 + "go-go goé"),
    ]
    scanned = scan_licenses(documents(spark, rows, partitions=1), templates)
    actual = [
        (*row[:3], [match[:3] for match in row.matches]) for row in scanned.collect()
    ]
    assert sorted(actual, key=str) == [
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 1, 0, []),
        (3, 1, 0, []),
        (5, 200_003, 2, [(200_000, 200_002, "same"), (200_000, 200_002, "twice")]),
        (
            None,
            3,
            3,
            [(0, 2, "same"), (0, 2, "twice"), (1, 3, "same"), (1, 3, "twice")],
        ),
    ]


def test_scan_accepts_empty_input_and_does_not_shuffle(spark):
    assert scan_licenses(documents(spark, []), load_templates()).count() == 0
    assert "Exchange" not in explain_plan(
        scan_licenses(spark.range(3).selectExpr("id AS doc_id", "'a' AS text"), [])
    )
