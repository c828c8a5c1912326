"""Reference SQL for the queries, written in DuckDB's dialect and not optimized for scale.

Each statement is in the `sql` directory of its query's package. They document the results and validate the Spark jobs.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent

# Column macros used in the statements. They are expanded in order, so a macro may reference those defined after it.
_SQL_MACROS = {
    "as_day": "CASE WHEN as_bigint({0}) <= 253402300799 THEN DATE '1970-01-01' + (as_bigint({0}) // 86400)::INT END",
    "as_bigint": "CASE WHEN is_quantity({0}) THEN TRY_CAST(lower({0}) AS BIGINT) END",
    "as_number": f"""CASE WHEN is_quantity({{0}}) THEN list_reduce(
        list_transform(string_split({{0}}[3:], ''), lambda digit: ('0x' || digit)::INT::BIGNUM),
        lambda high, low: {"high + " * 16}low) END""",
    "is_quantity": "regexp_full_match(lower({0}), '0x[0-9a-f]{{1,64}}')",
}


def load_statements() -> dict[str, str]:
    """Return all statements keyed by query name, ready to run against views named after the input tables."""
    shared_sql = (_PACKAGE_DIR / "blocks" / "selection.sql").read_text()
    files = sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    return {
        file.stem: _expand_macros(f"{shared_sql}\nSELECT * FROM (\n{file.read_text()})")
        for file in files
    }


def _expand_macros(sql: str) -> str:
    for name, template in _SQL_MACROS.items():
        sql = re.sub(rf"\b{name}\(([\w.]+)\)", "(" + template.format(r"\1") + ")", sql)
    return sql
