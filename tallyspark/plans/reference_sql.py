"""DuckDB SQL stating what the curation queries return.

These statements are an independent second implementation used by the
tests: each one runs in DuckDB over the raw tables registered as views under
their table names, and must give the same rows as the Spark job.  The shared
curation stages live in ``sql/curation_stages.sql``; each query's own
``SELECT`` lives in ``sql/<query>.sql``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

from tallyspark.functions.text import WHITESPACE_CLASS
from tallyspark.schema import MISSING_TOKENS

SQL_DIR = Path(__file__).parent / "sql"

# RE2 form of the white-space class used for trimming.
_WS = (
    WHITESPACE_CLASS.replace("\\x85", "\\x{85}")
    .replace("\\xA0", "\\x{A0}")
    .replace("\\u1680", "\\x{1680}")
    .replace("\\u2000-\\u200A", "\\x{2000}-\\x{200A}")
    .replace("\\u2028", "\\x{2028}")
    .replace("\\u2029", "\\x{2029}")
    .replace("\\u202F", "\\x{202F}")
    .replace("\\u205F", "\\x{205F}")
    .replace("\\u3000", "\\x{3000}")
)

_TIME = "( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?"
# layout, whole-text pattern of the date part, strptime format of the date part
_DATE_LAYOUTS = (
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
    ("[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%d-%m-%Y"),
    ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
    ("[0-9]{1,2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}", "%d %b %Y"),
)


def strip_sql(v: str) -> str:
    return f"regexp_replace({v}, '^{_WS}+|{_WS}+$', '', 'g')"


def title_sql(v: str) -> str:
    pieces = f"regexp_extract_all({strip_sql(v)}, '\\p{{L}}+|\\P{{L}}+')"
    return (
        f"array_to_string(list_transform({pieces}, "
        "lambda w: upper(w[1]) || lower(w[2:])), '')"
    )


def parse_date_sql(v: str) -> str:
    t = strip_sql(v)
    cases = []
    for pattern, fmt in _DATE_LAYOUTS:
        cases.append(
            f"CASE WHEN regexp_full_match({t}, '{pattern}{_TIME}') THEN "
            f"coalesce(try_strptime({t}, '{fmt} %H:%M:%S'), try_strptime({t}, '{fmt}')) END"
        )
    return "CAST(coalesce(" + ", ".join(cases) + ") AS TIMESTAMP)"


def parse_dmy_sql(v: str) -> str:
    """Only the d/M/yyyy layout, without a time part."""
    t = strip_sql(v)
    pattern, fmt = _DATE_LAYOUTS[0]
    return (
        f"CAST(CASE WHEN regexp_full_match({t}, '{pattern}') THEN try_strptime({t}, '{fmt}') END "
        "AS TIMESTAMP)"
    )


def _expand(text: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    text = text.replace("{tokens}", tokens)
    out, i = [], 0
    while True:
        j = text.find("{", i)
        if j < 0:
            out.append(text[i:])
            break
        k = text.find("}", j)
        inner = text[j + 1 : k]
        name, _, arg = inner.partition("(")
        fn = {
            "title": title_sql,
            "parse_date": parse_date_sql,
            "parse_day_month_year": parse_dmy_sql,
            "strip": strip_sql,
        }.get(name)
        if fn is None or not arg.endswith(")"):
            out.append(text[i : k + 1])
        else:
            out.append(text[i:j])
            out.append(fn(arg[:-1]))
        i = k + 1
    return "".join(out)


@cache
def curation_stages() -> str:
    return _expand((SQL_DIR / "curation_stages.sql").read_text())


def query_sql(name: str) -> str:
    """The full DuckDB statement for the named query."""
    body = _expand((SQL_DIR / f"{name}.sql").read_text())
    return curation_stages() + "\n" + body


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "curation_stages")
