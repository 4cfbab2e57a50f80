"""Reference SQL (DuckDB dialect) stating what each checkable query returns.

Each ``<query>.sql`` file here runs over the raw tables registered as views
under their names. Files starting with ``_`` hold shared ``WITH`` steps; a
query file whose first line is ``-- uses: _a _b`` is appended to them. Two
placeholders expand to the cleaning expressions, ``{{clean(col)}}`` and
``{{profile(col)}}``, and ``{{stop_words}}`` to the stop-word list literal.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

HERE = Path(__file__).parent

# The white-space character class of the text functions, in RE2 syntax.
WS = r"\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}"


def _clean(col: str) -> str:
    # DuckDB lower-cases the dotted capital I to a plain i; Spark (Java) gives
    # i plus a combining dot, so that mapping is spelled out first.
    t = f"lower(replace(coalesce({col}, ''), 'İ', 'i' || chr(775)))"
    for pattern in (f"http[^{WS}]+", f"www[^{WS}]+", r"@[\p{L}\p{N}_]+", "#", "[^a-z]+"):
        t = f"regexp_replace({t}, '{pattern}', ' ', 'g')"
    return f"trim({t})"


def _profile(col: str) -> str:
    t = col
    for pattern, repl in ((f"http[^{WS}]+", " "), (f"www[^{WS}]+", " "), (r"@[\p{L}\p{N}_]+", " "), ("#", ""), ("[^a-zA-Z]+", " ")):
        t = f"regexp_replace({t}, '{pattern}', '{repl}', 'g')"
    return f"trim(lower({t}))"


def _expand(sql: str) -> str:
    sql = re.sub(r"\{\{clean\((\w+)\)\}\}", lambda m: _clean(m.group(1)), sql)
    sql = re.sub(r"\{\{profile\((\w+)\)\}\}", lambda m: _profile(m.group(1)), sql)
    return sql.replace("{{stop_words}}", _stop_words())


@lru_cache(maxsize=None)
def _stop_words() -> str:
    lines = (HERE / "_stop_words.sql").read_text().splitlines()
    return " ".join(line for line in lines if not line.startswith("--")).strip()


def _compose(name: str) -> str:
    body = (HERE / f"{name}.sql").read_text()
    first = body.splitlines()[0] if body else ""
    parts = []
    if first.startswith("-- uses:"):
        parts = [(HERE / f"{p}.sql").read_text() for p in first.split(":", 1)[1].split()]
    return _expand("\n".join([*parts, body]))


def oracle_queries() -> dict[str, str]:
    """Query name → DuckDB SQL."""
    return {p.stem: _compose(p.stem) for p in sorted(HERE.glob("*.sql")) if not p.stem.startswith("_")}
