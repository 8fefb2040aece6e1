"""Reference SQL (DuckDB dialect) for the tables and reports.

Each builder module defines, beside its Spark code, a ``*_SQL`` constant
stating in plain SQL what the table holds.  The constants are views over
the raw tables and over each other; ``compose`` inlines the views a query
needs, in dependency order, into one self-contained statement.  Tests run
the statements on DuckDB over the same Parquet extracts and compare.
"""

from __future__ import annotations

import re

VIEWS: dict[str, str] = {}


def register(name: str, sql: str) -> str:
    VIEWS[name] = sql.strip().rstrip(";")
    return sql


def _deps(sql: str) -> list[str]:
    return [v for v in VIEWS if re.search(rf"(?<![\w.]){re.escape(v)}(?!\w)", sql)]


def compose(name: str) -> str:
    """``WITH <dependencies> SELECT * FROM name`` as one statement."""
    order: list[str] = []

    def visit(v: str, stack: tuple[str, ...] = ()):
        if v in order:
            return
        for d in _deps(VIEWS[v]):
            if d != v and d not in stack:
                visit(d, stack + (v,))
        order.append(v)

    visit(name)
    ctes = ",\n".join(f"{v} AS (\n{VIEWS[v]}\n)" for v in order)
    return f"WITH {ctes}\nSELECT * FROM {name}"


# Shared SQL expressions, the same rules as the Spark column functions.
def lenient_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST(trim({c}) AS DOUBLE) END")


def strict_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]+(\\.[0-9]*)?') "
            f"THEN TRY_CAST({c} AS DECIMAL(38,9)) END")


def round_ratio_sql(num: str, den: str, digits: int, scale: int = 1) -> str:
    factor = scale * 10 ** digits
    n, d = f"CAST({num} AS BIGINT)", f"CAST({den} AS BIGINT)"
    return (f"CASE WHEN {d} <> 0 THEN CAST((2 * {factor} * {n} + {d}) // (2 * {d}) AS DOUBLE)"
            f" / {float(10 ** digits)} END")


def fingerprint_sql(source: str, parts: list[tuple[str, str]]) -> str:
    """SHA-1 over the source and typed fields, as ``fingerprint`` does."""
    out = [f"coalesce(CAST({source} AS VARCHAR), '')"]
    for col, kind in parts:
        if kind == "long":
            out.append(f"CASE WHEN {col} IS NULL OR {col} = 0 THEN '' ELSE CAST({col} AS VARCHAR) END")
        elif kind == "date":
            out.append(f"coalesce(strftime({col}, '%Y-%m-%d'), '')")
        else:
            out.append(f"coalesce(CAST({col} AS VARCHAR), '')")
    return "sha1(concat_ws('|', " + ", ".join(out) + "))"
