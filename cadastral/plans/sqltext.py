"""SQL text for the typed tables, used by the plain-SQL statements of the
package (Spark SQL) and by the reference SQL kept beside each job as its own
test (portable SQL over the raw tables, registered as views under their
names).
"""

from __future__ import annotations

from cadastral.catalog import MAX_DATE, MIN_DATE, NULL_TOKENS, dataset

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def null_if_token(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def is_token(col: str) -> str:
    return f"({col} IN ({_TOKENS}))"


def lenient_date(col: str) -> str:
    """Portable lenient yyyyMMdd date (DuckDB dialect)."""
    v = null_if_token(col)
    parsed = f"CAST(try_strptime({v}, '%Y%m%d') AS DATE)"
    return (
        f"CASE WHEN regexp_full_match({v}, '[0-9]{{8}}') "
        f"AND {parsed} BETWEEN DATE '{MIN_DATE}' AND DATE '{MAX_DATE}' THEN {parsed} END"
    )


DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def valid_capital(col: str) -> str:
    return f"regexp_full_match(replace({col}, ',', '.'), '{DECIMAL_RE}')"


def lenient_capital(col: str) -> str:
    v = null_if_token(col)
    return f"CASE WHEN {valid_capital(v)} THEN CAST(replace({v}, ',', '.') AS DOUBLE) END"


def strict_capital(col: str) -> str:
    v = null_if_token(col)
    return (
        f"CASE WHEN {v} IS NULL THEN NULL WHEN {valid_capital(v)} "
        f"THEN CAST(replace({v}, ',', '.') AS DOUBLE) "
        f"ELSE CAST(error('not a decimal number: ' || {v}) AS DOUBLE) END"
    )


def typed_select(table: str, strict: bool = False) -> str:
    """SELECT typing one raw table by the reading rules (DuckDB dialect)."""
    ds = dataset(table)
    cols = []
    for name, t in ds.columns:
        if t == "date":
            e = lenient_date(name)
        elif t == "double":
            e = strict_capital(name) if strict else lenient_capital(name)
        else:
            e = null_if_token(name)
        cols.append(f"{e} AS {name}")
    cols += ["year", "month"]
    return f"SELECT {', '.join(cols)} FROM {table}"


def typed_ctes(*tables: str, strict: bool = False) -> str:
    """WITH-list entries t_<table> AS (typed select) for the named tables."""
    return ",\n".join(f"t_{t} AS ({typed_select(t, strict)})" for t in tables)


def decode_size(col: str) -> str:
    return (
        f"CASE {col} WHEN '00' THEN 'Não informado' WHEN '01' THEN 'Micro empresa' "
        f"WHEN '03' THEN 'Empresa de pequeno porte' WHEN '05' THEN 'Demais' END"
    )


def decode_status(col: str) -> str:
    return (
        f"CASE {col} WHEN '01' THEN 'Nula' WHEN '02' THEN 'Ativa' WHEN '03' THEN 'Suspensa' "
        f"WHEN '04' THEN 'Inapta' WHEN '08' THEN 'Baixada' END"
    )


def latest_period_cte(table: str = "establishment_records") -> str:
    """p(y, m): the latest month of a table."""
    return (
        f"p AS (SELECT CAST(max(year * 100 + month) // 100 AS INTEGER) AS y, "
        f"CAST(max(year * 100 + month) % 100 AS INTEGER) AS m FROM {table})"
    )
