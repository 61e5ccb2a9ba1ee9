"""Load audits: null tokens, dates, capital, repeats, row counts, join matches.

These report on the raw tables so that operators can see what the reading
rules do to the data and catch short or duplicated loads. Every report is a
single pass of partial (map-side) aggregates over each table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.catalog import ALL_TABLES, NULL_TOKENS, dataset
from cadastral.functions.cleaning import (
    decimal_comma_text,
    is_valid_decimal,
    lenient_date,
    null_if_token,
)
from cadastral.plans import sqltext as q
from cadastral.plans.params import resolve_period
from cadastral.sources.tables import Tables

_NON_EMPTY_TOKENS = [t for t in NULL_TOKENS if t != ""]
_TEXT_TABLES = ("company_records", "tax_elections", "establishment_records", "partner_records")
_DATE_TABLES = ("tax_elections", "establishment_records", "partner_records")


def _unpivot(df: DataFrame, table: str, columns: list[str], measures: list[str]) -> DataFrame:
    """Turn one aggregate row with <column>__<measure> fields into one row per column."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{m}").alias(m) for m in measures])
        for c in columns
    ]
    return df.select(F.lit(table).alias("table_name"), F.explode(F.array(*structs)).alias("s")).select(
        "table_name", "s.*"
    )


def null_token_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and text column: fields that are empty, another null token, or
    already NULL. Columns with none of these give no row."""
    t = Tables(spark, source_dir)
    parts = []
    for table in _TEXT_TABLES:
        cols = dataset(table).column_names
        aggs = []
        for c in cols:
            col = F.col(c)
            aggs += [
                F.count(F.when(col == "", 1)).alias(f"{c}__empty"),
                F.count(F.when(col.isin(*_NON_EMPTY_TOKENS), 1)).alias(f"{c}__token"),
                F.count(F.when(col.isNull(), 1)).alias(f"{c}__already_null"),
            ]
        row = t.raw(table).agg(*aggs)
        parts.append(_unpivot(row, table, cols, ["empty", "token", "already_null"]))
    out = reduce(DataFrame.unionByName, parts)
    return out.where((F.col("empty") + F.col("token") + F.col("already_null")) > 0)


def lenient_date_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date column: how many fields parse, are NULL, all zeros or invalid,
    with the range of valid dates."""
    t = Tables(spark, source_dir)
    parts = []
    for table in _DATE_TABLES:
        cols = dataset(table).columns_of_type("date")
        aggs = []
        for c in cols:
            raw = F.col(c)
            value = null_if_token(raw)
            parsed = lenient_date(value)
            aggs += [
                F.count(F.lit(1)).alias(f"{c}__total"),
                F.count(parsed).alias(f"{c}__valid"),
                F.count(F.when(value.isNull(), 1)).alias(f"{c}__null_input"),
                F.count(F.when(value == "00000000", 1)).alias(f"{c}__zero"),
                F.min(parsed).alias(f"{c}__min_date"),
                F.max(parsed).alias(f"{c}__max_date"),
            ]
        row = t.raw(table).agg(*aggs)
        parts.append(_unpivot(row, table, cols, ["total", "valid", "null_input", "zero", "min_date", "max_date"]))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "table_name",
        "column_name",
        "total",
        "valid",
        "null_input",
        "zero",
        (F.col("total") - F.col("valid") - F.col("null_input") - F.col("zero")).alias("invalid"),
        "min_date",
        "max_date",
    )


def decimal_comma_capital(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: company rows, NULL capitals, malformed capitals and the
    total and largest valid capital."""
    raw = Tables(spark, source_dir).raw("company_records")
    value = null_if_token("capital_social_da_empresa")
    valid = is_valid_decimal(value)
    number = F.when(valid, decimal_comma_text(value).cast("double"))
    return raw.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count(F.when(value.isNull(), 1)).alias("null_capital"),
        F.count(F.when(value.isNotNull() & ~valid, 1)).alias("invalid"),
        F.sum(number).alias("total_capital"),
        F.max(number).alias("max_capital"),
    )


def duplicate_record_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and month: rows, distinct rows (raw text, NULL equals NULL),
    repeated rows and the largest number of identical copies."""
    t = Tables(spark, source_dir)
    parts = []
    for table in ALL_TABLES:
        raw = t.raw(table)
        copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            copies.groupBy("year", "month").agg(
                F.lit(table).alias("table_name"),
                F.sum("n").cast("long").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.max("n").alias("max_copies"),
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "table_name",
        "year",
        "month",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
        "max_copies",
    )


def snapshot_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and month: rows, distinct first keys and rows without a key."""
    t = Tables(spark, source_dir)
    parts = []
    for table in ALL_TABLES:
        key = null_if_token(dataset(table).key_column)
        parts.append(
            t.raw(table)
            .select("year", "month", key.alias("k"))
            .groupBy("year", "month")
            .agg(
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.countDistinct("k").alias("distinct_keys"),
                F.count(F.when(F.col("k").isNull(), 1)).alias("null_keys"),
            )
        )
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "year", "month", "rows", "distinct_keys", "null_keys"
    )


def join_match_report(spark: SparkSession, source_dir: str, year=None, month=None) -> DataFrame:
    """For one month (default: latest), left rows and unmatched left rows of
    each of the five lookup joins, both sides restricted to that month."""
    t = Tables(spark, source_dir)
    year, month = resolve_period(t.raw("establishment_records"), year, month)
    only = (F.col("year") == year) & (F.col("month") == month)
    em = t.raw("company_records").where(only).select(
        null_if_token("cnpj_basico").alias("k"), null_if_token("natureza_juridica").alias("code")
    )
    es = t.raw("establishment_records").where(only).select(
        null_if_token("cnpj_basico").alias("k"),
        null_if_token("municipio").alias("mun"),
        null_if_token("cnae_fiscal_principal").alias("cnae"),
    )

    def keys(table: str, column: str) -> DataFrame:
        return t.raw(table).where(only).select(null_if_token(column).alias("m")).where("m IS NOT NULL").distinct()

    def report(name: str, left: DataFrame, col: str, right: DataFrame) -> DataFrame:
        j = left.join(right, left[col] == right["m"], "left")
        return j.agg(
            F.lit(name).alias("join_name"),
            F.count(F.lit(1)).alias("left_rows"),
            F.count(F.when(F.col("m").isNull(), 1)).alias("unmatched"),
        )

    parts = [
        report("company_tax", em, "k", keys("tax_elections", "cnpj_basico")),
        report("company_legal_form", em, "code", keys("legal_form_codes", "codigo")),
        report("establishment_municipality", es, "mun", keys("municipality_codes", "codigo")),
        report("establishment_activity", es, "cnae", keys("activity_codes", "codigo")),
        report("establishment_company", es, "k", keys("company_records", "cnpj_basico")),
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- reference SQL

def _null_token_sql() -> str:
    parts = []
    toks = ", ".join("'" + x + "'" for x in _NON_EMPTY_TOKENS)
    for table in _TEXT_TABLES:
        for c in dataset(table).column_names:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                f"count(*) FILTER (WHERE {c} = '') AS empty, "
                f"count(*) FILTER (WHERE {c} IN ({toks})) AS token, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS already_null FROM {table}"
            )
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE empty + token + already_null > 0"


def _date_sql() -> str:
    parts = []
    for table in _DATE_TABLES:
        for c in dataset(table).columns_of_type("date"):
            v = q.null_if_token(c)
            d = q.lenient_date(c)
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS total, "
                f"count({d}) AS valid, count(*) FILTER (WHERE ({v}) IS NULL) AS null_input, "
                f"count(*) FILTER (WHERE {c} = '00000000') AS zero, "
                f"count(*) - count({d}) - count(*) FILTER (WHERE ({v}) IS NULL) "
                f"- count(*) FILTER (WHERE {c} = '00000000') AS invalid, "
                f"min({d}) AS min_date, max({d}) AS max_date FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


def _row_counts_sql() -> str:
    parts = []
    for table in ALL_TABLES:
        k = q.null_if_token(dataset(table).key_column)
        parts.append(
            f"SELECT '{table}' AS table_name, year, month, count(*) AS rows, "
            f"count(DISTINCT {k}) AS distinct_keys, count(*) FILTER (WHERE ({k}) IS NULL) AS null_keys "
            f"FROM {table} GROUP BY year, month"
        )
    return "\nUNION ALL\n".join(parts)


# Reference SQL of each audit.
NULL_TOKEN_NORMALIZATION_SQL = _null_token_sql()
LENIENT_DATE_PARSE_SQL = _date_sql()
DECIMAL_COMMA_CAPITAL_SQL = f"""
SELECT year, month, count(*) AS companies,
       count(*) FILTER (WHERE ({q.null_if_token('capital_social_da_empresa')}) IS NULL) AS null_capital,
       count(*) FILTER (WHERE ({q.null_if_token('capital_social_da_empresa')}) IS NOT NULL
                        AND NOT {q.valid_capital(q.null_if_token('capital_social_da_empresa'))}) AS invalid,
       sum({q.lenient_capital('capital_social_da_empresa')}) AS total_capital,
       max({q.lenient_capital('capital_social_da_empresa')}) AS max_capital
FROM company_records GROUP BY year, month
"""
SNAPSHOT_ROW_COUNTS_SQL = _row_counts_sql()
JOIN_MATCH_REPORT_SQL = f"""
WITH {q.typed_ctes('company_records', 'tax_elections', 'legal_form_codes', 'establishment_records',
                   'municipality_codes', 'activity_codes')},
{q.latest_period_cte()},
em AS (SELECT c.* FROM t_company_records c, p WHERE c.year = p.y AND c.month = p.m),
es AS (SELECT e.* FROM t_establishment_records e, p WHERE e.year = p.y AND e.month = p.m),
si AS (SELECT DISTINCT s.cnpj_basico AS m FROM t_tax_elections s, p WHERE s.year = p.y AND s.month = p.m),
na AS (SELECT DISTINCT n.codigo AS m FROM t_legal_form_codes n, p WHERE n.year = p.y AND n.month = p.m),
mu AS (SELECT DISTINCT n.codigo AS m FROM t_municipality_codes n, p WHERE n.year = p.y AND n.month = p.m),
cn AS (SELECT DISTINCT n.codigo AS m FROM t_activity_codes n, p WHERE n.year = p.y AND n.month = p.m),
ek AS (SELECT DISTINCT cnpj_basico AS m FROM em)
SELECT 'company_tax' AS join_name, count(*) AS left_rows, count(*) FILTER (WHERE si.m IS NULL) AS unmatched
  FROM em LEFT JOIN si ON em.cnpj_basico = si.m
UNION ALL SELECT 'company_legal_form', count(*), count(*) FILTER (WHERE na.m IS NULL)
  FROM em LEFT JOIN na ON em.natureza_juridica = na.m
UNION ALL SELECT 'establishment_municipality', count(*), count(*) FILTER (WHERE mu.m IS NULL)
  FROM es LEFT JOIN mu ON es.municipio = mu.m
UNION ALL SELECT 'establishment_activity', count(*), count(*) FILTER (WHERE cn.m IS NULL)
  FROM es LEFT JOIN cn ON es.cnae_fiscal_principal = cn.m
UNION ALL SELECT 'establishment_company', count(*), count(*) FILTER (WHERE ek.m IS NULL)
  FROM es LEFT JOIN ek ON es.cnpj_basico = ek.m
"""


def _duplicates_group_sql() -> str:
    parts = []
    for table in ALL_TABLES:
        cols = ", ".join(dataset(table).column_names + ["year", "month"])
        parts.append(
            f"SELECT '{table}' AS table_name, year, month, CAST(sum(n) AS BIGINT) AS rows, "
            f"count(*) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated, max(n) AS max_copies "
            f"FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY {cols}) GROUP BY year, month"
        )
    return "\nUNION ALL\n".join(parts)


DUPLICATE_RECORD_REPORT_SQL = _duplicates_group_sql()
