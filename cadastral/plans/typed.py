"""Typed record tables, as the monthly load stores them.

Each job applies the registry's reading rules to one raw table over all
stored months: null tokens become NULL, dates are parsed leniently and the
capital is read strictly. One output row per input row; repeated rows stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.catalog import CODE_TABLES
from cadastral.plans import sqltext as q
from cadastral.sources.tables import Tables


def company_records_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company records typed; a malformed capital fails the job."""
    return Tables(spark, source_dir).typed("company_records", strict=True)


def tax_elections_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax-regime election records typed, with four lenient dates."""
    return Tables(spark, source_dir).typed("tax_elections")


def establishment_records_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Establishment records typed, with three lenient dates."""
    return Tables(spark, source_dir).typed("establishment_records")


def partner_records_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partner records typed, with the partnership start date."""
    return Tables(spark, source_dir).typed("partner_records")


def code_tables_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five code tables in one long table of (code_table, codigo,
    descricao, year, month); null tokens become NULL."""
    t = Tables(spark, source_dir)
    parts = [
        t.typed(name).select(F.lit(name).alias("code_table"), "codigo", "descricao", "year", "month")
        for name in CODE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL for the typed tables.
COMPANY_RECORDS_TYPED_SQL = "WITH " + q.typed_ctes("company_records", strict=True) + " SELECT * FROM t_company_records"
TAX_ELECTIONS_TYPED_SQL = "WITH " + q.typed_ctes("tax_elections") + " SELECT * FROM t_tax_elections"
ESTABLISHMENT_RECORDS_TYPED_SQL = (
    "WITH " + q.typed_ctes("establishment_records") + " SELECT * FROM t_establishment_records"
)
PARTNER_RECORDS_TYPED_SQL = "WITH " + q.typed_ctes("partner_records") + " SELECT * FROM t_partner_records"
CODE_TABLES_TYPED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS code_table, {q.null_if_token('codigo')} AS codigo, "
    f"{q.null_if_token('descricao')} AS descricao, year, month FROM {t}"
    for t in CODE_TABLES
)
