"""Exports of whole months: dump texts in the registry's format and company dossiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.catalog import dataset
from cadastral.functions.cleaning import company_size, full_identifier
from cadastral.plans import sqltext as _q
from cadastral.plans.params import resolve_period
from cadastral.sinks.dump_text import write_month_dumps
from cadastral.sources.archives import list_files
from cadastral.sources.split_text import scan_text_records
from cadastral.sources.tables import Tables
from cadastral.workspace import run_folder


def month_dump_export(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the establishment records of each stored month as one dump text and read the
    texts again: (year, month, record_no, fields).

    Apart from NULLs, which come back as empty text, and characters outside Latin-1, the
    records read are those of the table.
    """
    root = target_dir or run_folder(spark, "month-dumps")
    write_month_dumps(Tables(spark, source_dir).raw("establishment_records"), root)

    def folder_value(name: str) -> Column:
        return F.regexp_extract("path", rf"/{name}=(\d+)/[^/]*$" if name == "month" else rf"/{name}=(\d+)/month=", 1).cast("int").alias(name)

    return scan_text_records(list_files(spark, root, "*.csv")).select(folder_value("year"), folder_value("month"), "record_no", "fields")


PARTNER_FIELDS = ("nome_do_socio", "cpf_cnpj_do_socio", "qualificacao", "data_de_entrada_sociedade")


def company_dossiers(spark: SparkSession, source_dir: str, year=None, month=None) -> DataFrame:
    """One record per company of a month (default: the latest), for a document store:
    registration, tax regime, all establishments and all partners.

    Repeated rows change nothing. Where a company's rows differ, the smallest one counts,
    compared column by column with NULLs first. A company's lists stand in one
    value, which Spark limits to 2 GB.
    """
    t = Tables(spark, source_dir)
    y, m = resolve_period(t.raw("company_records"), year, month)

    def month_of(table: str) -> DataFrame:
        rows = t.typed(table, strict=False).where((F.col("year") == y) & (F.col("month") == m))
        return rows.drop("year", "month").where(F.col(dataset(table).key_column).isNotNull())

    def first_rows(table: str) -> DataFrame:
        rest = [c for c in dataset(table).column_names if c != "cnpj_basico"]
        return month_of(table).groupBy("cnpj_basico").agg(F.min(F.struct(*rest)).alias("row")).select("cnpj_basico", "row.*")

    def described(table: str, code: str, name: str) -> DataFrame:
        return month_of(table).groupBy(F.col("codigo").alias(code)).agg(F.min("descricao").alias(name))

    # Repeats go first, spread by establishment or partner, so that only distinct entries
    # of a company meet.
    establishments = (
        month_of("establishment_records")
        .groupBy("cnpj_basico", full_identifier().alias("id"))
        .agg(F.bool_or(F.col("situacao_cadastral") == "02").alias("is_active"))
        .groupBy("cnpj_basico")
        .agg(F.sort_array(F.collect_list("id")).alias("establishments"), F.count_if("is_active").alias("active"))
    )
    partners = (
        month_of("partner_records")
        .join(described("partner_role_codes", "qualificacao_do_socio", "qualificacao"), "qualificacao_do_socio", "left")
        .select("cnpj_basico", *PARTNER_FIELDS)
        .distinct()
        .groupBy("cnpj_basico")
        .agg(F.sort_array(F.collect_list(F.struct(*PARTNER_FIELDS))).alias("partners"))
    )
    return (
        first_rows("company_records")
        .join(first_rows("tax_elections"), "cnpj_basico", "left")
        .join(establishments, "cnpj_basico", "left")
        .join(partners, "cnpj_basico", "left")
        .join(described("legal_form_codes", "natureza_juridica", "natureza"), "natureza_juridica", "left")
        .select(
            "cnpj_basico",
            "razao_social",
            "natureza",
            company_size("porte_da_empresa").alias("porte"),
            F.col("capital_social_da_empresa").alias("capital"),
            "opcao_pelo_simples",
            "opcao_pelo_mei",
            F.coalesce("establishments", F.array().cast("array<string>")).alias("establishments"),
            F.coalesce("active", F.lit(0)).alias("active"),
            F.coalesce("partners", F.array().cast(partners.schema["partners"].dataType)).alias("partners"),
        )
    )


def _first_rows_sql(table: str) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in dataset(table).column_names)
    return (
        f"SELECT t.* FROM t_{table} t, p WHERE t.year = p.y AND t.month = p.m AND cnpj_basico IS NOT NULL "
        f"QUALIFY row_number() OVER (PARTITION BY cnpj_basico ORDER BY {order}) = 1"
    )


def _described_sql(table: str, code: str) -> str:
    return f"(SELECT min(descricao) FROM t_{table} d, p WHERE d.year = p.y AND d.month = p.m AND d.codigo = {code})"


# Reference SQL: each list gathered by its own grouped query.
COMPANY_DOSSIERS_SQL = f"""
WITH {_q.typed_ctes('company_records', 'tax_elections', 'establishment_records', 'partner_records', 'legal_form_codes', 'partner_role_codes')},
{_q.latest_period_cte('company_records')},
company AS ({_first_rows_sql('company_records')}),
tax AS ({_first_rows_sql('tax_elections')}),
places AS (SELECT cnpj_basico, concat(cnpj_basico, cnpj_ordem, cnpj_dv) AS id, situacao_cadastral AS status
           FROM t_establishment_records s, p WHERE s.year = p.y AND s.month = p.m),
listed AS (SELECT cnpj_basico, list(DISTINCT id ORDER BY id) AS establishments, count(DISTINCT id) FILTER (status = '02') AS active
           FROM places GROUP BY 1),
people AS (SELECT DISTINCT cnpj_basico, nome_do_socio, cpf_cnpj_do_socio,
             {_described_sql('partner_role_codes', 's.qualificacao_do_socio')} AS qualificacao, data_de_entrada_sociedade
           FROM t_partner_records s, p WHERE s.year = p.y AND s.month = p.m),
partnered AS (SELECT cnpj_basico, list({{{', '.join(f"'{c}': {c}" for c in PARTNER_FIELDS)}}}
                ORDER BY {', '.join(f'{c} ASC NULLS FIRST' for c in PARTNER_FIELDS)}) AS partners FROM people GROUP BY 1)
SELECT c.cnpj_basico, razao_social, {_described_sql('legal_form_codes', 'c.natureza_juridica')} AS natureza,
       {_q.decode_size('porte_da_empresa')} AS porte, capital_social_da_empresa AS capital, opcao_pelo_simples, opcao_pelo_mei,
       coalesce(establishments, []) AS establishments, coalesce(active, 0) AS active, coalesce(partners, []) AS partners
FROM company c LEFT JOIN tax USING (cnpj_basico) LEFT JOIN listed USING (cnpj_basico) LEFT JOIN partnered USING (cnpj_basico)
"""
