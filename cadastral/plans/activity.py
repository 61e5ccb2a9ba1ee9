"""Establishment and company analytics over the typed tables.

Monthly summaries (status and size tallies, chains, regional counts),
month-over-month comparisons (status, capital, code tables, new
establishments), per-establishment history and current state, and simple
derived views (contact fields, secondary activities, tax regime in force).
Comparisons between months join each month's per-key summary to the previous
month's summary shifted one month forward, so every comparison is one
shuffle join on the key, whatever the number of months.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.catalog import CODE_TABLES
from cadastral.functions.cleaning import (
    address_line,
    company_size,
    first_phone,
    full_identifier,
    registration_status,
)
from cadastral.functions.identifiers import expected_check_digits, well_formed_key
from cadastral.plans.params import earliest_ym, heaviest_company, previous_month, resolve_period
from cadastral.plans import sqltext as _q
from cadastral.sources.tables import Tables

IDENTITY = ("cnpj_basico", "cnpj_ordem", "cnpj_dv")


def _month(df: DataFrame, year: int, month: int) -> DataFrame:
    return df.where((F.col("year") == year) & (F.col("month") == month))


def _period(t: Tables, table: str, year, month) -> tuple[int, int]:
    return resolve_period(t.raw(table), year, month)


def _next_month(year: Column, month: Column) -> tuple[Column, Column]:
    """(year, month) of the calendar month after the given one."""
    ny = F.when(month == 12, year + 1).otherwise(year)
    nm = F.when(month == 12, F.lit(1)).otherwise(month + 1)
    return ny.cast("int"), nm.cast("int")


def _agreed(value: Column) -> tuple[Column, Column]:
    """Aggregates telling whether all rows of a group hold the same value
    (NULL counting as a value), and that value."""
    agree = (F.count(F.lit(1)) == F.count(F.when(value.isNull(), 1))) | (
        (F.count(F.when(value.isNull(), 1)) == 0) & (F.min(value) == F.max(value))
    )
    return agree, F.min(value)


def company_size_decode(spark: SparkSession, source_dir: str, year=None, month=None) -> DataFrame:
    """One month's raw company size codes with decoded label and row count."""
    t = Tables(spark, source_dir)
    y, m = _period(t, "company_records", year, month)
    em = _month(t.typed("company_records", strict=False), y, m)
    return em.groupBy("porte_da_empresa").agg(F.count(F.lit(1)).alias("companies")).select(
        "porte_da_empresa", company_size("porte_da_empresa").alias("porte"), "companies"
    )


def registration_status_decode(spark: SparkSession, source_dir: str, year=None, month=None) -> DataFrame:
    """One month's raw establishment status codes with decoded label and count."""
    t = Tables(spark, source_dir)
    y, m = _period(t, "establishment_records", year, month)
    es = _month(t.typed("establishment_records"), y, m)
    return es.groupBy("situacao_cadastral").agg(F.count(F.lit(1)).alias("establishments")).select(
        "situacao_cadastral", registration_status("situacao_cadastral").alias("situacao"), "establishments"
    )


def establishment_contact_format(spark: SparkSession, source_dir: str, year=None, month=None) -> DataFrame:
    """Full identifier, one-line address and first phone of every
    establishment row of a month, as the lookup shows them."""
    t = Tables(spark, source_dir)
    y, m = _period(t, "establishment_records", year, month)
    es = _month(t.typed("establishment_records"), y, m)
    return es.select(
        full_identifier().alias("cnpj"), address_line().alias("endereco"), first_phone().alias("telefone")
    )


def head_office_branch_counts(spark: SparkSession, source_dir: str, year=None, month=None) -> DataFrame:
    """Per company of a month: establishments, head offices, active ones and
    distinct municipalities.

    Counted in two aggregation steps (per establishment, then per company),
    so a chain with a large share of the rows is spread over many tasks in
    the first step and reduced map-side in the second.
    """
    t = Tables(spark, source_dir)
    y, m = _period(t, "establishment_records", year, month)
    es = _month(t.typed("establishment_records"), y, m).where(F.col("cnpj_basico").isNotNull())
    per_est = es.groupBy("cnpj_basico", "cnpj_ordem", "cnpj_dv").agg(
        F.max(F.when(F.col("identificador_matriz_filial") == "1", 1).otherwise(0)).alias("head"),
        F.max(F.when(F.col("situacao_cadastral") == "02", 1).otherwise(0)).alias("active"),
    )
    per_company = per_est.groupBy("cnpj_basico").agg(
        F.count(F.lit(1)).alias("establishments"),
        F.sum("head").cast("long").alias("head_offices"),
        F.sum("active").cast("long").alias("active"),
    )
    munis = (
        es.where(F.col("municipio").isNotNull())
        .select("cnpj_basico", "municipio")
        .distinct()
        .groupBy("cnpj_basico")
        .agg(F.count(F.lit(1)).alias("municipalities"))
    )
    return per_company.join(munis, "cnpj_basico", "left").select(
        "cnpj_basico",
        "establishments",
        "head_offices",
        "active",
        F.coalesce(F.col("municipalities"), F.lit(0)).cast("long").alias("municipalities"),
    )


def approx_distinct_companies_by_uf(spark: SparkSession, source_dir: str, relative_sd: float = 0.01) -> DataFrame:
    """Per month and state: estimated distinct companies (HyperLogLog++, about
    1% standard error) and exact row count."""
    es = Tables(spark, source_dir).typed("establishment_records")
    return es.groupBy("year", "month", "uf").agg(
        F.approx_count_distinct("cnpj_basico", relative_sd).cast("double").alias("companies"),
        F.count(F.lit(1)).alias("rows"),
    )


def check_digit_validation(spark: SparkSession, source_dir: str, year=None, month=None) -> DataFrame:
    """Establishment identities of a month that are malformed or whose check
    digits disagree with the modulus-11 rule."""
    t = Tables(spark, source_dir)
    y, m = _period(t, "establishment_records", year, month)
    ids = _month(t.typed("establishment_records"), y, m).select(*IDENTITY).distinct()
    b, o, d = (F.col(c) for c in IDENTITY)
    ok = well_formed_key(b, o, d)
    expected = F.when(ok, expected_check_digits(b, o))
    out = ids.select(
        *IDENTITY,
        expected.alias("expected_dv"),
        F.when(~ok, F.lit("malformed")).when(d != expected, F.lit("mismatch")).alias("reason"),
    )
    return out.where(F.col("reason").isNotNull())


def establishment_status_changes(
    spark: SparkSession, source_dir: str, year=None, month=None
) -> DataFrame:
    """Establishments whose status code changed from the month before the
    given month (default: latest) to that month."""
    t = Tables(spark, source_dir)
    y, m = _period(t, "establishment_records", year, month)
    py, pm = previous_month(y, m)
    es = t.typed("establishment_records").where(
        F.col("cnpj_basico").isNotNull() & F.col("cnpj_ordem").isNotNull() & F.col("cnpj_dv").isNotNull()
    )
    s_agree, s_val = _agreed(F.col("situacao_cadastral"))
    d_agree, d_val = _agreed(F.col("data_situacao_cadastral"))
    old = _month(es, py, pm).groupBy(*IDENTITY).agg(s_agree.alias("ok"), s_val.alias("old_status"))
    new = _month(es, y, m).groupBy(*IDENTITY).agg(
        s_agree.alias("ok"), s_val.alias("new_status"), F.when(d_agree, d_val).alias("new_date")
    )
    j = old.where("ok").drop("ok").join(new.where("ok").drop("ok"), list(IDENTITY))
    return j.where(~F.col("old_status").eqNullSafe(F.col("new_status"))).select(
        *IDENTITY,
        "old_status",
        "new_status",
        registration_status("new_status").alias("new_situacao"),
        "new_date",
    )


def new_establishments_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month (except the earliest) and state: establishments present that
    month and absent the calendar month before."""
    es = Tables(spark, source_dir).typed("establishment_records").where(
        F.col("cnpj_basico").isNotNull() & F.col("cnpj_ordem").isNotNull() & F.col("cnpj_dv").isNotNull()
    )
    present = es.groupBy(*IDENTITY, "year", "month").agg(F.min("uf").alias("uf"))
    ny, nm = _next_month(F.col("year"), F.col("month"))
    seen_before = present.select(*IDENTITY, ny.alias("year"), nm.alias("month"))
    first_ym = earliest_ym(es)
    new = present.join(seen_before, [*IDENTITY, "year", "month"], "left_anti")
    new = new.where(F.col("year") * 100 + F.col("month") > F.lit(first_ym))
    return new.groupBy("year", "month", "uf").agg(F.count(F.lit(1)).alias("new_establishments"))


def _code_descriptions(codes: DataFrame) -> DataFrame:
    """(codigo, year, month) -> smallest non-NULL description."""
    return codes.where(F.col("codigo").isNotNull()).groupBy("codigo", "year", "month").agg(
        F.min("descricao").alias("descricao")
    )


def establishments_by_municipality_status(
    spark: SparkSession, source_dir: str, year=None, month=None
) -> DataFrame:
    """One month's establishment rows per municipality code and decoded status,
    with the municipality's name that month."""
    t = Tables(spark, source_dir)
    y, m = _period(t, "establishment_records", year, month)
    es = _month(t.typed("establishment_records"), y, m)
    counts = es.groupBy("municipio", registration_status("situacao_cadastral").alias("situacao")).agg(
        F.count(F.lit(1)).alias("establishments")
    )
    names = _code_descriptions(_month(t.typed("municipality_codes"), y, m)).select(
        F.col("codigo"), F.col("descricao").alias("municipio_nome")
    )
    return counts.join(names, counts["municipio"] == names["codigo"], "left").select(
        "municipio", "municipio_nome", "situacao", "establishments"
    )


def code_description_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes added, removed or re-described between consecutive months, for
    each of the five code tables."""
    t = Tables(spark, source_dir)
    parts = []
    for table in CODE_TABLES:
        codes = t.typed(table)
        cur = _code_descriptions(codes)
        months = codes.select("year", "month").distinct()
        first_ym = earliest_ym(codes)
        ny, nm = _next_month(F.col("year"), F.col("month"))
        new = cur.select("codigo", "year", "month", F.col("descricao").alias("new_descricao"), F.lit(True).alias("is_new"))
        old = cur.select(
            "codigo", ny.alias("year"), nm.alias("month"), F.col("descricao").alias("old_descricao"),
            F.lit(True).alias("is_old"),
        )
        j = new.join(old, ["codigo", "year", "month"], "full_outer").join(months, ["year", "month"], "left_semi")
        j = j.where(F.col("year") * 100 + F.col("month") > F.lit(first_ym))
        change = (
            F.when(F.col("is_old").isNull(), F.lit("added"))
            .when(F.col("is_new").isNull(), F.lit("removed"))
            .when(~F.col("old_descricao").eqNullSafe(F.col("new_descricao")), F.lit("changed"))
        )
        parts.append(
            j.select(
                F.lit(table).alias("code_table"),
                "codigo",
                "year",
                "month",
                "old_descricao",
                "new_descricao",
                change.alias("change"),
            ).where(F.col("change").isNotNull())
        )
    return reduce(DataFrame.unionByName, parts)


def establishment_history(spark: SparkSession, source_dir: str, key=None) -> DataFrame:
    """Every month's records of one company's establishments, with decoded
    status (default key: the latest month's largest company)."""
    t = Tables(spark, source_dir)
    if key is None:
        y, m = _period(t, "establishment_records", None, None)
        key = heaviest_company(t.raw("establishment_records"), y, m)
    es = t.typed_key("establishment_records", "cnpj_basico", key)
    return es.select(
        full_identifier().alias("cnpj"),
        "year",
        "month",
        "situacao_cadastral",
        registration_status("situacao_cadastral").alias("situacao"),
        "data_situacao_cadastral",
    )


def latest_establishment_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per establishment from its latest month, flagging
    months that hold differing rows for it."""
    es = Tables(spark, source_dir).typed("establishment_records").where(
        F.col("cnpj_basico").isNotNull() & F.col("cnpj_ordem").isNotNull() & F.col("cnpj_dv").isNotNull()
    )
    distinct_rows = es.distinct()
    per_month = distinct_rows.groupBy(*IDENTITY, "year", "month").agg(
        (F.count(F.lit(1)) > 1).alias("conflict"),
        F.min("situacao_cadastral").alias("situacao_cadastral"),
        F.min("data_situacao_cadastral").alias("data_situacao_cadastral"),
        F.min("municipio").alias("municipio"),
    )
    ym = F.col("year") * 100 + F.col("month")
    latest = F.max(
        F.struct(
            ym.alias("ym"),
            F.col("year"),
            F.col("month"),
            F.col("situacao_cadastral"),
            F.col("data_situacao_cadastral"),
            F.col("municipio"),
            F.col("conflict"),
        )
    )
    earliest = F.min(F.struct(ym.alias("ym"), F.col("year"), F.col("month")))
    agg = per_month.groupBy(*IDENTITY).agg(
        latest.alias("l"), earliest.alias("f"), F.count(F.lit(1)).alias("months")
    )
    return agg.select(
        *IDENTITY,
        F.col("l.year").alias("year"),
        F.col("l.month").alias("month"),
        F.col("l.situacao_cadastral").alias("situacao_cadastral"),
        F.col("l.data_situacao_cadastral").alias("data_situacao_cadastral"),
        F.col("l.municipio").alias("municipio"),
        "months",
        F.col("f.year").alias("first_year"),
        F.col("f.month").alias("first_month"),
        F.col("l.conflict").alias("conflict"),
    )


def company_capital_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies whose declared capital differs from the calendar month before."""
    from cadastral.functions.cleaning import is_valid_decimal, lenient_capital, null_if_token

    raw = Tables(spark, source_dir).raw("company_records")
    value = null_if_token("capital_social_da_empresa")
    em = raw.select(
        null_if_token("cnpj_basico").alias("cnpj_basico"),
        "year",
        "month",
        lenient_capital("capital_social_da_empresa").alias("capital"),
        (value.isNotNull() & ~is_valid_decimal(value)).alias("bad"),
    ).where(F.col("cnpj_basico").isNotNull())
    agree, val = _agreed(F.col("capital"))
    per_month = (
        em.groupBy("cnpj_basico", "year", "month")
        .agg(agree.alias("ok"), val.alias("capital"), F.max(F.col("bad").cast("int")).alias("bad"))
        .where(F.col("ok") & (F.col("bad") == 0))
        .select("cnpj_basico", "year", "month", "capital")
    )
    ny, nm = _next_month(F.col("year"), F.col("month"))
    prev = per_month.select("cnpj_basico", ny.alias("year"), nm.alias("month"), F.col("capital").alias("old_capital"))
    j = per_month.join(prev, ["cnpj_basico", "year", "month"])
    return j.where(~F.col("old_capital").eqNullSafe(F.col("capital"))).select(
        "cnpj_basico", "year", "month", "old_capital", F.col("capital").alias("new_capital")
    )


def secondary_activity_explode(spark: SparkSession, source_dir: str, year=None, month=None) -> DataFrame:
    """One row per secondary activity code of each establishment row of a
    month, with its position in the list and that month's description."""
    t = Tables(spark, source_dir)
    y, m = _period(t, "establishment_records", year, month)
    es = _month(t.typed("establishment_records"), y, m).where(F.col("cnae_fiscal_secundario").isNotNull())
    pieces = es.select(
        *IDENTITY, F.posexplode(F.split(F.col("cnae_fiscal_secundario"), ",", -1)).alias("pos", "cnae")
    ).where(F.col("cnae") != "")
    names = _code_descriptions(_month(t.typed("activity_codes"), y, m)).select(
        F.col("codigo"), F.col("descricao")
    )
    return pieces.join(names, pieces["cnae"] == names["codigo"], "left").select(
        *IDENTITY, (F.col("pos") + 1).cast("int").alias("position"), "cnae", "descricao"
    )


def tax_regime_as_of(spark: SparkSession, source_dir: str, year=None, month=None, as_of=None) -> DataFrame:
    """Per company of a month's tax rows: whether the simplified-tax and the
    sole-trader elections were in force on a date (default: the month's last day)."""
    t = Tables(spark, source_dir)
    y, m = _period(t, "tax_elections", year, month)
    day = F.last_day(F.make_date(F.lit(y), F.lit(m), F.lit(1))) if as_of is None else F.lit(as_of).cast("date")
    si = _month(t.typed("tax_elections"), y, m).where(F.col("cnpj_basico").isNotNull())

    def in_force(opt: str, start: str, end: str) -> Column:
        c = (
            (F.col(opt) == "S")
            & F.col(start).isNotNull()
            & (F.col(start) <= day)
            & (F.col(end).isNull() | (F.col(end) > day))
        )
        return F.coalesce(c, F.lit(False))

    return si.groupBy("cnpj_basico").agg(
        F.bool_or(in_force("opcao_pelo_simples", "data_de_opcao_pelo_simples", "data_de_exclusao_do_simples")).alias(
            "simples_active"
        ),
        F.bool_or(in_force("opcao_pelo_mei", "data_de_opcao_pelo_mei", "data_de_exclusao_do_mei")).alias("mei_active"),
    )


def capital_by_size_and_legal_form(spark: SparkSession, source_dir: str, year=None, month=None) -> DataFrame:
    """One month's companies by decoded size and legal-form code: rows, rows
    with a valid capital and their total capital."""
    t = Tables(spark, source_dir)
    y, m = _period(t, "company_records", year, month)
    em = _month(t.typed("company_records", strict=False), y, m)
    groups = em.groupBy(company_size("porte_da_empresa").alias("porte"), "natureza_juridica").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count("capital_social_da_empresa").alias("with_capital"),
        F.coalesce(F.sum("capital_social_da_empresa"), F.lit(0.0)).alias("total_capital"),
    )
    names = _code_descriptions(_month(t.typed("legal_form_codes"), y, m)).select(
        F.col("codigo"), F.col("descricao").alias("legal_form")
    )
    return groups.join(names, groups["natureza_juridica"] == names["codigo"], "left").select(
        "porte", "natureza_juridica", "legal_form", "companies", "with_capital", "total_capital"
    )


# ---------------------------------------------------------------- reference SQL
# Portable SQL over the raw tables stating what each job returns for its
# default parameters (the latest month).

_EST = _q.typed_ctes("establishment_records")
_LATEST_EST = _q.latest_period_cte("establishment_records")
_LATEST_EM = _q.latest_period_cte("company_records")

COMPANY_SIZE_DECODE_SQL = f"""
WITH {_q.typed_ctes('company_records')}, {_LATEST_EM}
SELECT porte_da_empresa, {_q.decode_size('porte_da_empresa')} AS porte, count(*) AS companies
FROM t_company_records c, p WHERE c.year = p.y AND c.month = p.m GROUP BY porte_da_empresa
"""

REGISTRATION_STATUS_DECODE_SQL = f"""
WITH {_EST}, {_LATEST_EST}
SELECT situacao_cadastral, {_q.decode_status('situacao_cadastral')} AS situacao, count(*) AS establishments
FROM t_establishment_records e, p WHERE e.year = p.y AND e.month = p.m GROUP BY situacao_cadastral
"""

ESTABLISHMENT_CONTACT_FORMAT_SQL = f"""
WITH {_EST}, {_LATEST_EST}
SELECT concat(cnpj_basico, cnpj_ordem, cnpj_dv) AS cnpj,
       concat(logradouro, ' ', numero, ' ', complemento) AS endereco,
       concat(ddd_1, ' ', telefone_1) AS telefone
FROM t_establishment_records e, p WHERE e.year = p.y AND e.month = p.m
"""

HEAD_OFFICE_BRANCH_COUNTS_SQL = f"""
WITH {_EST}, {_LATEST_EST},
e AS (SELECT e.* FROM t_establishment_records e, p WHERE e.year = p.y AND e.month = p.m AND cnpj_basico IS NOT NULL),
est AS (SELECT cnpj_basico, cnpj_ordem, cnpj_dv,
          max(CASE WHEN identificador_matriz_filial = '1' THEN 1 ELSE 0 END) AS head,
          max(CASE WHEN situacao_cadastral = '02' THEN 1 ELSE 0 END) AS active
        FROM e GROUP BY cnpj_basico, cnpj_ordem, cnpj_dv)
SELECT est.cnpj_basico, count(*) AS establishments, CAST(sum(head) AS BIGINT) AS head_offices,
       CAST(sum(active) AS BIGINT) AS active,
       (SELECT count(DISTINCT municipio) FROM e WHERE e.cnpj_basico = est.cnpj_basico) AS municipalities
FROM est GROUP BY est.cnpj_basico
"""

CHECK_DIGIT_VALIDATION_SQL = f"""
WITH {_EST}, {_LATEST_EST},
ids AS (SELECT DISTINCT cnpj_basico, cnpj_ordem, cnpj_dv FROM t_establishment_records e, p
        WHERE e.year = p.y AND e.month = p.m),
f AS (SELECT *, coalesce(regexp_full_match(cnpj_basico, '[0-9]{{8}}') AND regexp_full_match(cnpj_ordem, '[0-9]{{4}}')
                 AND regexp_full_match(cnpj_dv, '[0-9]{{2}}'), false) AS ok FROM ids),
d1 AS (SELECT *, CASE WHEN ok THEN (
         SELECT CASE WHEN s % 11 < 2 THEN 0 ELSE 11 - s % 11 END FROM (
           SELECT sum(CAST(substr(cnpj_basico || cnpj_ordem, i, 1) AS INTEGER) * w) AS s
           FROM (SELECT unnest([1,2,3,4,5,6,7,8,9,10,11,12]) AS i, unnest([5,4,3,2,9,8,7,6,5,4,3,2]) AS w))) END AS dig1
       FROM f),
d2 AS (SELECT *, CASE WHEN ok THEN (
         SELECT CASE WHEN s % 11 < 2 THEN 0 ELSE 11 - s % 11 END FROM (
           SELECT sum(CAST(substr(cnpj_basico || cnpj_ordem || CAST(dig1 AS VARCHAR), i, 1) AS INTEGER) * w) AS s
           FROM (SELECT unnest([1,2,3,4,5,6,7,8,9,10,11,12,13]) AS i,
                        unnest([6,5,4,3,2,9,8,7,6,5,4,3,2]) AS w))) END AS dig2
       FROM d1)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv,
       CASE WHEN ok THEN CAST(dig1 AS VARCHAR) || CAST(dig2 AS VARCHAR) END AS expected_dv,
       CASE WHEN NOT ok THEN 'malformed' ELSE 'mismatch' END AS reason
FROM d2 WHERE NOT ok OR cnpj_dv <> CAST(dig1 AS VARCHAR) || CAST(dig2 AS VARCHAR)
"""

_AGREE = "(count(*) FILTER (WHERE {c} IS NULL) = count(*) OR (count(*) FILTER (WHERE {c} IS NULL) = 0 AND min({c}) = max({c})))"

ESTABLISHMENT_STATUS_CHANGES_SQL = f"""
WITH {_EST}, {_LATEST_EST},
pp AS (SELECT CASE WHEN m = 1 THEN y - 1 ELSE y END AS py, CASE WHEN m = 1 THEN 12 ELSE m - 1 END AS pm, y, m FROM p),
e AS (SELECT * FROM t_establishment_records WHERE cnpj_basico IS NOT NULL AND cnpj_ordem IS NOT NULL AND cnpj_dv IS NOT NULL),
o AS (SELECT cnpj_basico, cnpj_ordem, cnpj_dv, min(situacao_cadastral) AS old_status FROM e, pp
      WHERE e.year = pp.py AND e.month = pp.pm GROUP BY ALL HAVING {_AGREE.format(c='situacao_cadastral')}),
n AS (SELECT cnpj_basico, cnpj_ordem, cnpj_dv, min(situacao_cadastral) AS new_status,
        CASE WHEN {_AGREE.format(c='data_situacao_cadastral')} THEN min(data_situacao_cadastral) END AS new_date
      FROM e, pp WHERE e.year = pp.y AND e.month = pp.m GROUP BY ALL HAVING {_AGREE.format(c='situacao_cadastral')})
SELECT o.cnpj_basico, o.cnpj_ordem, o.cnpj_dv, old_status, new_status,
       {_q.decode_status('new_status')} AS new_situacao, new_date
FROM o JOIN n USING (cnpj_basico, cnpj_ordem, cnpj_dv) WHERE old_status IS DISTINCT FROM new_status
"""

NEW_ESTABLISHMENTS_BY_MONTH_SQL = f"""
WITH {_EST},
e AS (SELECT * FROM t_establishment_records WHERE cnpj_basico IS NOT NULL AND cnpj_ordem IS NOT NULL AND cnpj_dv IS NOT NULL),
pres AS (SELECT cnpj_basico, cnpj_ordem, cnpj_dv, year, month, min(uf) AS uf FROM e GROUP BY ALL),
first AS (SELECT min(year * 100 + month) AS f FROM e)
SELECT c.year, c.month, c.uf, count(*) AS new_establishments FROM pres c, first
WHERE c.year * 100 + c.month > first.f AND NOT EXISTS (
  SELECT 1 FROM pres b WHERE b.cnpj_basico = c.cnpj_basico AND b.cnpj_ordem = c.cnpj_ordem AND b.cnpj_dv = c.cnpj_dv
    AND b.year = CASE WHEN c.month = 1 THEN c.year - 1 ELSE c.year END
    AND b.month = CASE WHEN c.month = 1 THEN 12 ELSE c.month - 1 END)
GROUP BY c.year, c.month, c.uf
"""

ESTABLISHMENTS_BY_MUNICIPALITY_STATUS_SQL = f"""
WITH {_q.typed_ctes('establishment_records', 'municipality_codes')}, {_LATEST_EST},
names AS (SELECT codigo, min(descricao) AS municipio_nome FROM t_municipality_codes mu, p
          WHERE mu.year = p.y AND mu.month = p.m AND codigo IS NOT NULL GROUP BY codigo),
c AS (SELECT municipio, {_q.decode_status('situacao_cadastral')} AS situacao, count(*) AS establishments
      FROM t_establishment_records e, p WHERE e.year = p.y AND e.month = p.m GROUP BY ALL)
SELECT c.municipio, names.municipio_nome, c.situacao, c.establishments
FROM c LEFT JOIN names ON names.codigo = c.municipio
"""


def _code_changes_sql() -> str:
    parts = []
    for t in CODE_TABLES:
        parts.append(f"""
SELECT * FROM (
WITH {_q.typed_ctes(t)},
d AS (SELECT codigo, year, month, min(descricao) AS descricao FROM t_{t} WHERE codigo IS NOT NULL GROUP BY ALL),
months AS (SELECT DISTINCT year, month FROM t_{t}),
first AS (SELECT min(year * 100 + month) AS f FROM t_{t}),
prev AS (SELECT codigo, CASE WHEN month = 12 THEN year + 1 ELSE year END AS year,
           CASE WHEN month = 12 THEN 1 ELSE month + 1 END AS month, descricao FROM d),
j AS (SELECT coalesce(n.codigo, o.codigo) AS codigo, coalesce(n.year, o.year) AS year,
        coalesce(n.month, o.month) AS month, o.descricao AS old_descricao, n.descricao AS new_descricao,
        CASE WHEN o.codigo IS NULL THEN 'added' WHEN n.codigo IS NULL THEN 'removed'
             WHEN o.descricao IS DISTINCT FROM n.descricao THEN 'changed' END AS change
      FROM d n FULL OUTER JOIN prev o ON n.codigo = o.codigo AND n.year = o.year AND n.month = o.month)
SELECT '{t}' AS code_table, j.* FROM j, first
WHERE change IS NOT NULL AND j.year * 100 + j.month > first.f
  AND EXISTS (SELECT 1 FROM months WHERE months.year = j.year AND months.month = j.month))""")
    return "\nUNION ALL\n".join(parts)


CODE_DESCRIPTION_CHANGES_SQL = _code_changes_sql()

ESTABLISHMENT_HISTORY_SQL = f"""
WITH {_EST}, {_LATEST_EST},
k AS (SELECT cnpj_basico AS k FROM t_establishment_records e, p WHERE e.year = p.y AND e.month = p.m
      AND cnpj_basico IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT concat(cnpj_basico, cnpj_ordem, cnpj_dv) AS cnpj, year, month, situacao_cadastral,
       {_q.decode_status('situacao_cadastral')} AS situacao, data_situacao_cadastral
FROM t_establishment_records e, k WHERE e.cnpj_basico = k.k
"""

LATEST_ESTABLISHMENT_STATE_SQL = f"""
WITH {_EST},
e AS (SELECT DISTINCT * FROM t_establishment_records
      WHERE cnpj_basico IS NOT NULL AND cnpj_ordem IS NOT NULL AND cnpj_dv IS NOT NULL),
pm AS (SELECT cnpj_basico, cnpj_ordem, cnpj_dv, year, month, count(*) > 1 AS conflict,
         min(situacao_cadastral) AS situacao_cadastral, min(data_situacao_cadastral) AS data_situacao_cadastral,
         min(municipio) AS municipio FROM e GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv ORDER BY year DESC, month DESC) AS rk,
        count(*) OVER (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv) AS months,
        first_value(year) OVER (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv ORDER BY year, month) AS fy,
        first_value(month) OVER (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv ORDER BY year, month) AS fm FROM pm)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, year, month, situacao_cadastral, data_situacao_cadastral, municipio,
       months, fy AS first_year, fm AS first_month, conflict FROM r WHERE rk = 1
"""

COMPANY_CAPITAL_CHANGES_SQL = f"""
WITH c AS (SELECT {_q.null_if_token('cnpj_basico')} AS cnpj_basico, year, month,
             {_q.lenient_capital('capital_social_da_empresa')} AS capital,
             ({_q.null_if_token('capital_social_da_empresa')}) IS NOT NULL
               AND NOT {_q.valid_capital(_q.null_if_token('capital_social_da_empresa'))} AS bad
           FROM company_records),
pm AS (SELECT cnpj_basico, year, month, min(capital) AS capital FROM c WHERE cnpj_basico IS NOT NULL
       GROUP BY ALL HAVING {_AGREE.format(c='capital')} AND NOT bool_or(bad))
SELECT n.cnpj_basico, n.year, n.month, o.capital AS old_capital, n.capital AS new_capital
FROM pm n JOIN pm o ON o.cnpj_basico = n.cnpj_basico
  AND o.year = CASE WHEN n.month = 1 THEN n.year - 1 ELSE n.year END
  AND o.month = CASE WHEN n.month = 1 THEN 12 ELSE n.month - 1 END
WHERE o.capital IS DISTINCT FROM n.capital
"""

SECONDARY_ACTIVITY_EXPLODE_SQL = f"""
WITH {_q.typed_ctes('establishment_records', 'activity_codes')}, {_LATEST_EST},
names AS (SELECT codigo, min(descricao) AS descricao FROM t_activity_codes a, p
          WHERE a.year = p.y AND a.month = p.m AND codigo IS NOT NULL GROUP BY codigo),
pieces AS (SELECT cnpj_basico, cnpj_ordem, cnpj_dv,
             CAST(generate_subscripts(string_split(cnae_fiscal_secundario, ','), 1) AS INTEGER) AS position,
             unnest(string_split(cnae_fiscal_secundario, ',')) AS cnae
           FROM t_establishment_records e, p
           WHERE e.year = p.y AND e.month = p.m AND cnae_fiscal_secundario IS NOT NULL)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, position, cnae, names.descricao
FROM pieces LEFT JOIN names ON names.codigo = pieces.cnae WHERE cnae <> ''
"""

TAX_REGIME_AS_OF_SQL = f"""
WITH {_q.typed_ctes('tax_elections')}, {_q.latest_period_cte('tax_elections')},
d AS (SELECT y, m, last_day(make_date(y, m, 1)) AS day FROM p)
SELECT cnpj_basico,
  bool_or(coalesce(opcao_pelo_simples = 'S' AND data_de_opcao_pelo_simples IS NOT NULL AND data_de_opcao_pelo_simples <= d.day
          AND (data_de_exclusao_do_simples IS NULL OR data_de_exclusao_do_simples > d.day), false)) AS simples_active,
  bool_or(coalesce(opcao_pelo_mei = 'S' AND data_de_opcao_pelo_mei IS NOT NULL AND data_de_opcao_pelo_mei <= d.day
          AND (data_de_exclusao_do_mei IS NULL OR data_de_exclusao_do_mei > d.day), false)) AS mei_active
FROM t_tax_elections s, d WHERE s.year = d.y AND s.month = d.m AND cnpj_basico IS NOT NULL GROUP BY cnpj_basico
"""

CAPITAL_BY_SIZE_AND_LEGAL_FORM_SQL = f"""
WITH {_q.typed_ctes('company_records', 'legal_form_codes')}, {_LATEST_EM},
names AS (SELECT codigo, min(descricao) AS legal_form FROM t_legal_form_codes n, p
          WHERE n.year = p.y AND n.month = p.m AND codigo IS NOT NULL GROUP BY codigo),
g AS (SELECT {_q.decode_size('porte_da_empresa')} AS porte, natureza_juridica, count(*) AS companies,
        count(capital_social_da_empresa) AS with_capital, coalesce(sum(capital_social_da_empresa), 0.0) AS total_capital
      FROM t_company_records c, p WHERE c.year = p.y AND c.month = p.m GROUP BY ALL)
SELECT g.porte, g.natureza_juridica, names.legal_form, g.companies, g.with_capital, g.total_capital
FROM g LEFT JOIN names ON names.codigo = g.natureza_juridica
"""
