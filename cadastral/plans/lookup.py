"""Establishment lookups: single, bulk, whole-month and export forms.

Every form runs the same plan (cadastral.operators.lookup); they differ only
in how the establishments to enrich are chosen. By default the five other
tables are read over all months, as the registry service always did;
``same_snapshot=True`` restricts every join to the establishment's own month,
which avoids the cross-month fan-out on long histories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.catalog import CODE_TABLES, COMPANY_SIZE_LABELS, REGISTRATION_STATUS_LABELS
from cadastral.operators.lookup import (
    LOOKUP_COLUMNS,
    PROFILE_ORDER,
    enrich_establishments,
    enrich_groups,
    expand_groups,
    expand_groups_widely,
    expand_profile,
    profile_groups,
)
from cadastral.plans import sqltext as q
from cadastral.plans.params import heaviest_company, resolve_period
from cadastral.sinks.parquet import write_partitioned
from cadastral.sinks.json_records import group_objects, group_text, numbered_object, record_object
from cadastral.sources.store import StoredTables
from cadastral.sources.tables import Tables
from cadastral.workspace import run_folder, shared_root


class _Default:
    def __repr__(self) -> str:
        return "DEFAULT"


# Marks a parameter left to its data-derived default (latest month, heaviest
# company); None keeps its meaning of a NULL parameter.
DEFAULT = _Default()

# What a lookup request names.
REQUEST = ("year", "month", "cnpj_basico")
# What the rows of a group have in common.
GROUPED_COLUMNS = [c for c in LOOKUP_COLUMNS if c != "num"]

LOOKUP_TABLES = (
    "establishment_records",
    "municipality_codes",
    "activity_codes",
    "company_records",
    "tax_elections",
    "legal_form_codes",
)


def _params(t: Tables, year, month, key, want_key: bool = True):
    est_raw = t.raw("establishment_records")
    if year is DEFAULT or month is DEFAULT:
        y, m = resolve_period(est_raw, None, None)
        year = y if year is DEFAULT else year
        month = m if month is DEFAULT else month
    if want_key and key is DEFAULT:
        key = None if year is None or month is None else heaviest_company(est_raw, int(year), int(month))
    return year, month, key


def _inputs(t: Tables, same_snapshot: bool, period=None):
    """Typed lookup inputs; with a period and same_snapshot, pruned to it."""
    est = t.typed("establishment_records")
    mu = t.typed("municipality_codes")
    cn = t.typed("activity_codes")
    em = t.typed("company_records", strict=False)
    si = t.typed("tax_elections")
    na = t.typed("legal_form_codes")
    if same_snapshot and period is not None:
        y, m = period
        only = (F.col("year") == y) & (F.col("month") == m)
        mu, cn, em, si, na = (d.where(only) for d in (mu, cn, em, si, na))
    return est, mu, cn, em, si, na


def lookup(
    spark: SparkSession,
    source_dir: str,
    year,
    month,
    key,
    same_snapshot: bool = False,
) -> DataFrame:
    """Establishments of one company in one month, enriched (17 columns).

    A NULL parameter gives no rows with the full schema.
    """
    return answer(Tables(spark, source_dir), year, month, key, same_snapshot)


def _number(value) -> int | None:
    """The value as a whole number, or None if it is none."""
    try:
        return None if value is None else int(value)
    except ValueError:
        return None


def answer(t: Tables | StoredTables, year, month, key, same_snapshot: bool = False) -> DataFrame:
    """The lookup of one company over raw or stored tables; a year or month that is no number gives no rows."""
    return expand_groups(answer_groups(t, year, month, key, same_snapshot))


def answer_groups(t: Tables | StoredTables, year, month, key, same_snapshot: bool = False) -> DataFrame:
    """The rows of answer with their repeats still grouped, as enrich_groups gives them."""
    year, month = _number(year), _number(month)
    if year is None or month is None or key is None:
        est, mu, cn, em, si, na = _inputs(t, same_snapshot)
        est = est.where(F.lit(False))
        em, si = em.where(F.lit(False)), si.where(F.lit(False))
    else:
        _, mu, cn, em, si, na = _inputs(t, same_snapshot, (year, month))
        est = t.typed_key("establishment_records", "cnpj_basico", key, year=year, month=month)
        period = (year, month) if same_snapshot else (None, None)
        em = t.typed_key("company_records", "cnpj_basico", key, False, *period)
        si = t.typed_key("tax_elections", "cnpj_basico", key, True, *period)
    prof = profile_groups(em, si, na, same_snapshot)
    return enrich_groups(est, prof, mu, cn, same_snapshot, null_keys=False)


def establishment_lookup(
    spark: SparkSession, source_dir: str, year=DEFAULT, month=DEFAULT, key=DEFAULT
) -> DataFrame:
    """Flagship lookup: one company's establishments of one month, enriched with
    municipality, main activity, company name, size, legal form and tax regime.

    Other tables are read over all months. Left out, the period defaults to
    the latest month and the key to that month's largest company.
    """
    t = Tables(spark, source_dir)
    year, month, key = _params(t, year, month, key)
    return lookup(spark, source_dir, year, month, key, same_snapshot=False)


def establishment_lookup_same_snapshot(
    spark: SparkSession, source_dir: str, year=DEFAULT, month=DEFAULT, key=DEFAULT
) -> DataFrame:
    """The lookup with every enrichment taken from the establishment's month."""
    t = Tables(spark, source_dir)
    year, month, key = _params(t, year, month, key)
    return lookup(spark, source_dir, year, month, key, same_snapshot=True)


def snapshot_key_filter(
    spark: SparkSession, source_dir: str, year=DEFAULT, month=DEFAULT, key=DEFAULT
) -> DataFrame:
    """One company's typed establishment records of one month (the lookup's
    driving filter; exact key text, no padding)."""
    t = Tables(spark, source_dir)
    year, month, key = _params(t, year, month, key)
    if year is None or month is None or key is None:
        est = t.typed("establishment_records").where(F.lit(False))
    else:
        est = t.typed_key("establishment_records", "cnpj_basico", key, year=year, month=month)
    return est.select(
        "cnpj_basico",
        "cnpj_ordem",
        "cnpj_dv",
        "situacao_cadastral",
        "municipio",
        "cnae_fiscal_principal",
        "data_situacao_cadastral",
        "year",
        "month",
    )


def company_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every company row's profile over all months, numbered per company."""
    t = Tables(spark, source_dir)
    prof = profile_groups(
        t.typed("company_records", strict=False), t.typed("tax_elections"), t.typed("legal_form_codes")
    )
    return expand_profile(prof, "empresa_num").select(
        "base_cnpj",
        "razao_social",
        "porte",
        "descricao",
        "opcao_pelo_simples",
        "opcao_pelo_mei",
        F.col("empresa_num").cast("long"),
    )


def company_profile_same_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles with tax regime and legal form of the company row's own month,
    numbered per company and month."""
    t = Tables(spark, source_dir)
    prof = profile_groups(
        t.typed("company_records", strict=False),
        t.typed("tax_elections"),
        t.typed("legal_form_codes"),
        same_snapshot=True,
    )
    return expand_profile(prof, "empresa_num").select(
        "year",
        "month",
        "base_cnpj",
        "razao_social",
        "porte",
        "descricao",
        "opcao_pelo_simples",
        "opcao_pelo_mei",
        F.col("empresa_num").cast("long"),
    )


def bulk_lookup(
    spark: SparkSession, source_dir: str, requests: DataFrame, same_snapshot: bool = False
) -> DataFrame:
    """Answer a table of (year, month, cnpj_basico) requests at once.

    Each distinct request gets exactly the rows the single lookup gives,
    prefixed by the request. Requests are semi-joined into the establishment
    and company scans, so only requested companies are read into the joins.
    """
    return expand_groups_widely(bulk_groups(spark, source_dir, requests, same_snapshot))


def bulk_groups(spark: SparkSession, source_dir: str, requests: DataFrame, same_snapshot: bool = False) -> DataFrame:
    """The answers of bulk_lookup with their repeats still grouped, as enrich_groups gives them."""
    t = Tables(spark, source_dir)
    est, mu, cn, em, si, na = _inputs(t, same_snapshot)
    req = (
        requests.select(
            F.col("year").try_cast("int").alias("year"),
            F.col("month").try_cast("int").alias("month"),
            F.col("cnpj_basico").cast("string").alias("cnpj_basico"),
        )
        .where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("cnpj_basico").isNotNull())
        .distinct()
    )
    est = est.join(req, ["year", "month", "cnpj_basico"], "left_semi")
    keys = req.select("cnpj_basico").distinct()
    em = em.join(keys, "cnpj_basico", "left_semi")
    si = si.join(keys, "cnpj_basico", "left_semi")
    prof = profile_groups(em, si, na, same_snapshot)
    return enrich_groups(est, prof, mu, cn, same_snapshot, keep=REQUEST, null_keys=False)


def company_requests(spark: SparkSession, source_dir: str, year=DEFAULT, month=DEFAULT) -> DataFrame:
    """Requests for every company key of one month's company records."""
    t = Tables(spark, source_dir)
    em = t.typed("company_records", strict=False)
    year, month = resolve_period(em, None if year is DEFAULT else year, None if month is DEFAULT else month)
    return (
        em.where((F.col("year") == year) & (F.col("month") == month) & F.col("cnpj_basico").isNotNull())
        .select("year", "month", "cnpj_basico")
        .distinct()
    )


def bulk_establishment_lookup(
    spark: SparkSession, source_dir: str, year=DEFAULT, month=DEFAULT
) -> DataFrame:
    """Bulk lookup of every company of a month's company records (default: latest)."""
    return bulk_lookup(spark, source_dir, company_requests(spark, source_dir, year, month))


def whole_month_lookup(spark: SparkSession, source_dir: str, year=DEFAULT, month=DEFAULT) -> DataFrame:
    """The lookup answered for every company key of one month's establishments,
    with the registry's cross-month enrichment."""
    t = Tables(spark, source_dir)
    year, month, _ = _params(t, year, month, None, want_key=False)
    return answer_month(t, year, month)


def answer_month(t: Tables | StoredTables, year: int, month: int) -> DataFrame:
    """The lookups of all companies of one month over raw or stored tables."""
    est, mu, cn, em, si, na = _inputs(t, False)
    est = est.where(
        (F.col("year") == int(year)) & (F.col("month") == int(month)) & F.col("cnpj_basico").isNotNull()
    )
    prof = profile_groups(em, si, na, False)
    return expand_groups_widely(enrich_groups(est, prof, mu, cn, False, keep=REQUEST, null_keys=False))


def enriched_month(spark: SparkSession, source_dir: str, year: int, month: int) -> DataFrame:
    """Same-month enrichment of every establishment row of one month, NULL keys
    included (they match no company)."""
    t = Tables(spark, source_dir)
    est, mu, cn, em, si, na = _inputs(t, True, (year, month))
    est = est.where((F.col("year") == year) & (F.col("month") == month))
    prof = profile_groups(em, si, na, True)
    return enrich_establishments(est, prof, mu, cn, True, keep=("year", "month", "cnpj_basico"))


def whole_month_enriched_export(
    spark: SparkSession, source_dir: str, year=DEFAULT, month=DEFAULT, output_dir: str | None = None
) -> DataFrame:
    """Write one month's same-month enriched establishments as a table
    partitioned by year and month; rerunning replaces only that month.

    Returns the month as read back from the written table. Without an
    output_dir the table goes to a fresh folder of this run.
    """
    t = Tables(spark, source_dir)
    year, month, _ = _params(t, year, month, None, want_key=False)
    out = output_dir or run_folder(spark, "enriched_export")
    df = enriched_month(spark, source_dir, int(year), int(month))
    write_partitioned(df, out)
    return (
        spark.read.parquet(out)
        .where((F.col("year") == int(year)) & (F.col("month") == int(month)))
        .select("year", "month", "cnpj_basico", *LOOKUP_COLUMNS)
    )


def lookup_json_records(
    spark: SparkSession, source_dir: str, year=DEFAULT, month=DEFAULT, key=DEFAULT
) -> DataFrame:
    """One row whose json is the lookup's result as a JSON array of records."""
    t = Tables(spark, source_dir)
    groups = answer_groups(t, *_params(t, year, month, key))
    objects = groups.select(F.struct(*group_objects(groups, GROUPED_COLUMNS)).alias("group"))
    return objects.agg(F.collect_list("group").alias("groups")).select(group_text(F.lit("["), F.col("groups"), "]").alias("json"))


def bulk_json_export(
    spark: SparkSession,
    source_dir: str,
    year=DEFAULT,
    month=DEFAULT,
    output_dir: str | None = None,
) -> DataFrame:
    """One JSON array of records per lookup request, written as text lines.

    Requests are the month's company keys (default: latest month); requests
    without rows get ``[]``. Returns the (year, month, cnpj_basico, json) rows
    that were written. Each line is an object of year, month, cnpj_basico and json, the
    array itself; the files are compressed, as the records of a company are much alike.

    An array is one value, so a company's answer must stay below 2 GB and a task needs
    several times the largest one's size; lookup_json_lines_export has no such limit.
    """
    req = company_requests(spark, source_dir, year, month)
    groups = bulk_groups(spark, source_dir, req)
    objects = groups.select(*REQUEST, F.struct(*group_objects(groups, GROUPED_COLUMNS)).alias("group"))
    answers = objects.groupBy(*REQUEST).agg(F.collect_list("group").alias("groups"))
    # The texts are far larger than the groups they are made of, by whose size Spark would merge tasks.
    # The groups are kept, so that a long text is put together where it is needed and never parsed again.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_root(spark)
    answered = req.join(answers, list(REQUEST), "left").repartition(tasks).checkpoint()
    head = F.regexp_replace(F.to_json(F.struct(*REQUEST)), r"\}\z", ',"json":[')
    target = output_dir or run_folder(spark, "json_export")
    answered.select(group_text(head, F.col("groups"), "]}").alias("value")).write.mode("overwrite").text(target, compression="gzip")
    return answered.select(*REQUEST, group_text(F.lit("["), F.col("groups"), "]").alias("json"))


def lookup_json_lines_export(
    spark: SparkSession, source_dir: str, year=DEFAULT, month=DEFAULT, output_dir: str | None = None
) -> DataFrame:
    """The answers to a month's lookup requests as JSON lines, one object per result row.

    Every line names its request (year, month, cnpj_basico), so a company of any
    size is written by many tasks. The files are compressed, as the rows of an
    establishment differ little. Returns the lines as written, with their request.
    """
    groups = bulk_groups(spark, source_dir, company_requests(spark, source_dir, year, month))
    rows = expand_groups_widely(groups.select(*group_objects(groups, [*REQUEST, *GROUPED_COLUMNS])))
    target = output_dir or run_folder(spark, "json_lines")
    rows.select(numbered_object(F.col("object"), F.col("num")).alias("value")).write.text(target, compression="gzip")
    # The request ends where the next field begins; quotes within a text are escaped, so no key holds its name.
    head = F.concat(F.substring_index("value", ',"cnpj":', 1), F.lit("}"))
    request = F.from_json(head, "year int, month int, cnpj_basico string", {"maxStringLen": str(2**31 - 1)})
    return spark.read.text(target).select(request.alias("r"), F.col("value").alias("json")).select("r.*", "json")


def _label_map(labels: tuple[tuple[str, str], ...]) -> str:
    return "map(" + ", ".join(f"'{code}', '{label}'" for code, label in labels) + ")"


# Spark SQL statement of the lookup over the named views, with three bound
# positional parameters: year, month and key. Only the company asked for is
# grouped and numbered. Repeated matches travel through the joins as counts and
# become rows at the end.
LOOKUP_STATEMENT = f"""
WITH asked AS (
  SELECT * FROM estabelecimentos WHERE year = ? AND month = ? AND cnpj_basico = ?
),
places AS (SELECT codigo, descricao AS place, count(*) AS place_rows FROM municipios GROUP BY ALL),
activities AS (SELECT codigo, descricao AS activity, count(*) AS activity_rows FROM cnaes GROUP BY ALL),
forms AS (SELECT codigo, descricao, count(*) AS form_rows FROM naturezas GROUP BY ALL),
regimes AS (
  SELECT cnpj_basico, opcao_pelo_simples, opcao_pelo_mei, count(*) AS regime_rows FROM simples
  WHERE cnpj_basico IN (SELECT cnpj_basico FROM asked) GROUP BY ALL
),
profiles AS (
  SELECT empresas.cnpj_basico AS base_cnpj, razao_social, descricao, opcao_pelo_simples, opcao_pelo_mei,
         try_element_at({_label_map(COMPANY_SIZE_LABELS)}, porte_da_empresa) AS porte,
         sum(coalesce(regime_rows, 1) * coalesce(form_rows, 1)) AS profile_rows
  FROM empresas
  LEFT JOIN regimes ON regimes.cnpj_basico = empresas.cnpj_basico
  LEFT JOIN forms ON codigo = natureza_juridica
  WHERE empresas.cnpj_basico IN (SELECT cnpj_basico FROM asked)
  GROUP BY ALL
),
numbered AS (
  SELECT *, sum(profile_rows) OVER (
    PARTITION BY base_cnpj
    ORDER BY {", ".join(f"{c} NULLS LAST" for c in PROFILE_ORDER)}
    ROWS UNBOUNDED PRECEDING) AS last_num
  FROM profiles
)
SELECT concat_ws('', cnpj_basico, cnpj_ordem, cnpj_dv) AS cnpj,
       nome_fantasia,
       try_element_at({_label_map(REGISTRATION_STATUS_LABELS)}, situacao_cadastral) AS situacao,
       data_situacao_cadastral,
       concat_ws('', logradouro, ' ', numero, ' ', complemento) AS endereco,
       cep, uf,
       concat_ws('', ddd_1, ' ', telefone_1) AS telefone,
       place AS municipio, activity AS cnae,
       base_cnpj, razao_social, porte, descricao, opcao_pelo_simples, opcao_pelo_mei, num
FROM asked
LEFT JOIN numbered ON base_cnpj = cnpj_basico
LEFT JOIN places ON places.codigo = municipio
LEFT JOIN activities ON activities.codigo = cnae_fiscal_principal
LATERAL VIEW OUTER explode(sequence(last_num - profile_rows + 1, last_num)) AS num
LATERAL VIEW explode(sequence(1, coalesce(place_rows, 1) * coalesce(activity_rows, 1))) AS copy
"""

LOOKUP_VIEWS = {
    "estabelecimentos": "establishment_records",
    "municipios": "municipality_codes",
    "cnaes": "activity_codes",
    "empresas": "company_records",
    "simples": "tax_elections",
    "naturezas": "legal_form_codes",
    "socios": "partner_records",
    "qualificacoes": "partner_role_codes",
    "paises": "country_codes",
}


def register_views(spark: SparkSession, source_dir: str) -> None:
    """Expose the typed tables as the temp views the lookup statement names."""
    t = Tables(spark, source_dir)
    for view, table in LOOKUP_VIEWS.items():
        typed = t.typed if table in CODE_TABLES else t.typed_keyed
        typed(table, strict=False).createOrReplaceTempView(view)


def run_statement(spark: SparkSession, statement: str, params: list) -> DataFrame:
    """Run one SQL statement with positional parameters bound, never pasted."""
    return spark.sql(statement, args=list(params))


def parameterized_sql_lookup(
    spark: SparkSession, source_dir: str, year=DEFAULT, month=DEFAULT, key=DEFAULT
) -> DataFrame:
    """The lookup as a parameterized SQL statement over named views."""
    t = Tables(spark, source_dir)
    year, month, key = _params(t, year, month, key)
    register_views(spark, source_dir)
    args = [
        None if year is None else int(year),
        None if month is None else int(month),
        key,
    ]
    return run_statement(spark, LOOKUP_STATEMENT, args)


def _profile_rows_sql(period: str) -> str:
    """Reference SQL: WITH entries up to profile_rows, the numbered profile rows of
    every company. ``period`` is ", year, month" to match within a month, else empty."""
    return f"""
regimes AS (SELECT cnpj_basico{period}, opcao_pelo_simples, opcao_pelo_mei FROM t_tax_elections),
forms AS (SELECT codigo AS natureza_juridica{period}, descricao FROM t_legal_form_codes),
profiles AS (
  SELECT cnpj_basico{period}, razao_social, {q.decode_size('porte_da_empresa')} AS porte, descricao,
         opcao_pelo_simples, opcao_pelo_mei, count(*) AS repeats
  FROM t_company_records LEFT JOIN regimes USING (cnpj_basico{period}) LEFT JOIN forms USING (natureza_juridica{period})
  GROUP BY ALL
),
numbered AS (
  SELECT *, CAST(sum(repeats) OVER (PARTITION BY cnpj_basico{period}
    ORDER BY {", ".join(f"{c} NULLS LAST" for c in PROFILE_ORDER)} ROWS UNBOUNDED PRECEDING) AS BIGINT) AS last_num
  FROM profiles
),
profile_rows AS (
  SELECT cnpj_basico{period}, cnpj_basico AS base_cnpj, {", ".join(PROFILE_ORDER)},
         unnest(range(last_num - repeats + 1, last_num + 1)) AS num
  FROM numbered
)"""


def _lookup_reference_sql(requests: str, prefix: str, same_snapshot: bool = False, by_key: bool = True) -> str:
    """Reference SQL of the lookup family over the raw tables (DuckDB dialect).

    ``requests`` is a CTE body yielding (y, m, k); the result holds the lookup
    rows of each request, preceded by ``prefix`` columns. Without ``by_key``
    a request asks for its whole month.
    """
    period = ", year, month" if same_snapshot else ""
    return f"""
WITH {q.typed_ctes(*LOOKUP_TABLES)},
{q.latest_period_cte()},
req AS ({requests}),
places AS (SELECT codigo AS municipio{period}, descricao AS place FROM t_municipality_codes),
activities AS (SELECT codigo AS cnae_fiscal_principal{period}, descricao AS activity FROM t_activity_codes),
{_profile_rows_sql(period)},
asked AS (
  SELECT * FROM t_establishment_records
  WHERE ({"year, month, cnpj_basico" if by_key else "year, month"}) IN (SELECT {"(y, m, k)" if by_key else "(y, m)"} FROM req)
)
SELECT {prefix}
       concat(cnpj_basico, cnpj_ordem, cnpj_dv) AS cnpj, nome_fantasia,
       {q.decode_status('situacao_cadastral')} AS situacao, data_situacao_cadastral,
       concat(logradouro, ' ', numero, ' ', complemento) AS endereco, cep, uf,
       concat(ddd_1, ' ', telefone_1) AS telefone, place AS municipio, activity AS cnae,
       base_cnpj, {", ".join(PROFILE_ORDER)}, num
FROM asked
LEFT JOIN profile_rows USING (cnpj_basico{period})
LEFT JOIN places USING (municipio{period})
LEFT JOIN activities USING (cnae_fiscal_principal{period})
"""


_HEAVIEST_REQUEST = """
SELECT p.y, p.m, e.cnpj_basico AS k FROM t_establishment_records e, p
WHERE e.year = p.y AND e.month = p.m AND e.cnpj_basico IS NOT NULL
GROUP BY p.y, p.m, e.cnpj_basico ORDER BY count(*) DESC, e.cnpj_basico LIMIT 1
"""

_MONTH_KEYS_REQUEST = """
SELECT DISTINCT p.y, p.m, e.cnpj_basico AS k FROM t_establishment_records e, p
WHERE e.year = p.y AND e.month = p.m AND e.cnpj_basico IS NOT NULL
"""

_COMPANY_REQUESTS = """
SELECT DISTINCT c.year AS y, c.month AS m, c.cnpj_basico AS k
FROM t_company_records c, (SELECT CAST(max(year * 100 + month) // 100 AS INTEGER) AS y,
  CAST(max(year * 100 + month) % 100 AS INTEGER) AS m FROM company_records) cp
WHERE c.year = cp.y AND c.month = cp.m AND c.cnpj_basico IS NOT NULL
"""

# Reference SQL: the default single lookup (latest month, largest company).
ESTABLISHMENT_LOOKUP_SQL = _lookup_reference_sql(_HEAVIEST_REQUEST, "")
ESTABLISHMENT_LOOKUP_SAME_SNAPSHOT_SQL = _lookup_reference_sql(_HEAVIEST_REQUEST, "", same_snapshot=True)
# Reference SQL: every company key of the latest month's establishments.
WHOLE_MONTH_LOOKUP_SQL = _lookup_reference_sql(
    _MONTH_KEYS_REQUEST, "year, month, cnpj_basico,"
)
# Reference SQL: every company key of the latest month's company records.
BULK_ESTABLISHMENT_LOOKUP_SQL = _lookup_reference_sql(
    _COMPANY_REQUESTS, "year, month, cnpj_basico,"
)


def _row_multiplicity(t: Tables, same_snapshot: bool, period=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-key match counts of the three lookup joins (municipality, activity,
    profile): how many rows one establishment row turns into is their product
    (an unmatched join counts 1)."""
    est, mu, cn, em, si, na = _inputs(t, same_snapshot, period)
    per = list(("year", "month")) if same_snapshot else []
    mu_n = mu.where(F.col("codigo").isNotNull()).groupBy(F.col("codigo").alias("mu_code"), *per).agg(
        F.count(F.lit(1)).alias("mu_n")
    )
    cn_n = cn.where(F.col("codigo").isNotNull()).groupBy(F.col("codigo").alias("cn_code"), *per).agg(
        F.count(F.lit(1)).alias("cn_n")
    )
    prof = profile_groups(em, si, na, same_snapshot).where(F.col("base_cnpj").isNotNull())
    pr_n = prof.groupBy(F.col("base_cnpj").alias("pr_key"), *per).agg(F.sum("copies").alias("pr_n"))
    if same_snapshot:
        mu_n = mu_n.withColumnsRenamed({"year": "mu_year", "month": "mu_month"})
        cn_n = cn_n.withColumnsRenamed({"year": "cn_year", "month": "cn_month"})
        pr_n = pr_n.withColumnsRenamed({"year": "pr_year", "month": "pr_month"})
    return mu_n, cn_n, pr_n


def lookup_row_counts(est: DataFrame, t: Tables, same_snapshot: bool, period=None) -> DataFrame:
    """est with a ``lookup_rows`` column: how many rows the lookup returns for
    each establishment row, computed from per-key match counts instead of by
    building the fan-out."""
    mu_n, cn_n, pr_n = _row_multiplicity(t, same_snapshot, period)

    def cond(left, right, code, prefix):
        c = [left[code] == right[f"{prefix}_code" if prefix != "pr" else "pr_key"]]
        if same_snapshot:
            c += [left["year"] == right[f"{prefix}_year"], left["month"] == right[f"{prefix}_month"]]
        return c

    j = est.join(mu_n, cond(est, mu_n, "municipio", "mu"), "left")
    j = j.join(cn_n, cond(j, cn_n, "cnae_fiscal_principal", "cn"), "left")
    j = j.join(pr_n, cond(j, pr_n, "cnpj_basico", "pr"), "left")
    rows = F.coalesce("mu_n", F.lit(1)) * F.coalesce("cn_n", F.lit(1)) * F.coalesce("pr_n", F.lit(1))
    return j.select(*est.columns, rows.cast("long").alias("lookup_rows"))


def lookup_fanout_report(spark: SparkSession, source_dir: str, year=DEFAULT, month=DEFAULT) -> DataFrame:
    """For every establishment identity of a month: its rows, the rows the
    cross-month lookup returns for them and the rows the same-month lookup
    returns."""
    t = Tables(spark, source_dir)
    year, month, _ = _params(t, year, month, None, want_key=False)
    y, m = int(year), int(month)
    est = t.typed("establishment_records").where((F.col("year") == y) & (F.col("month") == m))
    est = est.select("cnpj_basico", "cnpj_ordem", "cnpj_dv", "municipio", "cnae_fiscal_principal", "year", "month")
    ident = ["cnpj_basico", "cnpj_ordem", "cnpj_dv"]
    ref = lookup_row_counts(est, t, False).groupBy(*ident).agg(
        F.count(F.lit(1)).alias("input_rows"), F.sum("lookup_rows").cast("long").alias("reference_rows")
    )
    same = lookup_row_counts(est, t, True, (y, m)).groupBy(*ident).agg(
        F.sum("lookup_rows").cast("long").alias("same_month_rows")
    )
    return ref.join(same, [ref[c].eqNullSafe(same[c]) for c in ident]).select(
        *[ref[c] for c in ident], "input_rows", "reference_rows", "same_month_rows"
    )


def orphan_establishments(spark: SparkSession, source_dir: str, year=DEFAULT, month=DEFAULT) -> DataFrame:
    """Company keys with establishments in a month but no company row that month."""
    t = Tables(spark, source_dir)
    year, month, _ = _params(t, year, month, None, want_key=False)
    only = (F.col("year") == int(year)) & (F.col("month") == int(month))
    est = t.typed("establishment_records").where(only & F.col("cnpj_basico").isNotNull())
    companies = t.typed("company_records", strict=False).where(only).select("cnpj_basico")
    return (
        est.join(companies, "cnpj_basico", "left_anti")
        .groupBy("cnpj_basico")
        .agg(
            F.count(F.lit(1)).alias("establishments"),
            F.count(F.when(F.col("identificador_matriz_filial") == "1", 1)).alias("head_offices"),
        )
    )


def validate_requests(spark: SparkSession, source_dir: str, requests: DataFrame) -> DataFrame:
    """Read raw-text lookup requests (year_text, month_text, key_text).

    valid: all three present and year and month plain decimal integers
    (leading zeros allowed, so '9' and '09' are the same month); rows: how
    many rows the lookup returns for the request, 0 when invalid. The key is
    used exactly as given (no padding).
    """
    t = Tables(spark, source_dir)
    req = requests.select("year_text", "month_text", "key_text").distinct()
    valid = F.coalesce(
        F.col("year_text").rlike(r"^[0-9]+\z") & F.col("month_text").rlike(r"^[0-9]+\z") & F.col("key_text").isNotNull(),
        F.lit(False),
    )
    req = req.select(
        "*",
        valid.alias("valid"),
        F.when(valid, F.col("year_text").try_cast("int")).alias("y"),
        F.when(valid, F.col("month_text").try_cast("int")).alias("m"),
    )
    asked = req.where("valid").select(F.col("y").alias("year"), F.col("m").alias("month"), F.col("key_text").alias("cnpj_basico")).distinct()
    est = t.typed("establishment_records").join(asked, ["year", "month", "cnpj_basico"], "left_semi")
    counted = lookup_row_counts(
        est.select("cnpj_basico", "municipio", "cnae_fiscal_principal", "year", "month"), t, False
    ).groupBy("year", "month", "cnpj_basico").agg(F.sum("lookup_rows").cast("long").alias("n"))
    j = req.join(
        counted,
        (req["y"] == counted["year"]) & (req["m"] == counted["month"]) & (req["key_text"] == counted["cnpj_basico"]),
        "left",
    )
    return j.select(
        "year_text", "month_text", "key_text", "valid", F.when(F.col("valid"), F.coalesce("n", F.lit(0))).otherwise(0).cast("long").alias("rows")
    )


# Reference SQL: orphan establishment keys of the latest month.
ORPHAN_ESTABLISHMENTS_SQL = f"""
WITH {q.typed_ctes('establishment_records', 'company_records')}, {q.latest_period_cte()}
SELECT e.cnpj_basico, count(*) AS establishments,
       count(*) FILTER (WHERE identificador_matriz_filial = '1') AS head_offices
FROM t_establishment_records e, p
WHERE e.year = p.y AND e.month = p.m AND e.cnpj_basico IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM t_company_records c WHERE c.year = p.y AND c.month = p.m AND c.cnpj_basico = e.cnpj_basico)
GROUP BY e.cnpj_basico
"""

# Reference SQL: lookup rows per establishment identity, by building both lookups.
LOOKUP_FANOUT_REPORT_SQL = f"""
WITH ref AS ({_lookup_reference_sql('SELECT p.y, p.m, NULL AS k FROM p', "cnpj_basico AS k_b, cnpj_ordem AS k_o, cnpj_dv AS k_d,", by_key=False)}),
same AS ({_lookup_reference_sql('SELECT p.y, p.m, NULL AS k FROM p', "cnpj_basico AS k_b, cnpj_ordem AS k_o, cnpj_dv AS k_d,", same_snapshot=True, by_key=False)}),
{q.typed_ctes('establishment_records')}, {q.latest_period_cte()},
ids AS (SELECT cnpj_basico, cnpj_ordem, cnpj_dv, count(*) AS input_rows FROM t_establishment_records e, p
        WHERE e.year = p.y AND e.month = p.m GROUP BY ALL),
r AS (SELECT k_b, k_o, k_d, count(*) AS n FROM ref GROUP BY ALL),
s AS (SELECT k_b, k_o, k_d, count(*) AS n FROM same GROUP BY ALL)
SELECT ids.cnpj_basico, ids.cnpj_ordem, ids.cnpj_dv, ids.input_rows,
       r.n AS reference_rows, s.n AS same_month_rows
FROM ids
LEFT JOIN r ON r.k_b IS NOT DISTINCT FROM ids.cnpj_basico AND r.k_o IS NOT DISTINCT FROM ids.cnpj_ordem
           AND r.k_d IS NOT DISTINCT FROM ids.cnpj_dv
LEFT JOIN s ON s.k_b IS NOT DISTINCT FROM ids.cnpj_basico AND s.k_o IS NOT DISTINCT FROM ids.cnpj_ordem
           AND s.k_d IS NOT DISTINCT FROM ids.cnpj_dv
"""


def _profile_reference_sql(period: str = "") -> str:
    return f"""
WITH {q.typed_ctes('company_records', 'tax_elections', 'legal_form_codes')},
{_profile_rows_sql(period)}
SELECT {period.lstrip(", ") + "," if period else ""} base_cnpj, {", ".join(PROFILE_ORDER)}, num AS empresa_num FROM profile_rows
"""


# Reference SQL of the two profile forms.
COMPANY_PROFILE_SQL = _profile_reference_sql()
COMPANY_PROFILE_SAME_SNAPSHOT_SQL = _profile_reference_sql(", year, month")

# Reference SQL: same-month enrichment of every establishment row of the latest month.
WHOLE_MONTH_ENRICHED_EXPORT_SQL = _lookup_reference_sql(
    "SELECT p.y, p.m, NULL AS k FROM p", "year, month, cnpj_basico,", same_snapshot=True, by_key=False
)
