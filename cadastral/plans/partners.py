"""Partner views: one company's partners, companies linked by shared people,
economic groups, and the people behind chains of companies.

A person is a partner row of kind '2' (natural person) with a masked id and
a name; two rows are the same person when the masked ids are equal and the
names match after trimming, collapsing white space and ignoring case (a
masked id alone is not unique to a person).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.functions.cleaning import normalized_name, null_if_token
from cadastral.operators.graph import connected_components, inherited
from cadastral.plans.params import resolve_period
from cadastral.plans import sqltext as _q
from cadastral.sources.tables import Tables


def _month(df: DataFrame, year: int, month: int) -> DataFrame:
    return df.where((F.col("year") == year) & (F.col("month") == month))


def person_memberships(partners: DataFrame) -> DataFrame:
    """Distinct (person, cnpj_basico) pairs of natural-person partner rows."""
    person = F.concat_ws("\u0001", F.col("cpf_cnpj_do_socio"), normalized_name("nome_do_socio"))
    return (
        partners.where(
            (F.col("identificador_socio") == "2")
            & F.col("cpf_cnpj_do_socio").isNotNull()
            & F.col("nome_do_socio").isNotNull()
            & F.col("cnpj_basico").isNotNull()
        )
        .select(person.alias("person"), "cnpj_basico")
        .distinct()
    )


def company_links(memberships: DataFrame) -> DataFrame:
    """(company_a, company_b, shared_people) for companies sharing a person.

    The output is a list of pairs, so a person in n companies yields
    n(n-1)/2 rows by definition, all of them formed in the task that holds the person.
    """
    a = memberships.select("person", F.col("cnpj_basico").alias("company_a"))
    b = memberships.select("person", F.col("cnpj_basico").alias("company_b"))
    pairs = a.join(b, "person").where(F.col("company_a") < F.col("company_b"))
    return pairs.groupBy("company_a", "company_b").agg(F.count(F.lit(1)).alias("shared_people"))


def partner_company_links(spark: SparkSession, source_dir: str, year=None, month=None) -> DataFrame:
    """Pairs of companies sharing at least one person as partner in a month."""
    t = Tables(spark, source_dir)
    y, m = resolve_period(t.raw("partner_records"), year, month)
    return company_links(person_memberships(_month(t.typed("partner_records"), y, m)))


def economic_groups(partners: DataFrame) -> DataFrame:
    """(cnpj_basico, group_id, group_size) for every company with a link.

    Links are shared persons and company partners (a kind '1' partner whose
    id is 14 digits owns a stake, linking to the company of its first 8
    digits). People enter the graph as nodes of their own instead of as all
    pairs of their companies, which keeps the graph linear in the input.
    Company nodes sort before person nodes, so a component's smallest node is
    its smallest company key.
    """
    members = person_memberships(partners)
    shared = members.groupBy("person").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    person_edges = members.join(shared.select("person"), "person").select(
        F.concat(F.lit("C"), F.col("cnpj_basico")).alias("src"), F.concat(F.lit("P"), F.col("person")).alias("dst")
    )
    owner = F.col("cpf_cnpj_do_socio")
    ownership = partners.where(
        (F.col("identificador_socio") == "1")
        & owner.rlike(r"^[0-9]{14}\z")
        & F.col("cnpj_basico").isNotNull()
        & (F.substring(owner, 1, 8) != F.col("cnpj_basico"))
    ).select(
        F.concat(F.lit("C"), F.col("cnpj_basico")).alias("src"),
        F.concat(F.lit("C"), F.substring(owner, 1, 8)).alias("dst"),
    )
    comps = connected_components(person_edges.unionByName(ownership))
    companies = comps.where(F.col("node").startswith("C")).select(
        F.expr("substring(node, 2)").alias("cnpj_basico"), F.expr("substring(component, 2)").alias("group_id")
    )
    sizes = companies.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return companies.join(sizes, "group_id").select("cnpj_basico", "group_id", "group_size")


def economic_group_components(spark: SparkSession, source_dir: str, year=None, month=None) -> DataFrame:
    """Economic groups of one month's companies (default: latest month)."""
    t = Tables(spark, source_dir)
    y, m = resolve_period(t.raw("partner_records"), year, month)
    return economic_groups(_month(t.typed("partner_records"), y, m))


def owners_of_all_levels(partners: DataFrame) -> DataFrame:
    """(cnpj_basico, cpf_cnpj_do_socio, person_name, levels) for every person behind a company.

    A person counts who is a partner of the company, or of a company that owns it through
    any number of others; ``levels`` is the smallest number of companies between.
    Companies may own each other in circles, or themselves.
    """
    spaced = F.regexp_replace("nome_do_socio", "[ \\t\\n\\x0B\\f\\r]+", " ")
    people = partners.where(
        "identificador_socio = '2' AND cpf_cnpj_do_socio IS NOT NULL AND nome_do_socio IS NOT NULL AND cnpj_basico IS NOT NULL"
    ).select(F.col("cnpj_basico").alias("node"), "cpf_cnpj_do_socio", F.upper(F.trim(spaced)).alias("person_name"))
    owners = partners.where(
        (F.col("identificador_socio") == "1") & F.col("cpf_cnpj_do_socio").rlike(r"^[0-9]{14}\z") & F.col("cnpj_basico").isNotNull()
    ).select(F.col("cnpj_basico").alias("src"), F.substring("cpf_cnpj_do_socio", 1, 8).alias("dst"))
    return inherited(people, owners).withColumnRenamed("node", "cnpj_basico")


def ultimate_owners(spark: SparkSession, source_dir: str, year=None, month=None) -> DataFrame:
    """The people behind one month's companies (default: latest month), directly or through other companies."""
    t = Tables(spark, source_dir)
    y, m = resolve_period(t.raw("partner_records"), year, month)
    return owners_of_all_levels(_month(t.typed("partner_records"), y, m))


def _heaviest_partner_company(t: Tables, y: int, m: int) -> str | None:
    row = (
        _month(t.raw("partner_records"), y, m)
        .select(null_if_token("cnpj_basico").alias("k"))
        .where(F.col("k").isNotNull())
        .groupBy("k")
        .count()
        .orderBy(F.col("count").desc(), F.col("k"))
        .first()
    )
    return None if row is None else row["k"]


class _Default:
    def __repr__(self) -> str:
        return "DEFAULT"


DEFAULT = _Default()


def partner_lookup(spark: SparkSession, source_dir: str, year=DEFAULT, month=DEFAULT, key=DEFAULT) -> DataFrame:
    """A company's partners in a month with role and country descriptions of
    that month. Defaults: the latest month and the company with most partner
    rows in it; a parameter that is None gives no rows."""
    t = Tables(spark, source_dir)
    if year is None or month is None:
        key = None
    period = [None if p is DEFAULT else p for p in (year, month)]
    y, m = resolve_period(t.raw("partner_records"), *period)
    if key is DEFAULT:
        key = _heaviest_partner_company(t, y, m)
    so = t.typed_key("partner_records", "cnpj_basico", key, year=y, month=m)
    roles = _month(t.typed("partner_role_codes"), y, m).select(
        F.col("codigo").alias("q_codigo"), F.col("descricao").alias("qualificacao")
    )
    countries = _month(t.typed("country_codes"), y, m).select(
        F.col("codigo").alias("p_codigo"), F.col("descricao").alias("pais_nome")
    )
    j = so.join(roles, so["qualificacao_do_socio"] == roles["q_codigo"], "left")
    j = j.join(countries, j["pais"] == countries["p_codigo"], "left")
    return j.select(
        "cnpj_basico",
        "identificador_socio",
        "nome_do_socio",
        "cpf_cnpj_do_socio",
        "qualificacao",
        "data_de_entrada_sociedade",
        "pais_nome",
        "faixa_etaria",
    )


# Reference SQL: company pairs sharing a person in the latest month.
PARTNER_COMPANY_LINKS_SQL = f"""
WITH {_q.typed_ctes('partner_records')}, {_q.latest_period_cte('partner_records')},
m AS (SELECT DISTINCT cpf_cnpj_do_socio || chr(1) || lower(trim(regexp_replace(nome_do_socio, '\\s+', ' ', 'g'))) AS person,
        cnpj_basico FROM t_partner_records s, p
      WHERE s.year = p.y AND s.month = p.m AND identificador_socio = '2' AND cpf_cnpj_do_socio IS NOT NULL
        AND nome_do_socio IS NOT NULL AND cnpj_basico IS NOT NULL)
SELECT a.cnpj_basico AS company_a, b.cnpj_basico AS company_b, count(*) AS shared_people
FROM m a JOIN m b ON a.person = b.person AND a.cnpj_basico < b.cnpj_basico GROUP BY 1, 2
"""
