"""What happened to establishments over time: their records' versions, their survival,
and how many opened and closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastral.catalog import dataset
from cadastral.operators.versions import versions
from cadastral.plans import sqltext as _q
from cadastral.plans.activity import IDENTITY
from cadastral.plans.params import resolve_period
from cadastral.sources.tables import Tables

#: Anniversaries at which survival is measured, in years.
AGES = range(1, 6)


def _identified() -> Column:
    return F.col("cnpj_basico").isNotNull() & F.col("cnpj_ordem").isNotNull() & F.col("cnpj_dv").isNotNull()


def establishment_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly dumps folded into one history: a row per span of months in which
    an establishment's record stayed the same.

    ``valid_from`` and ``valid_to`` are the first days of the span's first and last month. A month
    in which the establishment is missing ends the span; a month that the whole table
    lacks does not. Unfolded by month, the history gives back every monthly record once.
    """
    t = Tables(spark, source_dir)
    # As many rows as there are months, whatever the table's size.
    months = [tuple(r) for r in t.raw("establishment_records").select("year", "month").distinct().orderBy("year", "month").collect()]
    days = F.array(*[F.make_date(F.lit(y), F.lit(m), F.lit(1)) for y, m in months]).cast("array<date>")
    listed = F.array(*[F.lit(y * 100 + m) for y, m in months]).cast("array<int>")
    number = F.array_position(listed, (F.col("year") * 100 + F.col("month")).cast("int")).cast("int")
    rows = t.typed("establishment_records").withColumn("period", number).drop("year", "month")
    found = versions(rows, list(IDENTITY), "period", len(months))
    return found.withColumns({c: F.get(days, F.col(c) - 1) for c in ("valid_from", "valid_to")})


def survival_by_cohort(establishments: DataFrame, until: Column) -> DataFrame:
    """(division, start_year, age, opened, surviving, survival_rate) of the establishments
    that had their anniversary by the day ``until``.

    A cohort is still being observed: an establishment counts for an age only once it has
    reached it, so the youngest cohorts have fewer ages. One closed on an anniversary did not survive it.
    Its 29th of February is the 28th in common years. One that is closed on an unknown day is left out.
    """
    start, closed_on = F.col("data_inicio_atividade"), F.col("data_situacao_cadastral")
    closed = F.coalesce(F.col("situacao_cadastral") == "08", F.lit(False))
    rows = establishments.where(_identified() & start.isNotNull()).select(
        *IDENTITY, "cnae_fiscal_principal", "situacao_cadastral", "data_situacao_cadastral", "data_inicio_atividade"
    )
    counts = {}
    for age in AGES:
        anniversary = F.add_months(start, 12 * age)
        reached = anniversary <= until
        counts[f"opened{age}"] = F.count_if(reached)
        counts[f"surviving{age}"] = F.count_if(reached & (~closed | (closed_on > anniversary)))
    cohorts = (
        rows.distinct()
        .where(~closed | closed_on.isNotNull())
        .groupBy(F.substring("cnae_fiscal_principal", 1, 2).alias("division"), F.year(start).alias("start_year"))
        .agg(*[c.alias(name) for name, c in counts.items()])
    )
    ages = [F.struct(F.lit(a).alias("age"), F.col(f"opened{a}").alias("opened"), F.col(f"surviving{a}").alias("surviving")) for a in AGES]
    return (
        cohorts.select("division", "start_year", F.inline(F.array(*ages)))
        .where("opened > 0")
        .withColumn("survival_rate", F.col("surviving") / F.col("opened"))
    )


def establishment_survival_by_cohort(spark: SparkSession, source_dir: str, year=None, month=None) -> DataFrame:
    """Of the establishments opened in each year and line of business, the share still
    open one to five years later, as one month's dump tells (default: latest month)."""
    t = Tables(spark, source_dir)
    y, m = resolve_period(t.raw("establishment_records"), year, month)
    rows = t.typed("establishment_records").where((F.col("year") == y) & (F.col("month") == m))
    return survival_by_cohort(rows, F.last_day(F.make_date(F.lit(y), F.lit(m), F.lit(1))))


def demography_series(rows: DataFrame, last_month: Column) -> DataFrame:
    """Openings, closings and active establishments of every state and calendar month.

    ``rows`` are typed establishment records. A state's series runs from its first opening to
    ``last_month`` (a first day), months without events included. A record with a
    closing date before its opening closes in its opening month; a closed one without a
    date is left out.
    """
    start, closed = F.col("data_inicio_atividade"), F.coalesce(F.col("situacao_cadastral") == "08", F.lit(False))
    closed_on = F.when(closed, F.greatest("data_situacao_cadastral", start))
    events = F.array(
        F.struct(F.trunc(start, "MM").alias("period"), F.lit(1).alias("opening")),
        F.struct(F.trunc(closed_on, "MM").alias("period"), F.lit(0).alias("opening")),
    )
    months = (
        rows.where(_identified() & start.isNotNull())
        .select(*IDENTITY, "uf", "situacao_cadastral", "data_situacao_cadastral", start)
        .distinct()
        .where(~closed | F.col("data_situacao_cadastral").isNotNull())
        .select("uf", F.inline(events))
        .where(F.col("period") <= last_month)
        .groupBy("uf", "period")
        .agg(F.sum("opening").alias("opened"), F.sum(1 - F.col("opening")).alias("closed"))
    )
    # From here on, a state has at most one row for each calendar month.
    by_month = Window.partitionBy("uf").orderBy("period")
    until = F.coalesce(F.add_months(F.lead("period").over(by_month), -1), last_month)
    month = F.explode(F.sequence("first", "until", F.expr("interval 1 month"))).alias("period")
    eventful = F.col("period") == F.col("first")
    return (
        months.withColumns({"active": F.sum(F.col("opened") - F.col("closed")).over(by_month), "until": until})
        .withColumnRenamed("period", "first")
        .select("uf", month, "first", "opened", "closed", "active")
        .select("uf", "period", *[F.when(eventful, F.col(c)).otherwise(0).alias(c) for c in ("opened", "closed")], "active")
    )


def business_demography_series(spark: SparkSession, source_dir: str, year=None, month=None) -> DataFrame:
    """The monthly series of openings, closings and active establishments per state, up
    to one month's dump and as that dump tells it (default: latest month)."""
    t = Tables(spark, source_dir)
    y, m = resolve_period(t.raw("establishment_records"), year, month)
    rows = t.typed("establishment_records").where((F.col("year") == y) & (F.col("month") == m))
    return demography_series(rows, F.make_date(F.lit(y), F.lit(m), F.lit(1)))


_STATE = [c for c in dataset("establishment_records").column_names if c not in IDENTITY]

# Reference SQL: runs of months with an equal record, as islands in the numbered months.
ESTABLISHMENT_VERSION_HISTORY_SQL = f"""
WITH {_q.typed_ctes('establishment_records')},
months AS (SELECT year, month, row_number() OVER (ORDER BY year, month) AS period
           FROM (SELECT DISTINCT year, month FROM establishment_records)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {', '.join(IDENTITY)}, period
             ORDER BY {', '.join(f'{c} ASC NULLS LAST' for c in _STATE)}) AS choice
           FROM t_establishment_records JOIN months USING (year, month)
           WHERE {' AND '.join(f'{c} IS NOT NULL' for c in IDENTITY)}),
states AS (SELECT *, {{{', '.join(f"'{c}': {c}" for c in _STATE)}}} AS state FROM ranked WHERE choice = 1),
marked AS (SELECT *, CASE WHEN lag(period) OVER w = period - 1 AND lag(state) OVER w IS NOT DISTINCT FROM state
             THEN 0 ELSE 1 END AS opens
           FROM states WINDOW w AS (PARTITION BY {', '.join(IDENTITY)} ORDER BY period)),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY {', '.join(IDENTITY)} ORDER BY period) AS run FROM marked)
SELECT {', '.join(IDENTITY)}, min(make_date(year, month, 1)) AS valid_from, max(make_date(year, month, 1)) AS valid_to,
       max(period) = (SELECT max(period) FROM months) AS is_current, {', '.join(f'arg_min(state, period).{c} AS {c}' for c in _STATE)}
FROM runs GROUP BY {', '.join(IDENTITY)}, run
"""

# Reference SQL: one row per establishment and age, then counted.
ESTABLISHMENT_SURVIVAL_BY_COHORT_SQL = f"""
WITH {_q.typed_ctes('establishment_records')}, {_q.latest_period_cte()},
rows AS (SELECT DISTINCT {', '.join(IDENTITY)}, cnae_fiscal_principal, situacao_cadastral AS status,
           data_situacao_cadastral AS closed_on, data_inicio_atividade AS start
         FROM t_establishment_records s, p WHERE s.year = p.y AND s.month = p.m AND data_inicio_atividade IS NOT NULL
           AND {' AND '.join(f'{c} IS NOT NULL' for c in IDENTITY)}),
aged AS (SELECT *, CAST(start + to_months(12 * age) AS DATE) AS anniversary
         FROM rows, (SELECT CAST(unnest(range(1, 6)) AS INTEGER) AS age)
         WHERE status IS DISTINCT FROM '08' OR closed_on IS NOT NULL)
SELECT substr(cnae_fiscal_principal, 1, 2) AS division, CAST(year(start) AS INTEGER) AS start_year, age, count(*) AS opened,
       count(*) FILTER (status IS DISTINCT FROM '08' OR closed_on > anniversary) AS surviving,
       count(*) FILTER (status IS DISTINCT FROM '08' OR closed_on > anniversary) / count(*) AS survival_rate
FROM aged, p WHERE anniversary <= last_day(make_date(p.y, p.m, 1)) GROUP BY 1, 2, 3
"""

# Reference SQL: every month of a state's calendar is compared with all its establishments.
BUSINESS_DEMOGRAPHY_SERIES_SQL = f"""
WITH {_q.typed_ctes('establishment_records')}, {_q.latest_period_cte()},
rows AS (SELECT DISTINCT {', '.join(IDENTITY)}, uf, situacao_cadastral AS status, data_situacao_cadastral AS closed_on, data_inicio_atividade AS start
         FROM t_establishment_records s, p WHERE s.year = p.y AND s.month = p.m AND data_inicio_atividade IS NOT NULL
           AND {' AND '.join(f'{c} IS NOT NULL' for c in IDENTITY)}),
spans AS (SELECT uf, CAST(date_trunc('month', start) AS DATE) AS opens,
            CASE WHEN status = '08' THEN CAST(date_trunc('month', greatest(closed_on, start)) AS DATE) END AS closes, count(*) AS n
          FROM rows WHERE status IS DISTINCT FROM '08' OR closed_on IS NOT NULL GROUP BY ALL),
calendar AS (SELECT uf, CAST(unnest(generate_series(min(opens), make_date(any_value(y), any_value(m), 1), INTERVAL 1 MONTH)) AS DATE) AS period
             FROM spans, p GROUP BY uf)
SELECT c.uf, period, CAST(coalesce(sum(n) FILTER (opens = period), 0) AS BIGINT) AS opened,
       CAST(coalesce(sum(n) FILTER (closes = period), 0) AS BIGINT) AS closed,
       CAST(coalesce(sum(n) FILTER (opens <= period AND (closes IS NULL OR closes > period)), 0) AS BIGINT) AS active
FROM calendar c JOIN spans s ON c.uf IS NOT DISTINCT FROM s.uf GROUP BY 1, 2
"""
