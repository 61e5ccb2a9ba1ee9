"""Record versions, survival and ownership against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cadastral.operators.graph import inherited
from cadastral.operators.versions import versions
from cadastral.plans.histories import survival_by_cohort
from cadastral.plans.partners import owners_of_all_levels


def _ascending(row):
    return tuple((v is None, v or "") for v in row)


def test_versions_unfold_to_every_period(spark):
    draw = random.Random(5)
    #: Made up: values that differ in case, in spaces or by the column a NULL stands in.
    states = [("x", None), (None, "x"), ("X", None), ("x ", None), (None, None), ("", None)]
    rows = [(key, p, *draw.choice(states)) for key in "abcdefgh" for p in range(1, 9) for _ in range(draw.choice([0, 1, 1, 2]))]
    table = spark.createDataFrame([*rows, *rows[:10], (None, 1, "x", "x")], "key string, period int, one string, two string")
    found = versions(table, ["key"], "period", 8).collect()
    wanted = {}
    for key, period, *state in rows:
        wanted[key, period] = min(wanted.get((key, period), tuple(state)), tuple(state), key=_ascending)
    unfolded = [((r["key"], p), (r["one"], r["two"])) for r in found for p in range(r["valid_from"], r["valid_to"] + 1)]
    assert len(unfolded) == len(wanted) and dict(unfolded) == wanted
    ends = {(r["key"], r["valid_to"]): (r["one"], r["two"]) for r in found}
    for r in found:
        # A version is as long as it can be.
        assert ends.get((r["key"], r["valid_from"] - 1)) != (r["one"], r["two"])
        assert r["is_current"] == (r["valid_to"] == 8)


def test_versions_shuffle_full_rows_once(spark):
    table = spark.range(100).select(F.col("id").cast("string").alias("key"), F.lit(1).alias("period"), F.lit("x").alias("one"))
    found = versions(table, ["key"], "period", 1)
    found.collect()
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_inherited_takes_the_fewest_steps(spark):
    draw = random.Random(11)
    nodes = range(40)
    edges = [(draw.choice(nodes), draw.choice(nodes)) for _ in range(45)] + [(1, 1), (50, 51), (51, 52), (52, 50)]
    held = [(draw.choice(nodes), f"thing {i % 9}") for i in range(20)] + [(50, "in a circle"), (60, "alone"), (60, "alone")]
    wanted = {}
    for start in {*nodes, 50, 51, 52, 60}:
        frontier, seen, level = {start}, set(), 0
        while frontier:
            for node, thing in held:
                if node in frontier:
                    wanted.setdefault((start, thing), level)
            seen |= frontier
            frontier, level = {b for a, b in edges if a in frontier} - seen, level + 1
    found = inherited(spark.createDataFrame(held, "node int, thing string"), spark.createDataFrame(edges, "src int, dst int")).collect()
    assert len(found) == len(wanted) and {(r["node"], r["thing"]): r["levels"] for r in found} == wanted


def test_people_behind_companies(spark):
    #: Made-up partners: kind, id, name.
    rows = [
        ("11111111", "2", "***000001**", " Ana\t Lima "),
        ("11111111", "2", "***000001**", "ANA LIMA"),
        ("11111111", "2", None, "NO ID"),
        ("22222222", "1", "11111111000199", "FIRST"),
        ("33333333", "1", "22222222000199", "SECOND"),
        ("33333333", "1", "1111111100019", "A DIGIT SHORT"),
        ("11111111", "1", "33333333000199", "CIRCLE"),
        ("33333333", "2", "***000002**", "RUI"),
        (None, "2", "***000003**", "NO COMPANY"),
        ("44444444", "3", "", "FOREIGNER"),
    ]
    partners = spark.createDataFrame(rows, "cnpj_basico string, identificador_socio string, cpf_cnpj_do_socio string, nome_do_socio string")
    found = {(r["cnpj_basico"][0], r["person_name"]): r["levels"] for r in owners_of_all_levels(partners).collect()}
    assert found == {
        ("1", "ANA LIMA"): 0, ("2", "ANA LIMA"): 1, ("3", "ANA LIMA"): 2, ("3", "RUI"): 0, ("1", "RUI"): 1, ("2", "RUI"): 2,
    }


def test_survival_on_border_days(spark):
    day = dt.date
    #: Made-up establishments: status, status date, start.
    rows = [
        ("02", day(2024, 1, 1), day(2020, 2, 29)),
        ("08", day(2021, 2, 28), day(2020, 2, 29)),
        ("08", day(2021, 3, 1), day(2020, 2, 29)),
        ("08", None, day(2020, 2, 29)),
        (None, None, day(2020, 10, 1)),
        ("02", None, day(2024, 9, 30)),
        ("02", None, day(2024, 10, 1)),
        ("02", None, None),
    ]
    schema = (
        "cnpj_basico string, cnpj_ordem string, cnpj_dv string, cnae_fiscal_principal string, "
        "situacao_cadastral string, data_situacao_cadastral date, data_inicio_atividade date"
    )
    table = spark.createDataFrame([(str(i), "0001", "00", "4711301", *r) for i, r in enumerate(rows)], schema)
    found = {tuple(r)[1:5] for r in survival_by_cohort(table.union(table), F.lit("2025-09-30").cast("date")).collect()}
    # On 28 February 2021 the second one closes on its first anniversary; the third survives it by a day.
    assert found == {(2020, 1, 4, 3), (2020, 2, 4, 2), (2020, 3, 4, 2), (2020, 4, 4, 2), (2020, 5, 3, 1), (2024, 1, 1, 1)}
