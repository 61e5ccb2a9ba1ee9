"""Lookup semantics on hand-written rows (invented company data)."""

import datetime as dt
import os

from builders import write_source
from pyspark.sql import functions as F

from cadastral.plans import lookup as L

EMPRESA = {"cnpj_basico": "00000001", "razao_social": "AÇAÍ S/A", "natureza_juridica": "2062", "porte_da_empresa": "01"}
SIMPLES = {"cnpj_basico": "00000001", "opcao_pelo_simples": "S", "opcao_pelo_mei": "N"}
ESTAB = [
    {"cnpj_basico": "00000001", "cnpj_ordem": "0001", "cnpj_dv": "91", "situacao_cadastral": "02",
     "data_situacao_cadastral": "20200102", "logradouro": "FLORES", "numero": "10", "complemento": "SALA 2",
     "ddd_1": "11", "telefone_1": "55550000", "municipio": "7107", "cnae_fiscal_principal": "0111301"},
    {"cnpj_basico": "00000001", "cnpj_ordem": "0002", "cnpj_dv": "72", "situacao_cadastral": "07",
     "logradouro": "SOL", "complemento": "FUNDOS", "municipio": "9999"},
    {"cnpj_basico": "00000002", "cnpj_ordem": "0001", "cnpj_dv": "53", "situacao_cadastral": "08",
     "ddd_1": "21", "municipio": "7107", "cnae_fiscal_principal": "0111301"},
]


def _month(rows, year, month):
    return [dict(r, year=year, month=month) for r in rows]


def _source(spark, folder, months):
    tables = {
        "company_records": [], "tax_elections": [], "legal_form_codes": [], "municipality_codes": [],
        "activity_codes": [], "establishment_records": [],
    }
    for y, m in months:
        tables["company_records"] += _month([EMPRESA], y, m)
        tables["tax_elections"] += _month([SIMPLES], y, m)
        tables["legal_form_codes"] += _month([{"codigo": "2062", "descricao": "Limitada"}], y, m)
        tables["municipality_codes"] += _month([{"codigo": "7107", "descricao": "SÃO PAULO"}], y, m)
        tables["activity_codes"] += _month([{"codigo": "0111301", "descricao": "Arroz"}], y, m)
        tables["establishment_records"] += _month(ESTAB, y, m)
    return write_source(spark, folder, tables)


def test_single_snapshot_lookup(spark, scratch_dir):
    src = _source(spark, os.path.join(scratch_dir, "src"), [(2025, 9)])
    rows = {r["cnpj"]: r for r in L.lookup(spark, src, 2025, 9, "00000001").collect()}
    assert set(rows) == {"00000001000191", "00000001000272"}
    a, b = rows["00000001000191"], rows["00000001000272"]
    assert a["situacao"] == "Ativa" and a["data_situacao_cadastral"] == dt.date(2020, 1, 2)
    assert a["endereco"] == "FLORES 10 SALA 2" and a["telefone"] == "11 55550000"
    assert (a["municipio"], a["cnae"], a["base_cnpj"], a["porte"], a["descricao"]) == (
        "SÃO PAULO", "Arroz", "00000001", "Micro empresa", "Limitada")
    assert (a["opcao_pelo_simples"], a["opcao_pelo_mei"], a["num"]) == ("S", "N", 1)
    assert b["situacao"] is None and b["endereco"] == "SOL  FUNDOS" and b["telefone"] == " "
    assert b["municipio"] is None and b["num"] == 1
    c = L.lookup(spark, src, 2025, 9, "00000002").collect()
    assert len(c) == 1 and c[0]["endereco"] == "  " and c[0]["telefone"] == "21 " and c[0]["num"] is None
    assert c[0]["base_cnpj"] is None and c[0]["situacao"] == "Baixada"
    for args in [(2025, 9, "1"), (2025, 8, "00000001"), (None, 9, "00000001"), (2025, 9, None)]:
        empty = L.lookup(spark, src, *args)
        assert empty.count() == 0 and empty.columns == list(L.LOOKUP_COLUMNS)


def test_two_snapshots_fan_out(spark, scratch_dir):
    src = _source(spark, os.path.join(scratch_dir, "src"), [(2025, 8), (2025, 9)])
    rows = L.lookup(spark, src, 2025, 9, "00000001").collect()
    a = sorted(r["num"] for r in rows if r["cnpj"] == "00000001000191")
    b = sorted(r["num"] for r in rows if r["cnpj"] == "00000001000272")
    assert a == sorted(list(range(1, 9)) * 4)
    assert b == list(range(1, 9))
    c = L.lookup(spark, src, 2025, 9, "00000002").collect()
    assert len(c) == 4 and all(r["num"] is None for r in c)
    same = L.lookup(spark, src, 2025, 9, "00000001", same_snapshot=True).collect()
    assert sorted((r["cnpj"], r["num"]) for r in same) == [("00000001000191", 1), ("00000001000272", 1)]


def test_same_snapshot_equals_default_on_one_month(spark, scratch_dir):
    src = _source(spark, os.path.join(scratch_dir, "src"), [(2025, 9)])
    a = L.lookup(spark, src, 2025, 9, "00000001").collect()
    b = L.lookup(spark, src, 2025, 9, "00000001", same_snapshot=True).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_bulk_equals_union_of_single_lookups(spark, sf001):
    req = L.company_requests(spark, sf001)
    bulk = L.bulk_lookup(spark, sf001, req)
    keys = [r["cnpj_basico"] for r in req.collect()][:15]
    for k in keys:
        single = sorted(map(tuple, L.lookup(spark, sf001, 2025, 9, k).collect()))
        part = sorted(tuple(r)[3:] for r in bulk.where(bulk.cnpj_basico == k).collect())
        assert single == part


def test_sql_statement_binds_values(spark, sf001):
    L.register_views(spark, sf001)
    rows = L.run_statement(spark, L.LOOKUP_STATEMENT, [2025, 9, "1' OR '1'='1"]).collect()
    assert rows == []
    empty = L.run_statement(spark, L.LOOKUP_STATEMENT, [None, 9, "00000001"])
    assert empty.count() == 0 and len(empty.columns) == 17


def test_json_records_parse_back(spark, sf001):
    import json

    df = L.lookup_json_records(spark, sf001)
    records = json.loads(df.first()["json"])
    lookup_rows = L.establishment_lookup(spark, sf001).collect()
    assert len(records) == len(lookup_rows) and all(len(r) == 17 for r in records)
    for r in records:
        if r["data_situacao_cadastral"] is not None:
            assert r["data_situacao_cadastral"] % 86_400_000 == 0
    none = L.lookup_json_records(spark, sf001, 2025, 9, "no such key")
    assert none.first()["json"] == "[]"


def test_exports_hold_all_rows_in_little_space(spark, scratch_dir):
    """Each row of the lookup is written, but the files take a small part of the text's size."""
    import json

    src = _source(spark, os.path.join(scratch_dir, "src"), [(2025, m) for m in range(4, 10)])
    want = {k: sorted(map(str, L.lookup(spark, src, 2025, 9, k).toJSON().collect())) for k in ("00000001",)}
    for export, name in ((L.bulk_json_export, "arrays"), (L.lookup_json_lines_export, "lines")):
        out = os.path.join(scratch_dir, name)
        found = export(spark, src, output_dir=out).collect()
        assert {(r.year, r.month, r.cnpj_basico) for r in found} == {(2025, 9, "00000001")}
        records = [o for r in found for o in (json.loads(r.json) if name == "arrays" else [json.loads(r.json)])]
        assert len(records) == len(want["00000001"]) == 6**5 + 6**3
        assert sorted((o["cnpj"], o["num"]) for o in records) == sorted((o["cnpj"], o["num"]) for o in map(json.loads, want["00000001"]))
        written = sum(os.path.getsize(os.path.join(out, f)) for f in os.listdir(out))
        assert written * 10 < sum(len(r.json) for r in found)


def test_array_export_answers_requests_without_rows(spark, scratch_dir):
    src = write_source(spark, os.path.join(scratch_dir, "src"), {"company_records": [dict(EMPRESA, cnpj_basico='1","json":[')]})
    assert [tuple(r) for r in L.bulk_json_export(spark, src, 2025, 9).collect()] == [(2025, 9, '1","json":[', "[]")]


def test_plan_prunes_and_pushes_the_key(spark, sf001):
    plan = L.lookup(spark, sf001, 2025, 9, "00000008")._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    keyed = [s for s in scans if "establishment_records" in s or "company_records" in s or "tax_elections" in s]
    assert len(keyed) == 3
    assert all("EqualTo(cnpj_basico,00000008)" in s for s in keyed)
    est_scan = [s for s in keyed if "establishment_records" in s][0]
    assert "IsNotNull(year)" in est_scan and "IsNotNull(month)" in est_scan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_sql_lookup_equals_lookup(spark, scratch_dir):
    src = _source(spark, os.path.join(scratch_dir, "src"), [(2025, 8), (2025, 9)])
    for key in ("00000001", "00000002", "1' OR '1'='1", None):
        found = L.parameterized_sql_lookup(spark, src, 2025, 9, key)
        assert found.columns == list(L.LOOKUP_COLUMNS)
        assert sorted(map(str, found.collect())) == sorted(map(str, L.lookup(spark, src, 2025, 9, key).collect()))


def test_answers_of_one_company_come_from_many_tasks(spark, scratch_dir):
    branches = [dict(ESTAB[0], cnpj_ordem=f"{i:04}", year=2025, month=9) for i in range(1, 65)]
    tables = {"company_records": _month([EMPRESA], 2025, 9), "establishment_records": branches}
    src = write_source(spark, os.path.join(scratch_dir, "src"), tables)
    for answers in (L.bulk_establishment_lookup(spark, src), L.whole_month_lookup(spark, src)):
        sizes = answers.groupBy(F.spark_partition_id().alias("task")).count().collect()
        assert sum(r["count"] for r in sizes) == 64
        assert len(sizes) > 4 and max(r["count"] for r in sizes) < 32
