"""Loading made-up dumps in shards and looking companies up in the store."""

import json
import os

import pytest
from builders import write_source
from test_archives import _archives, _zip

from cadastral.operators.ingest import ingest_archives
from cadastral.plans.lookup import lookup_json_lines_export


def _company(key: str, name: str) -> bytes:
    return f'"{key}";"{name}";"2062";"49";"10,00";"01";""\n'.encode("latin-1")


def _establishment(key: str) -> bytes:
    fields = [key, "0001", "91", "1", "LOJA", "02", "20200102", *[""] * 23]
    return (";".join(f'"{f}"' for f in fields[:28]) + "\n").encode("latin-1")


@pytest.fixture
def shards(spark):
    files = {
        "Empresas0": _company("00000001", "UM"),
        "Empresas3": _company("00000002", "DOIS"),
        "Estabelecimentos1": _establishment("00000001") + _establishment("00000002"),
    }
    return _archives(spark, [(f"landing/2025-11/{n}.zip", _zip([("D", d)])) for n, d in files.items()])


def test_an_unwritable_table_fails_alone(spark, scratch_dir, shards):
    store = os.path.join(scratch_dir, "store")
    os.makedirs(store)
    with open(os.path.join(store, "Empresas0"), "w") as fh:  # a file where the table's folder should be
        fh.write("x")
    statuses = {r["name"]: r["status"] for r in ingest_archives(spark, shards, store, default_names=()).collect()}
    assert statuses == {"Empresas0": "failed", "Empresas3": "loaded", "Estabelecimentos1": "loaded"}


def test_json_lines(spark, scratch_dir):
    source = write_source(
        spark,
        scratch_dir,
        {
            "company_records": [{"cnpj_basico": "00000001", "razao_social": "AÇAÍ"}, {"cnpj_basico": "00000002"}],
            "establishment_records": [{"cnpj_basico": "00000001", "cnpj_ordem": "0001", "data_situacao_cadastral": "20200102"}] * 2,
        },
    )
    rows = lookup_json_lines_export(spark, source).collect()
    assert [tuple(r)[:3] for r in rows] == [(2025, 9, "00000001")] * 2
    record = json.loads(rows[0]["json"])
    assert len(record) == 20 and record["razao_social"] == "AÇAÍ" and record["uf"] is None
    assert record["data_situacao_cadastral"] == 1577923200000
