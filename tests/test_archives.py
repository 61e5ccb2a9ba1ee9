"""Archive scans, the monthly load and the landing stream on made-up dumps."""

import io
import os
import re
import zipfile

import pytest

from cadastral.operators.ingest import ingest_archives

# Invented dump text covering the dialect: quoted ';', doubled quotes, a
# literal backslash, a newline inside quotes, blank lines and a trailing ';'.
TRICKY = (
    '"0001";"SÃO; JOÃO"\n'
    '"0002";"A ""B"" C"\n'
    '\n'
    '"0003";"FIM\\"\n'
    '"0004";"LINHA\nDUAS"\n'
    '"0005";"X";\n'
    '"0006"\n'
).encode("latin-1")


def _zip(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def _archives(spark, rows):
    return spark.createDataFrame(rows, "path string, content binary")


def _month_archives(spark, month="10", capital="1500,50", surplus=False, broken=False):
    cnaes = '"0111301";"Arroz"\n"0111302";"Milho";\n'.encode("latin-1")
    empresas = f'"00000001";"ACME S/A";"2062";"49";"{capital}";"01";""\n'.encode("latin-1")
    if surplus:
        empresas += b'"00000002";"B";"2062";"49";"10,00";"01";"";"EXTRA"\n'
    rows = [
        (f"landing/2025-{month}/Cnaes.zip", _zip([("C", cnaes)])),
        (f"landing/2025-{month}/Empresas0.zip", _zip([("E", empresas)])),
    ]
    if broken:
        rows.append((f"landing/2025-{month}/Paises.zip", b"PK\x03\x04broken"))
    return _archives(spark, rows)


def _status(df):
    return {r["name"]: (r["status"], r["rows"]) for r in df.collect()}


def test_monthly_load_skips_loaded_and_isolates_failures(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    first = _status(ingest_archives(spark, _month_archives(spark, broken=True), store, months=[(2025, 10)]))
    assert first["Cnaes"] == ("loaded", 2) and first["Empresas0"] == ("loaded", 1)
    assert first["Paises"] == ("failed", None)
    assert first["Socios0"] == ("missing", None)
    stored = spark.read.parquet(os.path.join(store, "Empresas0")).collect()
    assert stored[0]["capital_social_da_empresa"] == 1500.5 and stored[0]["month"] == 10
    files_before = sorted(os.listdir(os.path.join(store, "Cnaes", "year=2025", "month=10")))
    second = _status(ingest_archives(spark, _month_archives(spark, broken=True), store, months=[(2025, 10)]))
    assert second["Cnaes"] == ("skipped", None) and second["Paises"] == ("failed", None)
    assert sorted(os.listdir(os.path.join(store, "Cnaes", "year=2025", "month=10"))) == files_before
    assert not os.path.exists(os.path.join(store, "Paises"))


@pytest.mark.parametrize("capital,surplus", [("1.000,50", False), ("10,00", True)])
def test_bad_records_fail_the_archive(spark, scratch_dir, capital, surplus):
    store = os.path.join(scratch_dir, "store")
    st = _status(ingest_archives(spark, _month_archives(spark, capital=capital, surplus=surplus), store))
    assert st["Empresas0"] == ("failed", None) and st["Cnaes"] == ("loaded", 2)
    assert not os.path.exists(os.path.join(store, "Empresas0"))


def test_second_month_leaves_first_untouched_and_padded_month_is_one(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    ingest_archives(spark, _month_archives(spark, "09"), store).collect()
    ingest_archives(spark, _month_archives(spark, "10"), store).collect()
    months = sorted((r["year"], r["month"]) for r in spark.read.parquet(os.path.join(store, "Cnaes")).select("year", "month").distinct().collect())
    assert months == [(2025, 9), (2025, 10)]
    assert os.path.isdir(os.path.join(store, "Cnaes", "year=2025", "month=9"))


def test_empty_partition_folder_is_not_loaded(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    os.makedirs(os.path.join(store, "Cnaes", "year=2025", "month=10"))
    st = _status(ingest_archives(spark, _month_archives(spark), store, months=[(2025, 10)]))
    assert st["Cnaes"] == ("loaded", 2)


def test_landing_stream_loads_each_archive_once(spark, scratch_dir):
    from cadastral.streaming.landing import load_landing

    landing = os.path.join(scratch_dir, "landing")

    def land(month, name, data):
        folder = os.path.join(landing, f"2025-{month}")
        os.makedirs(folder, exist_ok=True)
        tmp = os.path.join(folder, f".{name}.tmp")
        with open(tmp, "wb") as fh:
            fh.write(data)
        os.replace(tmp, os.path.join(folder, f"{name}.zip"))

    land("10", "Cnaes", _zip([("C", b'"1";"A"\n')]))
    land("10", "Paises", b"PK\x03\x04broken")
    work = os.path.join(scratch_dir, "stream")
    args = (landing, f"{work}/store", f"{work}/ckpt", f"{work}/status")
    first = _status(load_landing(spark, *args))
    assert first == {"Cnaes": ("loaded", 1), "Paises": ("failed", None)}
    # A late month with an old file time lands after the first run.
    land("06", "Cnaes", _zip([("C", b'"1";"A"\n"2";"B"\n')]))
    os.utime(os.path.join(landing, "2025-06", "Cnaes.zip"), (1_500_000_000, 1_500_000_000))
    second = load_landing(spark, *args).collect()
    assert {(r["path"].split("landing/")[-1], r["status"], r["rows"]) for r in second} >= {("2025-06/Cnaes.zip", "loaded", 2)}
    third = load_landing(spark, *args).collect()
    assert sorted(map(tuple, third)) == sorted(map(tuple, second))
    # The broken archive is replaced at its path, and a loaded one by a longer one.
    land("10", "Paises", _zip([("P", b'"105";"BRASIL"\n')]))
    land("10", "Cnaes", _zip([("C", b'"1";"A"\n"2";"B"\n"3";"C"\n')]))
    fourth = load_landing(spark, *args).where("month = 10")
    assert _status(fourth) == {"Cnaes": ("loaded", 3), "Paises": ("loaded", 1)}
    assert spark.read.parquet(f"{work}/store/Cnaes").where("month = 10").count() == 3
