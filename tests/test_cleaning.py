import datetime as dt

from pyspark.sql import functions as F

from cadastral.functions import cleaning as C
from cadastral.functions.identifiers import expected_check_digits


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


def test_null_tokens(spark):
    for token in ["", "NA", "N/A", "NULL", "None", "nan", "#N/A", "<NA>", "null", "-nan"]:
        assert _one(spark, C.null_if_token, token) is None
    for kept in [" ", "na", "S/N", "0", "NA "]:
        assert _one(spark, C.null_if_token, kept) == kept


def test_lenient_dates(spark):
    assert _one(spark, C.lenient_date, "20240229") == dt.date(2024, 2, 29)
    for bad in ["20230230", "0", "00000000", "2023-01-31", "2023011", "00010101", "99991231", None]:
        assert _one(spark, C.lenient_date, bad) is None
    assert _one(spark, C.lenient_date, "16770922") == dt.date(1677, 9, 22)
    assert _one(spark, C.lenient_date, "22620412") is None


def test_decimal_comma(spark):
    assert _one(spark, C.strict_capital, "1000,50") == 1000.5
    assert _one(spark, C.strict_capital, "000000010000,00") == 10000.0
    assert _one(spark, C.strict_capital, "1.5") == 1.5
    assert _one(spark, C.strict_capital, "NA") is None
    assert _one(spark, C.lenient_capital, "1.000,50") is None
    assert _one(spark, C.lenient_capital, "abc") is None


def test_strict_capital_fails_the_job(spark):
    import pytest

    df = spark.createDataFrame([("10,00",), ("1.000,50",)], "v string")
    with pytest.raises(Exception):
        df.select(C.strict_capital("v")).collect()


def test_decodes_need_exact_codes(spark):
    assert _one(spark, C.company_size, "01") == "Micro empresa"
    assert _one(spark, C.company_size, "1") is None
    assert _one(spark, C.registration_status, "08") == "Baixada"
    assert _one(spark, C.registration_status, "2") is None


def test_concatenations_keep_literal_spaces(spark):
    df = spark.createDataFrame([(None, None, None)], "logradouro string, numero string, complemento string")
    assert df.select(C.address_line()).first()[0] == "  "
    df = spark.createDataFrame([("21", None)], "ddd_1 string, telefone_1 string")
    assert df.select(C.first_phone()).first()[0] == "21 "


def _brute_digits(twelve: str) -> str:
    def digit(s, weights):
        r = sum(int(c) * w for c, w in zip(s, weights)) % 11
        return 0 if r < 2 else 11 - r

    d1 = digit(twelve, [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])
    d2 = digit(twelve + str(d1), [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])
    return f"{d1}{d2}"


def test_check_digits_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    keys = [("".join(rnd.choice("0123456789") for _ in range(8)), "".join(rnd.choice("0123456789") for _ in range(4))) for _ in range(200)]
    keys.append(("11222333", "0001"))
    df = spark.createDataFrame(keys, "b string, o string").select("b", "o", expected_check_digits(F.col("b"), F.col("o")).alias("d"))
    for r in df.collect():
        assert r["d"] == _brute_digits(r["b"] + r["o"])
    assert _brute_digits("112223330001") == "81"
