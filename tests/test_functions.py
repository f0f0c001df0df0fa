"""Column functions on hand-made texts, odd ones included."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from fleetcost.functions import (
    age_bucket,
    base_year,
    billing_year,
    brand_model,
    month_key,
    normalize_equipment_type,
    normalize_plate,
    parse_brl,
    round_half_even_1,
    to_decimal,
    to_double,
    vehicle_age,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def mapped(spark, values, fn, dtype="string"):
    rows = one_col(spark, values, dtype).select("x", fn(F.col("x")).alias("y")).collect()
    return {r["x"]: r["y"] for r in rows}


def test_normalize_plate(spark):
    got = mapped(spark, [" abc1d23 ", "abc-1234", "Total", None, " x y　", "\tq\n"], normalize_plate)
    assert got == {" abc1d23 ": "ABC1D23", "abc-1234": "ABC-1234", "Total": "TOTAL", None: "NAN",
                   " x y　": "X Y", "\tq\n": "Q"}


def test_normalize_equipment_type(spark):
    got = mapped(spark, ["cavalo mecânico", " cav. mec ", "Carreta", "semi-reboque", "truck", None, "", "nan",
                         "None", "Escavadeira"], normalize_equipment_type)
    assert got == {"cavalo mecânico": "CAVALO", " cav. mec ": "CAVALO", "Carreta": "CARRETA",
                   "semi-reboque": "CARRETA", "truck": "TRUCK", None: "DESCONHECIDO", "": "DESCONHECIDO",
                   "nan": "DESCONHECIDO", "None": "DESCONHECIDO", "Escavadeira": "CAVALO"}


def test_numeric_texts(spark):
    texts = ["1e3", " 728.31 ", "5.", ".5", "-1", "+3", "NaN", "1d", "x", "NA", "R$ 250.000,00", "424,35",
             "s/ info", "", None, "Infinity", "2019.0"]
    dec = mapped(spark, texts, to_decimal)
    dbl = mapped(spark, texts, to_double)
    assert dec["1e3"] == Decimal("1000") and dec[" 728.31 "] == Decimal("728.31")
    assert dec["5."] == Decimal(5) and dec[".5"] == Decimal("0.5") and dec["-1"] == Decimal(-1)
    assert dec["+3"] == Decimal(3) and dbl["2019.0"] == 2019.0
    for bad in ["NaN", "1d", "x", "NA", "R$ 250.000,00", "424,35", "s/ info", "", None, "Infinity"]:
        assert dec[bad] is None and dbl[bad] is None, bad


def test_parse_brl(spark):
    got = mapped(spark, ["R$ 1.234,56", "1,5", "300.000", "1,234.56", "250000.0", "1.234.567", "abc", "-", "  ",
                         "R$ 150.000,00", "95,50"], parse_brl)
    assert got["R$ 1.234,56"] == Decimal("1234.56")
    assert got["1,5"] == Decimal("1.5")
    assert got["300.000"] == Decimal("300")
    assert got["1,234.56"] == Decimal("1.23456")
    assert got["250000.0"] == Decimal("250000")
    assert got["R$ 150.000,00"] == Decimal("150000") and got["95,50"] == Decimal("95.5")
    for bad in ["1.234.567", "abc", "-", "  "]:
        assert got[bad] is None


def test_month_key(spark):
    decomposed = "Marc\u0327o/2025"  # the cedilla written as a combining mark
    df = one_col(spark, ["Março/2025", "março/2025", "Maio/25", "2025-03", "1/2/2025", " Abril / 2024 ",
                         decomposed, "TOTAL GERAL", "Junho/+2024"])
    rows = df.select("x", month_key("x").alias("k")).collect()
    got = {r["x"]: (r["k"]["year"], r["k"]["month_no"]) for r in rows}
    assert got["Março/2025"] == (2025, 3)
    assert got["março/2025"] == (2025, 0)
    assert got["Maio/25"] == (25, 5)
    assert got["2025-03"] == (9999, 0)
    assert got["1/2/2025"] == (9999, 0)
    assert got[" Abril / 2024 "] == (2024, 4)
    assert got[decomposed] == (2025, 0)
    assert got["TOTAL GERAL"] == (9999, 0)
    assert got["Junho/+2024"] == (2024, 6)


def test_billing_year(spark):
    got = mapped(spark, ["Março/2025", "1/2/2025", "Maio/25", " Abril/2024 ", "Abril/2024 ", "2025"], billing_year)
    assert got == {"Março/2025": "2025", "1/2/2025": "2025", "Maio/25": None, " Abril/2024 ": None,
                   "Abril/2024 ": None, "2025": None}


def test_age_and_bucket(spark):
    df = spark.createDataFrame(
        [(2026.0, 2025.0), (0.0, 2025.0), (None, 1945.0), (None, 1944.0), (2026.0, None), (0.0, 0.0), (None, None)],
        "model_year double, manuf_year double")
    rows = df.select(vehicle_age(base_year("model_year", "manuf_year")).alias("age")).collect()
    assert [r["age"] for r in rows] == [None, 0.0, 80.0, None, None, None, None]
    got = mapped(spark, [0.0, 2.0, 2.5, 5.0, 8.0, 12.0, 12.5, 80.0, None], age_bucket, "double")
    assert got == {0.0: "0 a 2 anos", 2.0: "0 a 2 anos", 2.5: "3 a 5 anos", 5.0: "3 a 5 anos", 8.0: "6 a 8 anos",
                   12.0: "9 a 12 anos", 12.5: "13+ anos", 80.0: "13+ anos", None: "Não informado"}


def test_brand_model_and_rounding(spark):
    df = spark.createDataFrame([(" VOLVO ", "FH 540 "), (None, "x"), ("a", None)], "b string, m string")
    got = [r[0] for r in df.select(brand_model("b", "m")).collect()]
    assert got == ["VOLVO — FH 540", None, None]
    halves = spark.createDataFrame([(12.25,), (12.35,), (33.333333,), (0.05,)], "x double")
    got = [r[0] for r in halves.select(round_half_even_1(F.col("x"))).collect()]
    assert got[0] == 12.2 and got[2] == 33.3
