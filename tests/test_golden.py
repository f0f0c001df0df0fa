"""A hand-worked ledger and registry, with every figure worked out by hand.

All rows are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetcost.operators import cleaning, enrichment, reports, tariffs
from fleetcost.functions.months import billing_year

LEDGER = [
    # row_seq, month_label, plate, amount, equip_value, equip_type, brand, model, manuf, model_year, entry_type, fund
    (1, "Janeiro/2025", " aaa1a11 ", "100", None, "cavalo mecânico", None, "FH", None, None, "COLISAO", "FAP"),
    (2, "Janeiro/2025", "AAA1A11", "50", "250000", "Cavalo", "VOLVO", "FH", "2022", "2023", "ROUBO", "DPA"),
    (3, "Fevereiro/2025", "AAA1A11", "80", "0", "Cavalo", "VOLVO", "FH", "2022", "2023", "ROUBO", "FAP"),
    (4, "Janeiro/2025", "BBB2B22", "200", "300000", "semi-reboque", "RANDON", "SR", "2015", "0", "COLISAO", "DPA"),
    (5, "Janeiro/2025", "CCC3C33", "120", "abc", None, "SCANIA", "R450", None, None, "VIDROS", "FAP"),
    (6, "Janeiro/2025", "DDD4D44", "x", None, "truck", "IVECO", "TECTOR", "2025", "2026", None, None),
    (7, None, "EEE5E55", "999", "400000", "Escavadeira", "CAT", "E320", "2010", "2010", "COLISAO", "FAP"),
    (8, "Dezembro/2024", "EEE5E55", "400", "-1", "Escavadeira", "CAT", "E320", "2010", "2010", "COLISAO", "FAP"),
    (9, "Jan-25", "Total", "70", None, None, None, None, None, None, None, None),
    # a re-sent copy of line 4, which must count once
    (4, "Janeiro/2025", "BBB2B22", "200", "300000", "semi-reboque", "RANDON", "SR", "2015", "0", "COLISAO", "DPA"),
]
LEDGER_SCHEMA = (
    "row_seq bigint, month_label string, plate string, amount string, equip_value string, equip_type string, "
    "brand string, model string, manuf_year string, model_year string, entry_type string, fund string"
)

REGISTRY = [
    # file_id, sheet_no, row_no, plate_text, value_text, manuf_text, model_text
    (1, 1, 2, "ccc3c33", "450000", "2018", "2020"),
    (1, 1, 3, "BBB2B22", "900000", None, None),
    (1, 1, 4, "TOTAL", "1350000", None, None),
    (2, 1, 2, "CCC3C33", "500000", "2019", None),
    (2, 1, 3, "DDD4D44", "0", None, None),
]
REGISTRY_SCHEMA = ("file_id bigint, sheet_no int, row_no int, plate_text string, value_text string, "
                   "manuf_text string, model_text string")

TIERS = [("padrao", 1, "Até R$ 300k", "0", "300000", "80"), ("padrao", 2, "R$ 301k ao Infinito", "300000", None, "350")]

# month, plate, payment, value, type, brand, entry_type, fund, age, year, fee, difference
EXPECTED = [
    ("Dezembro/2024", "EEE5E55", 400, 400000, "CAVALO", "CAT", "COLISAO", "FAP", 15.0, "2024", 350, -50),
    ("Fevereiro/2025", "AAA1A11", 80, 250000, "CAVALO", "VOLVO", "ROUBO", "FAP", 2.0, "2025", 80, 0),
    ("Jan-25", "TOTAL", 70, 0, "DESCONHECIDO", "Desconhecido", "Desconhecido", None, None, None, 0, -70),
    ("Janeiro/2025", "AAA1A11", 150, 250000, "CAVALO", "Desconhecido", "COLISAO", "FAP", 2.0, "2025", 80, -70),
    ("Janeiro/2025", "BBB2B22", 200, 300000, "CARRETA", "RANDON", "COLISAO", "DPA", 10.0, "2025", 80, -120),
    ("Janeiro/2025", "CCC3C33", 120, 500000, "DESCONHECIDO", "SCANIA", "VIDROS", "FAP", 5.0, "2025", 350, 230),
    ("Janeiro/2025", "DDD4D44", 0, 0, "TRUCK", "IVECO", "Desconhecido", None, None, "2025", 0, 0),
]


@pytest.fixture(scope="module")
def priced_base(spark):
    raw = spark.createDataFrame(LEDGER, LEDGER_SCHEMA).withColumn("file_id", F.lit(1).cast("bigint"))
    lookup = enrichment.registry_lookup(spark.createDataFrame(REGISTRY, REGISTRY_SCHEMA))
    facts = enrichment.build_facts(cleaning.clean_ledger(raw), lookup, as_of_year=2025)
    tiers = spark.createDataFrame(TIERS, "tariff_id string, pos int, label string, start_text string, "
                                         "end_text string, monthly_text string")
    priced = tariffs.price(facts, tariffs.validate_tariff(tiers))
    return priced.withColumns({"year": billing_year("month"),
                               "difference": F.col("fee") - F.col("current_payment")})


def test_facts_match_hand_worked_values(priced_base):
    rows = priced_base.orderBy("month", "plate").collect()
    got = [
        (r.month, r.plate, int(r.current_payment), int(r.equip_value), r.equip_type, r.brand, r.entry_type, r.fund,
         r.age, r.year, int(r.fee), int(r.difference))
        for r in rows
    ]
    assert got == EXPECTED


def test_headline_figures(priced_base):
    summary = reports.revenue_summary(priced_base, F.col("year").isNotNull()).first()
    assert (summary.plates, summary.plates_base, summary.valued_rows) == (5, 6, 5)
    assert summary.mean_value == pytest.approx(340000.0)
    assert summary.current_total == Decimal(950) and summary.simulated_total == Decimal(940)
    assert summary.difference == Decimal(-10)
    assert summary.pct_change == pytest.approx(-1.0526315789)
    assert (summary.cheaper, summary.dearer, summary.unvalued) == (3, 1, 1)


def test_tier_totals_and_profiles(priced_base):
    kept = priced_base.filter(F.col("year").isNotNull())
    totals = {r.tier: (r.n_rows, int(r.simulated_revenue)) for r in reports.tier_totals(kept).collect()}
    assert totals == {"Até R$ 300k": (3, 240), "R$ 301k ao Infinito": (2, 700), "Sem Valor Definido": (1, 0)}
    profile = {r.plate: r for r in reports.vehicle_profile(kept).collect()}
    assert (profile["AAA1A11"].entry_type, profile["AAA1A11"].brand) == ("ROUBO", "VOLVO")
    assert profile["AAA1A11"].total_payment == Decimal(230)
    kpis = reports.age_kpis(priced_base, F.col("year").isNotNull()).first()
    assert kpis.mean_age == pytest.approx(8.0) and kpis.plates_with_age == 4


def test_entry_type_shares(priced_base):
    kept = priced_base.filter(F.col("year").isNotNull())
    top = reports.entry_type_top3(reports.entry_type_spend(kept)).collect()
    got = {(r.entry_type, r.age_bucket): r.pct for r in top}
    assert got[("COLISAO", "0 a 2 anos")] == 20.0
    assert got[("COLISAO", "9 a 12 anos")] == 26.7
    assert got[("COLISAO", "13+ anos")] == 53.3
    assert got[("ROUBO", "0 a 2 anos")] == 100.0 and got[("VIDROS", "3 a 5 anos")] == 100.0


def test_facts_do_not_depend_on_partitioning(spark, priced_base):
    raw = spark.createDataFrame(LEDGER, LEDGER_SCHEMA).withColumn("file_id", F.lit(1).cast("bigint"))
    lookup = enrichment.registry_lookup(spark.createDataFrame(REGISTRY, REGISTRY_SCHEMA))
    one = enrichment.build_facts(cleaning.clean_ledger(raw.coalesce(1)), lookup)
    many = enrichment.build_facts(cleaning.clean_ledger(raw.repartition(7)), lookup)
    assert sorted(one.collect()) == sorted(many.collect())
