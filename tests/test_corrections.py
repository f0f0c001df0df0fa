"""Recovered months, plates one error apart and mistyped values, on small made-up rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from fleetcost.operators import cleaning, corrections, enrichment, tariffs
from fleetcost.plans import queries
from fleetcost.plans.fleet import Fleet


def test_months_come_from_the_date_or_a_loose_label(spark):
    rows = [
        (1, "Maio/2025", " 2025-03-31 ", "Março/2025", "date", True),
        (2, "Março/2025", "01/03/2025", "Março/2025", "date", False),
        (3, " marco / 2025", "31/02/2025", "Março/2025", "label", True),
        (4, "MARÇO/2024 ", None, "Março/2024", "label", True),
        (5, "Mar-25", "2025-3-1", None, None, False),
        (6, None, "2025-12-01\n", "Dezembro/2025", "date", True),
        (7, "Maio/25", None, None, None, False),
        (8, None, None, None, None, False),
        (9, "Julho/2025", None, "Julho/2025", "label", False),
    ]
    df = spark.createDataFrame([r[:3] for r in rows + rows[:2]], "row_seq long, month_label string, month_date string")
    got = sorted(tuple(r) for r in corrections.recover_months(df).collect())
    assert got == [(i, label, *rest) for i, label, _, *rest in rows]


def test_pairs_one_typing_error_apart(spark):
    plates = spark.createDataFrame([("ABC1D23",), ("ABC-1D23",), ("AAB",), ("",), ("BA",), ("ÇX",)], "plate string")
    known = spark.createDataFrame([("ABC1D23",), ("ABC1D24",), ("AB",), ("A",), ("CX",), ("ABCD123",)], "candidate string")
    assert sorted(tuple(r) for r in corrections.one_error_apart(plates, known).collect()) == [
        ("", "A"), ("AAB", "AB"), ("ABC-1D23", "ABC1D23"), ("ABC1D23", "ABC1D24"), ("BA", "A"), ("ÇX", "CX")]


def test_mistyped_values_are_cleared(spark):
    rows = [("P1", 100), ("P1", 100), ("P1", 500), ("P1", 20), ("P1", 499), ("P1", 0), ("P2", 7), ("TOTAL", 1), ("TOTAL", 1), ("TOTAL", 99)]
    df = spark.createDataFrame([(p, Decimal(v)) for p, v in rows], "plate string, equip_value decimal(38,6)")
    got = corrections.without_value_typos(df, enrichment.is_vehicle_plate("plate"))
    assert sorted((r.plate, int(r.equip_value)) for r in got.collect()) == sorted(
        (p, 0 if p == "P1" and v in (500, 20) else v) for p, v in rows)


def test_tasks_that_drop_copies_stay_small(spark, small_tables, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 100)
    clean = Fleet(spark, small_tables).clean
    largest = clean.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]
    assert largest < 200 < clean.count() / 8


def test_two_tier_design_edges(spark):
    def design(*rows):
        df = spark.createDataFrame([(Decimal(v), Decimal(p)) for v, p in rows], "equip_value decimal(38,6), current_payment decimal(38,6)")
        return [(r.tier_no, r.start, r.end, r.fee, r.n_rows) for r in tariffs.design_two_tiers(df).orderBy("tier_no").collect()]
    assert design() == []
    assert design((5, 1), (5, 3)) == [(1, 0, None, 2.0, 2)]
    assert design((1, 1), (2, 2), (3, 3)) == [(1, 0, 1, 1.0, 1), (2, 1, None, 2.5, 2)]  # both boundaries fit equally well
    tenths = [(v, Decimal("0.10")) for v in (1, 2, 3, 4, 5)]
    assert [(t[1], t[2], t[4]) for t in design(*tenths)] == [(0, 1, 1), (1, None, 4)]  # every boundary fits exactly
    assert design((1, 4), (2, 4), (3, 4)) == [(1, 0, 1, 4.0, 1), (2, 1, None, 4.0, 2)]


def test_corrected_values_change_some_facts(spark, small_tables):
    got = queries.value_typo_repricing(spark, small_tables)
    assert got.columns == ["month", "plate", "equip_value", "tier", "fee", "fixed_value", "fixed_tier", "fixed_fee"]
    rows = got.collect()
    assert rows and all(r.equip_value != r.fixed_value for r in rows)
    assert len({(r.month, r.plate) for r in rows}) == len(rows)


def test_every_report_is_written(spark, small_tables):
    written = {r.report: r for r in queries.analysis_reports(spark, small_tables).collect()}
    assert {"age_kpis", "fleet_age_report", "outlier_report", "revenue_summary", "tier_totals"} <= written.keys()
    for name in ("age_kpis", "fleet_age_report", "revenue_summary", "tier_totals"):
        expected = getattr(queries, name)(spark, small_tables)
        assert written[name].n_rows == expected.count() > 0
    assert spark.read.parquet(written["age_kpis"].path).agg(F.max("plates_with_age")).first()[0] > 0


def test_cleaning_keeps_a_second_month_beside_the_label(spark):
    rows = [(1, "Maio/2025", "2025-03-31"), (2, None, "2025-12-01"), (1, "Maio/2025", "2025-03-31")]
    raw = spark.createDataFrame([(i, label, date, *[None] * 12) for i, label, date in rows], (
        "row_seq long, month_label string, month_date string, file_id long, loaded_at timestamp, plate string, equip_value string, equip_type string, "
        "brand string, model string, manuf_year string, model_year string, entry_type string, amount string, fund string"))
    lines = cleaning.clean_ledger(raw, dated=F.substring("month_date", 1, 7))
    assert sorted(lines.select("row_seq", "month", "dated").collect()) == [(1, "Maio/2025", "2025-03"), (2, None, "2025-12")]
