"""Tariffs, filters and outlier checks on small hand-made tables."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetcost.operators import filters, outliers, tariffs


def tariff(spark, rows):
    return tariffs.validate_tariff(spark.createDataFrame(
        rows, "tariff_id string, pos int, label string, start_text string, end_text string, monthly_text string"))


def test_tariff_validation(spark):
    v = tariff(spark, [("t", 1, " A ", "10", "20", "5"), ("t", 2, "  ", "20", "20", None),
                       ("t", 3, "bad", None, "5", "1"), ("t", 4, "inv", "30", "20", "1")])
    got = {r.pos: (r.label, r.valid, r.reason, r.rank, r.fee) for r in v.collect()}
    assert got[1] == ("A", True, None, 1, Decimal(5))
    assert got[2] == ("Faixa sem nome", True, None, 2, Decimal(0))
    assert got[3][1:4] == (False, "missing_start", None)
    assert got[4][1:4] == (False, "end_below_start", None)


def test_first_match_tiers(spark):
    v = tariff(spark, [("t", 1, "A", "10", "20", "1"), ("t", 2, "B", "20", "30", "2"), ("t", 3, "C", "50", None, "3")])
    facts = spark.createDataFrame([(None if x is None else Decimal(x),) for x in [20, 30, 50, 5, 40, 0, None, 1000]],
                                  "equip_value decimal(38,6)")
    got = {r.equip_value: r.tier for r in tariffs.price(facts, v, "t").collect()}
    assert got[Decimal(20)] == "A" and got[Decimal(30)] == "B" and got[Decimal(50)] == "C"
    assert got[Decimal(5)] == tariffs.OUTSIDE_TIER and got[Decimal(40)] == tariffs.OUTSIDE_TIER
    assert got[Decimal(0)] == tariffs.NO_VALUE_TIER and got[None] == tariffs.NO_VALUE_TIER
    assert got[Decimal(1000)] == "C"


def test_in_and_not_in_split_rows(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",), ("c",)], "v string")
    keep_in = df.filter(filters.filter_in(F.col("v"), ["a", "c"])).collect()
    keep_out = df.filter(filters.filter_not_in(F.col("v"), ["a", "c"])).collect()
    assert sorted(r.v for r in keep_in) == ["a", "c"]
    assert {r.v for r in keep_out} == {None, "b"}
    assert df.filter(filters.filter_in(F.col("v"), [])).count() == 0
    assert df.filter(filters.filter_in(F.col("v"), None)).count() == 4
    assert df.filter(filters.filter_not_in(F.col("v"), [])).count() == 4
    assert df.filter(filters.filter_in(F.col("v"), [None])).count() == 1
    assert df.filter(filters.filter_not_in(F.col("v"), ["a", None])).count() == 2


def test_contains_is_a_case_insensitive_regex(spark):
    df = spark.createDataFrame([("AAA1A11",), ("ZQX7Y",), (None,)], "v string")
    assert df.filter(filters.filter_contains(F.col("v"), "a.a")).count() == 1
    assert df.filter(filters.filter_contains(F.col("v"), " ^zq.7 ")).count() == 1
    assert df.filter(filters.filter_contains(F.col("v"), "   ")).count() == 3


def test_iqr_examples(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 100]], "x double")
    out = outliers.iqr_outliers(df, "x").collect()
    assert [r.x for r in out] == [100.0]
    assert out[0].outlier_lower == pytest.approx(-36.5) and out[0].outlier_upper == pytest.approx(65.5)
    flat = spark.createDataFrame([(float(x),) for x in [5, 5, 5, 5, 6]], "x double")
    assert [r.x for r in outliers.iqr_outliers(flat, "x").collect()] == [6.0]
    small = spark.createDataFrame([("g", float(x)) for x in [1, 2, 100]], "g string, x double")
    assert outliers.iqr_outliers(small, "x", ["g"], k=0.0, min_group_size=4).count() == 0
    assert outliers.iqr_outliers(small, "missing").count() == 0


def brute_quartiles(values):
    v = np.sort(np.asarray(values, dtype=float))
    out = []
    for p in (0.25, 0.75):
        pos = p * (len(v) - 1)
        lo = int(np.floor(pos))
        hi = min(lo + 1, len(v) - 1)
        out.append(v[lo] + (pos - lo) * (v[hi] - v[lo]))
    return out


def test_distributed_quartiles_match_brute_force(spark):
    rng = random.Random(7)
    groups = {
        # one group large enough to take the sketch-band path
        "big": [round(rng.lognormvariate(5, 1), 2) for _ in range(45_000)],
        "ties": [1.0] * 50 + [2.0] * 3,
        "one": [42.0],
        None: [rng.uniform(-5, 5) for _ in range(101)],
    }
    rows = [(g, x) for g, xs in groups.items() for x in xs] + [("big", None), ("ties", float("nan"))]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    got = {r.g: (r.n, r.q0, r.q1) for r in outliers.exact_quantiles(df, ["g"], "x").collect()}
    for g, xs in groups.items():
        n, q0, q1 = got[g]
        assert n == len(xs)
        assert (q0, q1) == pytest.approx(brute_quartiles(xs), rel=1e-12, abs=1e-9)
    whole = outliers.exact_quantiles(df.filter(F.col("g") == "big"), [], "x").first()
    assert (whole.q0, whole.q1) == pytest.approx(brute_quartiles(groups["big"]), rel=1e-12)


def test_ordered_positions_match_a_sort(spark):
    from fleetcost.operators.reports import ordered_positions

    rng = random.Random(3)
    # one group far larger than the others, to span several partitions
    rows = [("big", rng.randint(0, 10**6)) for _ in range(3000)] + [(g, rng.randint(0, 50)) for g in "abc" for _ in range(7)]
    rows = list({r for r in rows})
    df = spark.createDataFrame(rows, "g string, v long")
    got = {(r.g, r.v): r.pos for r in ordered_positions(df, "g", [F.col("v")]).collect()}
    for g in {r[0] for r in rows}:
        values = sorted(v for gg, v in rows if gg == g)
        assert [got[(g, v)] for v in values] == list(range(1, len(values) + 1))


def test_outlier_report_matches_brute_force(spark, data_root):
    import os

    from fleetcost.operators import reports
    from fleetcost.operators.outlier_report import outlier_report
    from fleetcost.plans.fleet import Fleet

    fleet = Fleet(spark, os.path.join(data_root, "sf0.01"))
    priced = fleet.priced_checkpoint
    got = outlier_report(priced, fleet.tier_order).collect()

    def flagged(rows, value, group, min_size):
        groups = {}
        for r in rows:
            if r[value] is not None:
                groups.setdefault(tuple(r[g] for g in group), []).append(r)
        out = set()
        for members in groups.values():
            if len(members) < min_size:
                continue
            xs = [float(m[value]) for m in members]
            q1, q3 = brute_quartiles(xs)
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            out |= {tuple(m[c] for c in group) + (m[value],) for m in members if float(m[value]) < lo or float(m[value]) > hi}
        return out

    composition = reports.fund_composition(priced).collect()
    expected = {
        "pie": flagged(reports.tier_totals(priced).collect(), "n_rows", [], 0),
        "counts": flagged(composition, "n_rows", ["fund", "tier"], 4),
        "shares": flagged(composition, "pct", ["fund", "tier"], 4),
        "top": flagged(reports.model_drilldown(priced, fleet.tier_order).collect(), "pct", ["fund"], 0),
    }
    by_chart = {
        "pie": {(r["count"],) for r in got if r.grafico.startswith("Distribuição por Faixa")},
        "counts": {(r.grafico.split(" — ")[0], r.equip_val_bucket, r["count"]) for r in got
                   if r.grafico.endswith("Quantidade por Faixa e Mês")},
        "shares": {(r.grafico.split(" — ")[0], r.equip_val_bucket, r.pct) for r in got
                   if r.grafico.endswith("Composição por Faixa")},
        "top": {(r.grafico.split(" — ")[0], r.pct) for r in got if r.grafico.endswith("Marcas/Equipamentos")},
    }
    for chart, rows in expected.items():
        assert by_chart[chart] == rows, chart


def test_lookup_refresh_empties_a_bucket_whose_plates_all_vanish(spark):
    import datetime
    import tempfile

    from fleetcost.operators.incremental import LookupStore

    # made-up registry rows: file 1 holds plate AAA, file 2 holds BBB; file 2 is then re-saved empty
    conformed = spark.createDataFrame(
        [(1, 1, 2, "AAA", "100", "2020", None), (2, 1, 2, "BBB", "200", None, "2021")],
        "file_id bigint, sheet_no int, row_no int, plate_text string, value_text string, manuf_text string, "
        "model_text string")
    t0, t1 = datetime.datetime(2024, 1, 1), datetime.datetime(2025, 2, 1)
    files = spark.createDataFrame([(1, t0), (2, t0)], "file_id bigint, modified_at timestamp")
    store = LookupStore(spark, tempfile.mkdtemp(prefix="lookup-store-") + "/s", buckets=1024)
    store.build(files, conformed)
    assert {r.plate for r in store.lookup().collect()} == {"AAA", "BBB"}
    listing = spark.createDataFrame([(1, t0), (2, t1)], "file_id bigint, modified_at timestamp")
    changed = store.changed_files(listing)
    assert store.refresh(changed, conformed.filter(F.col("file_id") == 1)) == 1
    assert {r.plate for r in store.lookup().collect()} == {"AAA"}
    assert store.refresh(store.changed_files(listing), conformed) == 0


def test_long_tariffs_take_the_range_join_and_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for pos in range(1, 301):
        start = round(rng.uniform(0, 2_000_000), 2)
        end = None if rng.random() < 0.05 else round(start + rng.uniform(0, 300_000), 2)
        rows.append(("long", pos, f"T{pos}", str(start), None if end is None else str(end), str(pos)))
    v = tariff(spark, rows)
    values = [Decimal("0.5"), Decimal("0.25"), Decimal("1e12"), Decimal(0), Decimal(-3), None] + [
        Decimal(str(round(rng.uniform(0, 2_500_000), 2))) for _ in range(400)]
    facts = spark.createDataFrame([(x,) for x in values], "equip_value decimal(38,6)")
    got = {r.equip_value: (r.tier, r.fee) for r in tariffs.price(facts, v, "long").collect()}
    ranked = sorted(((Decimal(s), p, lbl, None if e is None else Decimal(e), Decimal(f))
                     for _, p, lbl, s, e, f in rows), key=lambda t: (t[0], t[1]))
    for x in values:
        if x is None or x <= 0:
            expected = (tariffs.NO_VALUE_TIER, Decimal(0))
        else:
            hit = next(((lbl, f) for s, _, lbl, e, f in ranked if s <= x and (e is None or x <= e)), None)
            expected = hit or (tariffs.OUTSIDE_TIER, Decimal(0))
        assert got[x] == expected, x


def test_unknown_tiers_are_displayed_last(spark):
    df = spark.createDataFrame([("B",), ("?",), ("A",)], "tier string")
    got = df.orderBy(tariffs.tier_order_expr(F.col("tier"), ["A", "B"])).collect()
    assert [r.tier for r in got] == ["A", "B", "?"]


def test_contains_knows_accented_letters(spark):
    df = spark.createDataFrame([("CAMINHÃO",), ("A B",)], "v string")
    assert [r.v for r in df.filter(filters.filter_contains(F.col("v"), r"^\w+$")).collect()] == ["CAMINHÃO"]


def test_billing_year_must_end_the_label(spark):
    from fleetcost.functions.months import billing_year

    df = spark.createDataFrame([("Abril/2025",), ("Abril/2025\n",)], "m string")
    assert [r[0] for r in df.select(billing_year("m")).collect()] == ["2025", None]


def test_unknown_group_columns_mean_one_group(spark):
    from fleetcost.operators.outliers import iqr_outliers

    df = spark.createDataFrame([(float(x),) for x in [*range(20), 900, -900]], "x double")
    got = iqr_outliers(df, "x", ["no such column"], min_group_size=50)
    assert sorted(r.x for r in got.collect()) == [-900.0, 900.0]


def test_ledger_headers_are_mapped_and_missing_columns_defaulted(spark):
    from fleetcost.sources.ledger_headers import conform_ledger, ledger_problems

    # Sheets made up for the test.
    sheets = spark.createDataFrame([
        (1, 1, "MASTER_DATA", ["VALOR", "LICENSE_PLATE", "PLACA", "PLACA", None]), (2, 1, "MASTER_DATA", ["x"]),
        (3, 1, "Capa", ["PLACA"]), (4, 1, "MASTER_DATA", None),
    ], "book_id long, sheet_no int, sheet_name string, headers array<string>")
    cells = spark.createDataFrame([
        (1, 1, 2, ["5", "old", "ABC1D23", "other"]), (1, 1, 3, [""]), (2, 1, 2, ["y"]), (3, 1, 2, ["ABC"]),
    ], "book_id long, sheet_no int, row_no int, cells array<string>")
    got = {(r.book_id, r.row_no): r for r in conform_ledger(sheets, cells).collect()}
    assert set(got) == {(1, 2), (1, 3), (2, 2)}
    assert (got[1, 2].plate, got[1, 2].amount, got[1, 2].month, got[1, 2].fund) == ("ABC1D23", "5", "Unknown", None)
    assert (got[1, 3].plate, got[1, 3].amount) == (None, None)
    assert got[2, 2].plate == "Unknown"
    assert {r.book_id: r.problem for r in ledger_problems(sheets).collect()} == {
        2: "no known header", 3: "no readable ledger sheet", 4: "no readable ledger sheet"}
