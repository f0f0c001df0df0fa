"""Vehicles over time, period counts, month corrections and headlines against plain Python on all ledger lines."""

from __future__ import annotations

import collections
import re
from datetime import datetime
from decimal import Decimal

import pytest

from fleetcost.functions.months import MONTH_NAMES
from fleetcost.operators import reports
from fleetcost.plans import queries
from fleetcost.plans.fleet import Fleet


@pytest.fixture(scope="module")
def clean(spark, odd_tables):
    return Fleet(spark, odd_tables).clean.collect()


def calendar(label: str | None) -> str | None:
    name, _, year = (label or "").partition("/")
    return f"{year}-{MONTH_NAMES.index(name.strip()) + 1:02d}" if name.strip() in MONTH_NAMES and re.fullmatch("[0-9]{4}", year) else None


def test_movements_follow_from_the_billed_months(spark, odd_tables, clean):
    billed = collections.defaultdict(set)
    for r in clean:
        if calendar(r.month):
            billed[calendar(r.month)].add(r.plate)
    months, expected, last = sorted(billed), set(), {}
    for before, month in zip([None, *months], months):
        was = billed[before] if before else set()
        expected |= {(month, p, "returned" if p in last else "joined", last.get(p)) for p in billed[month] - was}
        expected |= {(month, p, "left", before) for p in was - billed[month]}
        last |= dict.fromkeys(billed[month], month)
    got = [tuple(r) for r in queries.fleet_movements(spark, odd_tables).collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_vehicle_base_is_the_majority(spark, odd_tables, clean):
    lookup = {r.plate: r for r in queries.registry_lookup(spark, odd_tables).collect()}
    lines = collections.defaultdict(list)
    for r in clean:
        lines[r.plate].append(r)
    expected = {}
    for plate in {*lines, *lookup} - {"", "NAN", "NONE", "TOTAL", "PLACA"}:
        mine, known, row = lines.get(plate, []), lookup.get(plate), []
        for c in ("equip_type", "brand", "model"):
            votes = collections.Counter(t for t in (r[c].strip().upper() for r in mine) if t not in ("", "NAN", "NONE", "DESCONHECIDO"))
            row.append(min(votes, key=lambda t: (-votes[t], t)) if votes else None)
        for c in ("manuf_year", "model_year"):
            votes = collections.Counter(r[c] for r in mine if (r[c] or 0) > 0)
            row.append(max(votes, key=lambda y: (votes[y], y)) if votes else known[c] if known and (known[c] or 0) > 0 else None)
        value = max((r.equip_value for r in mine), default=0)
        expected[plate] = (*row, value if value > 0 else known.equip_value if known else None, len(mine))
    assert {r.plate: tuple(r)[1:] for r in queries.unified_vehicle_base(spark, odd_tables).collect()} == expected


def test_year_statement_loses_no_charge(spark, odd_tables, clean):
    texts = {r.row_seq: r for r in Fleet(spark, odd_tables).raw_ledger.select("row_seq", "month_label", "month_date").collect()}

    def year(r) -> str | None:
        date = (texts[r.row_seq].month_date or "").strip()
        for form, pattern in (("%Y-%m-%d", r"\d{4}-\d\d-\d\d"), ("%d/%m/%Y", r"\d\d/\d\d/\d{4}")):
            if re.fullmatch(pattern, date):
                try:
                    return f"{datetime.strptime(date, form).year:04d}"
                except ValueError:
                    pass
        found = re.search(r"/([0-9]{4})\Z", r.month or "")
        return found and found[1]

    total, count = collections.Counter(), collections.Counter()
    for r in clean:
        total[r.plate, year(r)] += r.amount
        count[r.plate, year(r)] += 1
    before = {(p, y): total.get((p, f"{int(y) - 1:04d}")) if y else None for p, y in total}
    expected = {k: (count[k], total[k], before[k], None if before[k] is None else total[k] - before[k]) for k in total}
    assert {(r.plate, r.year): tuple(r)[2:] for r in queries.vehicle_year_statement(spark, odd_tables).collect()} == expected


def test_period_counts_stay_within_two_percent(spark, odd_tables):
    plates, aged, rows = (collections.defaultdict(x) for x in (set, set, int))
    for r in Fleet(spark, odd_tables).facts.select("month", "plate", "age").collect():
        if month := calendar(r.month):
            rows[month] += 1
            plates[month].add(r.plate)
            if r.age is not None:
                aged[month].add(r.plate)
    months = sorted(rows)
    got = {(r.first_month, r.last_month): r for r in queries.fleet_period_counts(spark, odd_tables).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), r in got.items():
        inside = [m for m in months if a <= m <= b]
        assert r.n_rows == sum(rows[m] for m in inside)
        for estimate, sets in ((r.plates, plates), (r.plates_with_age, aged)):
            exact = len(set().union(*(sets[m] for m in inside)))
            assert abs(estimate - exact) <= 0.02 * exact


def test_month_corrections_conserve_charges(spark, odd_tables, clean):
    changes = queries.ledger_month_corrections(spark, odd_tables).collect()
    recovered = {r.row_seq: r.month for r in queries.billing_month_recovery(spark, odd_tables).collect()}
    gained = sum(r.amount for r in clean if r.month is None and recovered[r.row_seq])
    assert sum((r.new_payment or 0) - (r.old_payment or 0) for r in changes) == gained
    assert {r.status for r in changes} == {"appears", "vanishes", "changes"}
    assert all(bool(r.changed) == (r.status == "changes") for r in changes)
    facts = {(r.month, r.plate) for r in Fleet(spark, odd_tables).facts.select("month", "plate").collect()}
    assert all(((r.month, r.plate) in facts) == (r.status != "appears") for r in changes)


def test_headlines_as_printed(spark):
    revenue = spark.createDataFrame(
        [(12345, 999, Decimal("1234567.805"), Decimal("-12.30"), Decimal("-0.001"), -1234.25, 12345, 0, 7)],
        "plates long, plates_base long, mean_value decimal(38,6), current_total decimal(38,6), simulated_total decimal(38,6), "
        "pct_change double, cheaper long, dearer long, unvalued long")
    ages = spark.createDataFrame([(None, 3, 1000)], "mean_age double, plates_with_age long, plates_with_age_base long")
    assert {r.figure: r.label for r in reports.headline_labels(revenue, ages).collect()} == {
        "plates": "12,345", "plates_base": "999", "mean_value": "R$ 1,234,567.80", "current_total": "R$ -12.30", "simulated_total": "R$ 0.00",
        "pct_change": "-1234.2%", "cheaper": "12345", "dearer": "0", "unvalued": "7", "plates_with_age": "3", "plates_with_age_base": "1,000",
        "mean_age": None}


def test_registry_history_ends_at_the_lookup(spark, odd_tables):
    history = queries.registry_source_history(spark, odd_tables).orderBy("refresh").collect()
    latest = collections.defaultdict(dict)
    for r in history:
        for field in ("equip_value", "manuf_year", "model_year"):
            old, new = r[f"old_{field}"], r[f"new_{field}"]
            if new is not None:
                assert old is None or old < new
                latest[r.plate][field] = new
    lookup = {r.plate: {f: r[f] for f in ("equip_value", "manuf_year", "model_year") if r[f] is not None}
              for r in queries.registry_lookup(spark, odd_tables).collect()}
    assert latest == lookup
