"""A tariff of thousands of tiers against trying each tier in turn."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from fleetcost.operators import tariffs


def first_match(value: Decimal | None, tiers: list[tariffs.Tier]) -> tuple[str, Decimal]:
    if value is None or value <= 0:
        return tariffs.NO_VALUE_TIER, Decimal(0)
    for t in tiers:
        if t.start <= value and (t.end is None or value <= t.end):
            return t.label, t.fee
    return tariffs.OUTSIDE_TIER, Decimal(0)


def test_three_thousand_tiers(spark):
    rnd = random.Random(8)
    rows = []
    for i in range(3000):
        start = Decimal(rnd.randrange(100, 9_000_000)) / 10
        end = start + Decimal(rnd.choice([0, 1, 50, 400])) if i % 1000 else None  # overlaps, gaps, single points, a few open ends
        rows.append(("long", i, f"tier {i}", str(start if end else start + 890_000), end and str(end), str(i % 977)))
    table = spark.createDataFrame(rows, "tariff_id string, pos int, label string, start_text string, end_text string, monthly_text string")
    parsed = tariffs.parse_tariff(table)
    tiers = tariffs.load_tiers(parsed)["long"]
    edges = [e + d for t in tiers[::3] for e in (t.start, t.end) if e is not None for d in (Decimal(0), Decimal("0.000001"), Decimal("-0.000001"))]
    values = [None, Decimal(0), Decimal(-5), Decimal("0.000001"), Decimal(10) ** 9, *edges]
    facts = spark.createDataFrame([(v,) for v in values], "equip_value decimal(38,6)")
    got = tariffs.price(facts, parsed, "long").select("equip_value", "tier", "fee").collect()
    assert len(got) == len(values) and all((r.tier, r.fee) == first_match(r.equip_value, tiers) for r in got)
    assert len({r.tier for r in got}) > 500


def test_both_ways_agree_on_a_short_tariff(spark, monkeypatch):
    tiers = [tariffs.Tier(1, "a", Decimal(0), Decimal(10), Decimal(1)), tariffs.Tier(2, "b", Decimal(5), Decimal(20), Decimal(2)),
             tariffs.Tier(3, "c", Decimal(30), None, Decimal(3))]
    facts = spark.range(-2, 40).select(F.col("id").cast("decimal(38,6)").alias("v"))
    chain = facts.select("v", tariffs.tier_expression(F.col("v"), tiers).alias("t")).collect()
    monkeypatch.setattr(tariffs, "SHORT_TARIFF", 0)
    assert facts.select("v", tariffs.tier_expression(F.col("v"), tiers).alias("t")).collect() == chain
