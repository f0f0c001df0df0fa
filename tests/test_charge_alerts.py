"""Charge alerts over a stream that stops and restarts, against exact quartile ranks."""

from __future__ import annotations

import bisect
import collections
import math

import pytest
from pyspark.sql import functions as F

from fleetcost.plans.fleet import Fleet
from fleetcost.streaming import charge_alerts


def test_alerts_follow_from_earlier_months(spark, odd_tables, tmp_path, monkeypatch):
    raw = Fleet(spark, odd_tables).raw_ledger
    landing, path, checkpoint = (f"{tmp_path}/{n}" for n in ("landing", "out", "checkpoint"))
    early = F.col("loaded_at") < F.lit("2024-09-15").cast("timestamp")  # cuts a month in two
    raw.where(early).write.parquet(landing)
    charge_alerts.run_alerts(spark, landing, path, checkpoint)
    raw.where(~early).union(raw.where(early).limit(50)).write.mode("append").parquet(landing)  # with copies of old lines

    with monkeypatch.context() as m:  # stops after the sketches are written, before the alerts are
        m.setattr(charge_alerts, "judge", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            charge_alerts.run_alerts(spark, landing, path, checkpoint)
    charge_alerts.run_alerts(spark, landing, path, checkpoint)
    charge_alerts.run_alerts(spark, landing, path, checkpoint)
    got = [r.row_seq for r in charge_alerts.read_alerts(spark, path).collect()]
    assert len(got) == len(set(got)) > 0

    lines = charge_alerts.charges(raw).distinct().collect()
    by_month = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in lines:
        by_month[r.entry_type][r.month].append(float(r.amount))
    fences = {}
    for kind, months in by_month.items():
        history: list[float] = []
        for month in sorted(months):
            n = len(history)
            if n >= 4:
                slack = max(1, 0.01 * n)
                allowed = [[history[max(0, math.ceil(math.ceil(p * n) - slack) - 1)], history[min(n, math.floor(math.ceil(p * n) + slack)) - 1]]
                           for p in (0.25, 0.75)]
                pairs = [(a - 1.5 * (b - a), b + 1.5 * (b - a)) for a in allowed[0] for b in allowed[1]]
                fences[kind, month] = [f(p[i] for p in pairs) for i in (0, 1) for f in (min, max)]
            for x in months[month]:
                bisect.insort(history, x)
    flagged = set(got)
    for r in lines:
        if (r.entry_type, r.month) not in fences:
            assert r.row_seq not in flagged
            continue
        low, low_most, high_least, high = fences[r.entry_type, r.month]
        if r.amount < low or r.amount > high:
            assert r.row_seq in flagged
        elif low_most <= r.amount <= high_least:
            assert r.row_seq not in flagged
