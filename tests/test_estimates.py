"""Value estimates judged on held-out vehicles, and sketch estimates against exact counts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetcost.operators import approx, imputation
from fleetcost.plans.fleet import Fleet
from fleetcost.session import checkpointed


@pytest.fixture(scope="module")
def valued(spark, data_root):
    """Valued vehicles, and whether each is held out."""
    facts = Fleet(spark, os.path.join(data_root, "sf0.1")).facts
    return checkpointed(imputation.vehicles(facts).filter(F.col("equip_value") > 0).withColumn("held_out", F.xxhash64("plate") % 5 == 0))


def test_imputation_beats_plain_medians_on_held_out_vehicles(valued):
    train, test = valued.filter("not held_out"), valued.filter("held_out")
    columns = ["plate", "equip_type", "brand", "model"]
    pred = imputation.predict(test, imputation.fit(train)).select(*columns, F.col("equip_value").cast("double").alias("truth"), "estimated_value").toPandas()
    assert len(pred) == test.count() > 500 and pred.estimated_value.notna().all()
    known = train.select(*columns, F.col("equip_value").cast("double").alias("value")).toPandas()
    flat = np.full(len(pred), known.value.median())
    by_model = pred.merge(known.groupby(columns[1:])["value"].median().reset_index(), on=columns[1:], how="left").value.fillna(flat[0])
    error = lambda estimates: np.median(np.abs(np.asarray(estimates) - pred.truth) / pred.truth)
    assert error(pred.estimated_value) < 0.8 * error(by_model) < error(flat)


def test_imputation_of_odd_vehicles(spark):
    """Made-up facts: a model seen once or never, a vehicle without years, and a fleet without any value."""
    schema = "month string, plate string, equip_value double, equip_type string, brand string, model string, manuf_year double, model_year double"
    rows = [("a", f"V{i}", 100.0, "CAVALO", "B", "M", 2015.0, None) for i in range(8)] + [("a", f"N{i}", 200.0, "CAVALO", "B", "M", None, 2021.0) for i in range(8)]
    rows += [("a", "OLD", None, "CAVALO", "B", "M", 2015.0, 2016.0), ("a", "NEW", 0.0, "CAVALO", "B", "M", 2020.0, None),
             ("a", "PLAIN", None, "CAVALO", "B", "M", None, 0.0), ("a", "OTHER", None, "VUC", "X", "Y", 1990.0, None)]
    facts = spark.createDataFrame(rows, schema)
    got = {r.plate: r for r in imputation.impute_values(facts).collect()}
    assert set(got) == {"OLD", "NEW", "PLAIN", "OTHER"}
    assert got["OLD"].estimated_value < got["NEW"].estimated_value and got["OLD"].support == 16
    assert 100 <= got["PLAIN"].estimated_value <= 200 and got["OTHER"].basis == "fleet"
    alone = imputation.impute_values(facts.where("plate = 'OLD'")).collect()
    assert [(r.plate, r.estimated_value) for r in alone] == [("OLD", None)]


def test_sketch_counts_stay_within_two_percent(spark, data_root):
    priced = Fleet(spark, os.path.join(data_root, "sf0.01")).priced
    est = {r.month: (r.n_rows, r.plates) for r in approx.approx_distinct_plates(priced, ["month"]).collect()}
    exact = {r.month: (r.n, r.p) for r in priced.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("plate").alias("p")).collect()}
    for month, (n, p) in exact.items():
        n_est, p_est = est[month]
        assert n_est == n and p_est <= n and abs(p_est - p) <= 0.02 * p


def test_sketch_quartiles_land_within_the_rank_error(spark, data_root):
    priced = Fleet(spark, os.path.join(data_root, "sf0.01")).priced
    est = {(r.month, r.tier): r for r in approx.approx_quartiles(priced, ["month", "tier"], "current_payment").collect()}
    values = {}
    for r in priced.select("month", "tier", "current_payment").collect():
        values.setdefault((r.month, r.tier), []).append(r.current_payment)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        row = est[key]
        assert row.n_rows == n
        for p, got in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            target = max(1, int(np.ceil(p * n)))
            slack = max(1, 0.01 * n)
            # ranks (1-based) the estimate occupies among the sorted values
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack


def test_fleet_distinct_estimates(spark, data_root):
    fleet = Fleet(spark, os.path.join(data_root, "sf0.01"))
    kept = F.col("year").isNotNull()
    est = approx.approx_fleet_kpis(fleet.base, kept).first()
    exact = fleet.base.agg(F.count_distinct(F.when(kept, F.col("plate"))).alias("p"),
                           F.count_distinct("plate").alias("b"), F.count_if(kept).alias("n")).first()
    assert est.n_rows == exact.n
    assert abs(est.plates - exact.p) <= 0.02 * exact.p and abs(est.plates_base - exact.b) <= 0.02 * exact.b
