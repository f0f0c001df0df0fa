"""Estimated market values for vehicles the ledger and registries leave without one.

An estimate is a price for the vehicle's type, brand and model, times a factor for the
year it was built in.  Both come from medians over the valued fleet.  The price starts at the median
of the whole fleet and is drawn towards that of the type, the brand and the model in turn, by as much as the
number of valued vehicles behind each supports.  The factor says what vehicles of a year cost compared with
the price of their model.  It starts at 1 and is drawn in the same way towards the year's median and that of
the year and type.

The medians are grouped aggregates, bounded by the catalogue of models and years.  They are joined with
the distinct descriptions of the vehicles to estimate, so that a common type doesn't
gather many vehicles in one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.session import checkpointed

# Descriptions from general to specific; ``fleet`` is the same for all vehicles.
PRICE_LEVELS = [["fleet"], ["equip_type"], ["equip_type", "brand"], ["equip_type", "brand", "model"]]
YEAR_LEVELS = [["built"], ["equip_type", "built"]]
DESCRIPTION = ["fleet", "equip_type", "brand", "model", "built"]

# A group's median counts as many times as it has vehicles, the more general estimate this many times.
PRIOR_VEHICLES = 2.0
MEDIAN_ACCURACY = 1_000


class ValueModel(NamedTuple):
    """Median and number of vehicles of every group, for each of the levels."""

    prices: list[DataFrame]
    factors: list[DataFrame]


def vehicles(facts: DataFrame) -> DataFrame:
    """One row per plate: its largest value and years, its description in its first month, and the year it was built in.

    A model year is taken to be the one after the year of manufacture.  ``built`` is 0 where neither is known.
    """
    first = F.min_by(F.struct("equip_type", "brand", "model"), F.col("month"))
    year = lambda c: F.max(F.when(F.col(c) > 0, F.col(c))).alias(c)
    built = F.coalesce(F.col("manuf_year"), F.col("model_year") - 1, F.lit(0)).cast("int")
    return (facts.groupBy("plate").agg(F.max("equip_value").alias("equip_value"), first.alias("_d"), year("manuf_year"), year("model_year"))
            .select("plate", "equip_value", "_d.*", "manuf_year", "model_year", built.alias("built"), F.lit(0).alias("fleet")))


def _medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.percentile_approx(value, 0.5, MEDIAN_ACCURACY).alias("_median"), F.count(value).alias("_n"))


def _refined(rows: DataFrame, estimate: str, levels: list[list[str]], medians: list[DataFrame]) -> DataFrame:
    """``rows`` with ``estimate`` drawn towards each level's median; ``basis`` and ``support`` tell the last level that had one."""
    own, n = F.col("_median"), F.col("_n")
    for keys, groups in zip(levels, medians):
        blended = (n * own + PRIOR_VEHICLES * F.col(estimate)) / (n + PRIOR_VEHICLES)
        rows = rows.join(groups, keys, "left").withColumns({
            estimate: F.coalesce(blended, own, estimate),
            "basis": F.when(n.isNotNull(), "|".join(keys)).otherwise(F.col("basis")),
            "support": F.coalesce(n, "support"),
        }).drop("_median", "_n")
    return rows


def _priced(rows: DataFrame, prices: list[DataFrame]) -> DataFrame:
    """The distinct descriptions of ``rows`` with their ``price``."""
    start = {"price": F.lit(None).cast("double"), "basis": F.lit(None).cast("string"), "support": F.lit(None).cast("long")}
    return _refined(rows.select(*DESCRIPTION).distinct().withColumns(start), "price", PRICE_LEVELS, prices)


def fit(valued: DataFrame) -> ValueModel:
    """Learn from ``vehicles`` with a positive value."""
    valued = valued.withColumn("_value", F.col("equip_value").cast("double"))
    prices = [_medians(valued, keys, "_value") for keys in PRICE_LEVELS]
    compared = (valued.where("built > 0").join(_priced(valued, prices).select(*DESCRIPTION, "price"), DESCRIPTION)
                .withColumn("_factor", F.col("_value") / F.col("price")))
    return ValueModel(prices, [_medians(compared, keys, "_factor") for keys in YEAR_LEVELS])


def predict(targets: DataFrame, model: ValueModel) -> DataFrame:
    """``targets`` with ``estimated_value``, and the ``basis`` of its price with the vehicles in ``support`` of it."""
    priced = _priced(targets, model.prices)
    aged = _refined(priced.select(*DESCRIPTION, F.lit(1.0).alias("factor"), "basis", "support"), "factor", YEAR_LEVELS, model.factors)
    estimates = priced.join(aged.select(*DESCRIPTION, "factor"), DESCRIPTION).select(
        *DESCRIPTION, (F.col("price") * F.col("factor")).alias("estimated_value"), "basis", "support")
    return targets.join(estimates, DESCRIPTION, "left")


def impute_values(facts: DataFrame) -> DataFrame:
    """Estimated values for every plate whose facts carry no positive value."""
    fleet = checkpointed(vehicles(facts))
    has_value = F.coalesce(F.col("equip_value") > 0, F.lit(False))
    return predict(fleet.where(~has_value), fit(fleet.where(has_value))).select(
        "plate", "equip_type", "brand", "model", "manuf_year", "model_year", "estimated_value", "basis", "support")
