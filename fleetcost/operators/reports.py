"""Report tables over repriced facts.

Report inputs are priced facts (one row per billing month and plate).
Aggregations are grouped so partial aggregation does the heavy lifting;
windows only run over already-aggregated rows, whose count is bounded by
tiers, months, funds, age buckets or entry types, not by fleet size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions.ages import AGE_BUCKET_ORDER, UNKNOWN_AGE, age_bucket
from fleetcost.functions.months import ALL_MONTHS, billing_year, month_key
from fleetcost.functions.text import MONEY, TRACTOR, brand_model, round_half_even_1
from fleetcost.operators.ranking import running_totals
from fleetcost.operators.tariffs import NO_VALUE_TIER, tier_order_expr

# Funds the composition and drill-down reports cover.
REPORT_FUNDS = ["FAP", "DPA"]
# Entries kept per drill-down slice and per age bucket.
TOP_MODELS = 10
TOP_ENTRY_TYPES = 3


def pct_change(current: Column, simulated: Column) -> Column:
    """``100 * (simulated - current) / current`` as a double, 0 when current is 0."""
    diff = (simulated - current).cast("double")
    cur = current.cast("double")
    return F.when(cur == 0, F.lit(0.0)).otherwise(F.lit(100.0) * diff / cur)


def revenue_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("current_payment").alias("current_total"),
        F.sum("fee").alias("simulated_total"),
    ]


def _impact(df: DataFrame, keys: list[str]) -> DataFrame:
    agg = df.groupBy(*keys).agg(*revenue_aggs())
    return agg.select(
        *keys, "n_rows", "current_total", "simulated_total",
        (F.col("simulated_total") - F.col("current_total")).alias("difference"),
        pct_change(F.col("current_total"), F.col("simulated_total")).alias("pct_change"),
    )


def revenue_impact(priced: DataFrame, keys: list[str]) -> DataFrame:
    """Current against simulated revenue per group (month, fund, ...)."""
    return _impact(priced, keys)


def revenue_summary(base: DataFrame, kept: Column) -> DataFrame:
    """Headline figures of all priced facts, summed by plate first.

    ``kept`` marks the rows the report's filters keep; ``plates_base``
    counts distinct plates over every row.
    """
    k = F.coalesce(kept, F.lit(False))
    valued = k & (F.col("equip_value") > 0)
    per_plate = base.groupBy("plate").agg(
        F.count_if(k).alias("kept"),
        F.count_if(valued).alias("valued_rows"),
        F.sum(F.when(valued, F.col("equip_value").cast("double"))).alias("value"),
        F.sum(F.when(k, F.col("current_payment"))).alias("current_total"),
        F.sum(F.when(k, F.col("fee"))).alias("simulated_total"),
        F.count_if(k & (F.col("fee") - F.col("current_payment") < 0)).alias("cheaper"),
        F.count_if(k & (F.col("fee") - F.col("current_payment") > 0)).alias("dearer"),
        F.count_if(k & (F.col("tier") == NO_VALUE_TIER)).alias("unvalued"),
    )
    total = {c: F.coalesce(F.sum(c), F.lit(0)).cast(t) for c, t in per_plate.dtypes if c not in ("plate", "kept", "value")}
    agg = per_plate.agg(
        F.count(F.when(F.col("kept") > 0, F.col("plate"))).alias("plates"),
        F.count("plate").alias("plates_base"),
        F.try_divide(F.sum("value"), F.sum("valued_rows")).alias("mean_value"),
        *[x.alias(c) for c, x in total.items()],
    )
    return agg.select(
        "plates", "plates_base", "valued_rows",
        F.coalesce("mean_value", F.lit(0.0)).alias("mean_value"),
        "current_total", "simulated_total",
        (F.col("simulated_total") - F.col("current_total")).alias("difference"),
        pct_change(F.col("current_total"), F.col("simulated_total")).alias("pct_change"),
        "cheaper", "dearer", "unvalued",
    )


def tier_totals(priced: DataFrame) -> DataFrame:
    return priced.groupBy("tier").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("fee").alias("simulated_revenue"))


def monthly_tier_totals(priced: DataFrame) -> DataFrame:
    return priced.groupBy("month", "tier").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("current_payment").alias("current_total"),
        F.sum("fee").alias("simulated_revenue"),
    )


def tier_share(totals: DataFrame) -> DataFrame:
    """Share of rows per tier, rows without a value left out of the denominator."""
    rows = totals.filter(F.col("tier") != NO_VALUE_TIER)
    total = F.sum("n_rows").over(Window.partitionBy())
    return rows.select("tier", "n_rows", (F.lit(100.0) * F.col("n_rows") / total).alias("pct"))


def fund_composition(priced: DataFrame, funds: list[str] = REPORT_FUNDS) -> DataFrame:
    """Plate-months per (fund, month, tier) and their share of the fund's month."""
    counts = (
        priced.filter(F.col("fund").isin(*funds))
        .groupBy("fund", "month", "tier").agg(F.count(F.lit(1)).alias("n_rows"))
    )
    month_total = F.sum("n_rows").over(Window.partitionBy("fund", "month"))
    return counts.withColumn("pct", round_half_even_1(F.lit(100.0) * F.col("n_rows") / month_total))


def report_labels(composition: DataFrame) -> DataFrame:
    count_label = F.concat(F.col("n_rows").cast("string"), F.lit(" veíc."))
    pct_label = F.format_string("%.1f%%", F.col("pct"))
    return composition.select(
        "fund", "month", "tier",
        count_label.alias("count_label"),
        pct_label.alias("pct_label"),
        F.concat(pct_label, F.lit(" | "), count_label).alias("bar_label"),
    )


def _top_models(slices: DataFrame, keys: list[str], k: int = TOP_MODELS) -> DataFrame:
    """Top ``k`` brand/model labels by distinct plates per slice, with their share.

    ``slices`` carries ``keys``, ``brand_model`` and ``plate``.
    """
    per_label = slices.groupBy(*keys, "brand_model").agg(F.count_distinct("plate").alias("n_plates"))
    per_slice = slices.groupBy(*keys).agg(F.count_distinct("plate").alias("slice_plates"))
    order = Window.partitionBy(*keys).orderBy(F.desc("n_plates"), F.asc("brand_model"))
    return (
        per_label.filter(F.col("brand_model").isNotNull())
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .join(per_slice, keys)
        .select(
            *keys, F.col("rank").cast("int").alias("rank"), "brand_model", "n_plates",
            round_half_even_1(F.lit(100.0) * F.col("n_plates") / F.col("slice_plates")).alias("pct"),
        )
    )


def model_drilldown(priced: DataFrame, order: list[str], funds: list[str] = REPORT_FUNDS) -> DataFrame:
    """Top brand/model pairs in each fund's first tier present, over all months."""
    rows = priced.filter(F.col("fund").isin(*funds)).withColumn("tier_pos", tier_order_expr(F.col("tier"), order))
    first = rows.groupBy("fund").agg(F.min("tier_pos").alias("tier_pos"))
    slices = rows.join(F.broadcast(first), ["fund", "tier_pos"]).select(
        "fund", "tier", brand_model("brand", "model").alias("brand_model"), "plate")
    return _top_models(slices, ["fund", "tier"])


def model_drilldown_monthly(priced: DataFrame, funds: list[str] = REPORT_FUNDS) -> DataFrame:
    """Top brand/model pairs for every (fund, tier, month) and all months together."""
    rows = priced.filter(F.col("fund").isin(*funds)).select(
        "fund", "tier", "plate", brand_model("brand", "model").alias("brand_model"),
        F.explode(F.array(F.col("month"), F.lit(ALL_MONTHS))).alias("month"),
    )
    return _top_models(rows, ["fund", "tier", "month"])


def month_order(facts: DataFrame) -> DataFrame:
    """Distinct months in calendar order; malformed labels last.

    The number of distinct labels is bounded by the billing calendar, so the
    final ranking window runs over a handful of rows.
    """
    months = facts.select("month").distinct().withColumn("_k", month_key("month"))
    order = Window.orderBy(F.col("_k.year"), F.col("_k.month_no"), F.col("month"))
    return months.select(
        "month", F.col("_k.year").alias("year"), F.col("_k.month_no").alias("month_no"),
        F.row_number().over(order).cast("int").alias("pos"),
    )


def drilldown_options(priced: DataFrame, order: list[str], funds: list[str] = REPORT_FUNDS) -> DataFrame:
    """Per fund, the tiers and months a drill-down can pick, in display order.

    Months follow ``Acumulado`` (all months) in calendar order.
    """
    used = priced.filter(F.col("fund").isin(*funds)).select("fund", "tier", "month").distinct()
    key = month_key("month")

    def option(kind: str, value: Column, *rank: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"), F.array(*(r.cast("bigint") for r in rank)).alias("rank"))

    options = used.select("fund", F.explode(F.array(
        option("tier", F.col("tier"), tier_order_expr(F.col("tier"), order)),
        option("month", F.lit(ALL_MONTHS), F.lit(-1)),
        option("month", F.col("month"), F.lit(0), key["year"], key["month_no"]),
    )).alias("o")).select("fund", "o.*").distinct()
    place = F.row_number().over(Window.partitionBy("fund", "kind").orderBy("rank", "value"))
    return options.select("fund", "kind", place.cast("int").alias("pos"), "value")


def ordered_positions(df: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """1-based position of each row within ``group`` by ``order``; no task holds a whole group."""
    return running_totals(df, [group], order, {"pos": F.lit(1)}).withColumn("pos", F.col("pos").cast("int"))


def facet_values(base: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Distinct non-null values per filterable field, in display order.

    ``fields`` maps a field name to its column.  Months sort by calendar,
    years numerically, the rest by code point.  The plate field grows with
    the fleet, so positions are assigned by a distributed ranking.
    """
    stacked = base.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(col).cast("string").alias("value"))
        for name, col in fields.items()
    ])).alias("f")).select("f.field", "f.value").filter(F.col("value").isNotNull()).distinct()
    key = month_key("value")
    keyed = stacked.withColumns({
        "_k1": F.coalesce(F.when(F.col("field") == "month", key["year"])
                          .when(F.col("field") == "year", F.col("value").try_cast("bigint")),
                          F.lit(2 ** 62).cast("bigint")),
        "_k2": F.coalesce(F.when(F.col("field") == "month", key["month_no"]), F.lit(0)),
    })
    ranked = ordered_positions(keyed, "field", [F.col("_k1"), F.col("_k2"), F.col("value")])
    return ranked.select("field", "value", "pos")


# --------------------------------------------------------------------------
# Fleet age and entry types
# --------------------------------------------------------------------------

def vehicle_profile(priced: DataFrame) -> DataFrame:
    """Per plate: oldest age, total paid, and the labels of its first month.

    The first month is the smallest label text, not the calendar-first one.
    """
    first = F.min_by(F.struct("entry_type", "brand", "model"), F.col("month"))
    return priced.groupBy("plate").agg(
        F.max("age").alias("max_age"),
        F.sum("current_payment").alias("total_payment"),
        first.alias("_f"),
    ).select(
        "plate", "max_age", "total_payment",
        F.col("_f.entry_type").alias("entry_type"), F.col("_f.brand").alias("brand"),
        F.col("_f.model").alias("model"), age_bucket("max_age").alias("age_bucket"),
    )


def age_kpis(base: DataFrame, kept: Column) -> DataFrame:
    """Mean oldest age over kept plates with a known age, and plate counts."""
    k = F.coalesce(kept, F.lit(False))
    per_plate = base.groupBy("plate").agg(
        F.max(F.when(k, F.col("age"))).alias("kept_age"),
        F.max("age").alias("any_age"),
    )
    return per_plate.agg(
        F.avg("kept_age").alias("mean_age"),
        F.count("kept_age").alias("plates_with_age"),
        F.count("any_age").alias("plates_with_age_base"),
    )


def age_distribution(profile: DataFrame) -> DataFrame:
    """Plates per age bucket; no rows unless some plate has a known age."""
    counts = profile.groupBy("age_bucket").agg(F.count(F.lit(1)).alias("n_plates"))
    known = F.sum(F.when(F.col("age_bucket") != UNKNOWN_AGE, F.col("n_plates")).otherwise(0)) \
        .over(Window.partitionBy())
    return counts.withColumn("_known", known).filter(F.col("_known") > 0).drop("_known")


def entry_type_spend(priced: DataFrame) -> DataFrame:
    return (
        priced.filter(F.col("age").isNotNull())
        .groupBy("age_bucket", "entry_type").agg(F.sum("current_payment").alias("payment"))
    )


def entry_type_top3(spend: DataFrame, k: int = TOP_ENTRY_TYPES) -> DataFrame:
    """Top entry types by payment per age bucket, with each one's share of its
    entry type's total over the kept rows."""
    order = Window.partitionBy("age_bucket").orderBy(F.desc("payment"), F.asc("entry_type"))
    top = spend.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
    total = F.sum("payment").over(Window.partitionBy("entry_type")).cast("double")
    share = F.when(total != 0, round_half_even_1(F.lit(100.0) * F.col("payment").cast("double") / total))
    return top.select("age_bucket", "rank", "entry_type", "payment", share.alias("pct"))


def fleet_age_report(distribution: DataFrame, top: DataFrame) -> DataFrame:
    """Age buckets youngest first, each with its vehicles and its top entry types with printed shares.

    ``distribution`` and ``top`` come from ``age_distribution`` and ``entry_type_top3``.
    """
    ranked = top.groupBy("age_bucket").agg(F.sort_array(F.collect_list(F.struct("rank", "entry_type", "pct"))).alias("t"))
    place = F.array_position(F.array(*[F.lit(b) for b in AGE_BUCKET_ORDER]), F.col("age_bucket"))
    none = F.array().cast("array<string>")
    return distribution.join(ranked, "age_bucket", "full").select(
        F.row_number().over(Window.orderBy(place)).cast("int").alias("pos"),  # at most one row for each bucket
        "age_bucket", F.coalesce("n_plates", F.lit(0)).cast("bigint").alias("n_plates"),
        F.coalesce(F.transform("t", lambda x: x["entry_type"]), none).alias("entry_types"),
        F.coalesce(F.transform("t", lambda x: F.when(x["pct"].isNotNull(), F.format_string("%.1f%%", x["pct"]))), none).alias("labels"),
    )


def money_label(amount: str) -> Column:
    """An amount as printed in reports, such as ``R$ 1234.50``; half cents go to the even cent."""
    return F.concat(F.lit("R$ "), F.bround(F.col(amount), 2).cast("decimal(38,2)").cast("string"))


# --------------------------------------------------------------------------
# Invoices
# --------------------------------------------------------------------------

def invoice_amount(tractors: Column, shared_total: Column, participation: Column) -> Column:
    """(shared total + participation) per tractor unit; 0 without tractors."""
    t = F.coalesce(tractors, F.lit(0))
    total = (F.coalesce(shared_total, F.lit(0)) + F.coalesce(participation, F.lit(0))).cast("double")
    return F.when(t > 0, total / t).otherwise(F.lit(0.0))


def invoice_amounts(inputs: DataFrame) -> DataFrame:
    return inputs.select(
        "month_label", invoice_amount(F.col("tractors"), F.col("shared_total"), F.col("participation"))
        .alias("invoice_amount"))


def monthly_invoices(facts: DataFrame, inputs: DataFrame) -> DataFrame:
    """One invoice row per distinct fact month, with the month's inputs or zeros."""
    spine = facts.select("month").distinct()
    joined = spine.join(inputs.withColumnRenamed("month_label", "month"), "month", "left")
    zero2 = F.lit(0).cast("decimal(18,2)")
    tractors = F.coalesce("tractors", F.lit(0)).cast("int")
    shared = F.coalesce("shared_total", zero2).cast("decimal(18,2)")
    part = F.coalesce("participation", zero2).cast("decimal(18,2)")
    return joined.select(
        "month", tractors.alias("tractors"), shared.alias("shared_total"), part.alias("participation"),
        invoice_amount(tractors, shared, part).alias("invoice_amount"),
    )


def invoice_reconciliation(facts: DataFrame, inputs: DataFrame, fund: str = "FAP") -> DataFrame:
    """Tractor units and shared cost of each month as entered for invoices, against those billed to ``fund``."""
    own = F.coalesce(F.col("fund") == fund, F.lit(False))
    billed = facts.groupBy("month").agg(
        F.count_if(own & (F.col("equip_type") == TRACTOR)).alias("tractors_billed"),
        F.sum(F.when(own, F.col("current_payment"))).alias("total_billed"))
    entered = inputs.select(F.col("month_label").alias("month"), "tractors", "shared_total")
    both = entered.join(billed, "month", "full").withColumns({
        "tractors_billed": F.coalesce("tractors_billed", F.lit(0)).cast("bigint"),
        "total_billed": F.coalesce("total_billed", F.lit(0)).cast(MONEY),
    })
    return both.select("month", "tractors", "tractors_billed", (F.col("tractors") - F.col("tractors_billed")).alias("tractor_gap"),
                       "shared_total", "total_billed", (F.col("shared_total") - F.col("total_billed")).cast(MONEY).alias("cost_gap"))


def charge_development(lines: DataFrame) -> DataFrame:
    """For each billing month: charges by months of delay, and the share of the total known by then.

    ``lines`` are clean ledger lines with their ``loaded_at``.
    """
    key = month_key("month")
    readable = lines.where(billing_year("month").isNotNull() & key["month_no"].between(1, 12))
    loaded = F.to_utc_timestamp("loaded_at", F.current_timezone())
    delay = (F.year(loaded) * 12 + F.month(loaded)) - (key["year"] * 12 + key["month_no"])
    grown = readable.groupBy("month", delay.cast("int").alias("delay")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("amount").alias("amount"))
    by_month = Window.partitionBy("month")  # as many rows as there are months of delay
    known = F.sum("amount").over(by_month.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("amount").over(by_month)
    return grown.select("month", "delay", "n_lines", "amount", known.cast(MONEY).alias("cumulative"),
                        F.when(total != 0, 100 * known.cast("double") / total.cast("double")).alias("pct"))


def _printed(value: Column, digits: int) -> Column:
    """A number with thousands commas, exact halves rounded to the even digit, and no minus sign before zero."""
    return F.regexp_replace(F.format_number(value, digits), r"^-(0(\.0+)?)$", "$1")


def headline_labels(revenue: DataFrame, ages: DataFrame) -> DataFrame:
    """The headline figures of the revenue and age summaries as printed texts, one row each."""
    def count(c: Column) -> Column:
        return _printed(c, 0)

    def plain(c: Column) -> Column:
        return c.cast("long").cast("string")

    def money(c: Column) -> Column:
        return F.concat(F.lit("R$ "), _printed(c, 2))

    def rows(summary: DataFrame, labels: dict) -> DataFrame:
        listed = F.array(*(F.struct(F.lit(name).alias("figure"), label(F.col(name)).alias("label")) for name, label in labels.items()))
        return summary.select(F.explode(listed).alias("x")).select("x.*")

    return rows(revenue, {
        "plates": count, "plates_base": count, "mean_value": money, "current_total": money, "simulated_total": money,
        "pct_change": lambda c: F.concat(F.replace(_printed(c, 1), F.lit(","), F.lit("")), F.lit("%")),
        "cheaper": plain, "dearer": plain, "unvalued": plain,
    }).union(rows(ages, {"plates_with_age": count, "plates_with_age_base": count,
                         "mean_age": lambda c: F.concat(_printed(c, 1), F.lit(" anos"))}))
