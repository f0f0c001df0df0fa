"""Vehicles over time: their agreed master data, when they are billed, and what they are charged each year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions.months import billing_year, month_key, recovered_month
from fleetcost.functions.text import trim_ws
from fleetcost.operators import cleaning
from fleetcost.operators.enrichment import is_vehicle_plate
from fleetcost.session import checkpointed

# Texts that tell nothing about a vehicle.
NO_VOTES = ["", "NAN", "NONE", "DESCONHECIDO"]


def calendar_month(label: str) -> Column:
    """A month label as ``2025-03``, or null if it names no month and year."""
    number = month_key(label)["month_no"]
    return F.when(number.between(1, 12), F.concat(billing_year(label), F.lit("-"), F.lpad(number.cast("string"), 2, "0")))


def vehicle_base(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """One record per vehicle, agreed from its ledger lines and the registries.

    The most frequent text or year on the lines counts; texts are compared trimmed and in upper case.  Votes are
    counted by plate and text first, so a plate with very many lines sends few rows on.
    """
    texts, years = ["equip_type", "brand", "model"], ["manuf_year", "model_year"]
    none = F.lit(None)
    votes = [F.struct(F.lit(c).alias("field"), F.upper(trim_ws(c)).alias("text"), none.cast("double").alias("year")) for c in texts]
    votes += [F.struct(F.lit(c).alias("field"), none.cast("string").alias("text"), F.col(c).alias("year")) for c in years]
    counted = (clean.select("plate", F.explode(F.array(*votes)).alias("v"))
               .where(~F.col("v.text").isin(NO_VOTES) | (F.col("v.year") > 0)).groupBy("plate", "v").agg(F.count("*").alias("n")))
    # Ties go to the smallest text and to the largest year.
    best = counted.groupBy("plate", "v.field").agg(F.min(F.struct(-F.col("n"), "v.text", -F.col("v.year"))).alias("b")).select("plate", "field", "b.*")
    best = best.toDF("plate", "field", "n", "text", "year").groupBy("plate").agg(
        *(F.max(F.when(F.col("field") == c, F.col("text"))).alias(c) for c in texts),
        *(F.max(F.when(F.col("field") == c, -F.col("year"))).alias(f"ledger_{c}") for c in years))
    lines = clean.groupBy("plate").agg(F.max("equip_value").alias("ledger_value"), F.count("*").alias("n_lines"))
    known = lookup.select("plate", "equip_value", *years)
    positive = lambda c: F.when(F.col(c) > 0, F.col(c))
    return lines.join(best, "plate", "left").join(known, "plate", "full").where(is_vehicle_plate("plate")).select(
        "plate", *texts, *(F.coalesce(f"ledger_{c}", positive(c)).alias(c) for c in years),
        F.coalesce(positive("ledger_value"), "equip_value").alias("equip_value"), F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"))


def movements(clean: DataFrame) -> DataFrame:
    """Which vehicles join, leave and return to the billing in each month, and when they were billed last."""
    billed = checkpointed(clean.select(calendar_month("month").alias("month"), "plate").where("month is not null").distinct())
    # One row for each billed month of the calendar.
    months = billed.select("month").distinct().select("month", F.lead("month").over(Window.orderBy("month")).alias("following"),
                                                      F.lag("month").over(Window.orderBy("month")).alias("previous"))
    own = Window.partitionBy("plate").orderBy("month")
    seen = billed.withColumns({"last": F.lag("month").over(own), "next": F.lead("month").over(own)}).join(F.broadcast(months), "month")
    event = lambda when, month, name, last: F.when(when, F.struct(month.alias("month"), F.lit(name).alias("movement"), last.alias("last_billed")))
    month, last, following = F.col("month"), F.col("last"), F.col("following")
    events = F.array(event(last.isNull(), month, "joined", F.lit(None).cast("string")), event(last < F.col("previous"), month, "returned", last),
                     event(following.isNotNull() & ~F.col("next").eqNullSafe(following), following, "left", month))
    return seen.select("plate", F.explode(F.array_compact(events)).alias("e")).select("e.month", "plate", "e.movement", "e.last_billed")


def year_statement(raw: DataFrame) -> DataFrame:
    """What each vehicle was charged each year, beside the calendar year before; charges without a year have a row of their own."""
    columns = cleaning.clean_columns()
    dated = billing_year(recovered_month("month_date", F.lit(None).cast("string"))["month"])
    lines = cleaning.drop_resent_copies(cleaning.spread_by_row(raw).select(
        "row_seq", columns["plate"].alias("plate"), columns["amount"].alias("amount"), F.coalesce(dated, billing_year("month_label")).alias("year")))
    years = lines.groupBy("plate", "year").agg(F.count("*").alias("n_lines"), F.sum("amount").cast("decimal(38,6)").alias("amount"))
    own = Window.partitionBy("plate").orderBy("year")
    before = F.when(F.lag("year").over(own).cast("int") == F.col("year").cast("int") - 1, F.lag("amount").over(own))
    return years.withColumn("previous_amount", before).withColumn("change", (F.col("amount") - F.col("previous_amount")).cast("decimal(38,6)"))
