"""Likely typing errors in the ledger, and what they would be without the mistake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.functions.months import recovered_month
from fleetcost.functions.text import MONEY
from fleetcost.operators.outliers import exact_quantiles
from fleetcost.session import checkpointed

# A value this many times above or below the plate's median is taken for a typing error.
TYPO_FACTOR = 5


def recover_months(raw: DataFrame) -> DataFrame:
    """The billing month of each ledger line, from its date or else its label, and whether that changes the label."""
    lines = raw.select("row_seq", "month_label", "month_date").distinct()  # re-sent lines are exact copies
    return lines.select("row_seq", "month_label", recovered_month("month_date", "month_label").alias("m")).select(
        "row_seq", "month_label", "m.month", "m.source",
        (F.col("m.month").isNotNull() & ~F.col("m.month").eqNullSafe(F.col("month_label"))).alias("changed"))


def _without_one(text: Column, put: str = "") -> Column:
    """``text`` with each character in turn replaced by ``put``."""
    places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.lit(put), F.substring(text, i + 1, F.char_length(text))))


def one_error_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of ``plate`` (left) and ``candidate`` (right) that one inserted, deleted or replaced character turns into each other.

    Two texts are one replacement apart if they agree once the same place is
    masked, and one deletion apart if one equals the other without a
    character.  So pairs meet in plain joins on such keys.
    """
    mask = "\0"

    def keys(df: DataFrame, name: str, whole: str, shorter: str) -> DataFrame:
        text = F.col(name)
        forms = F.concat(F.transform(_without_one(text, mask), lambda k: F.struct(F.lit("masked").alias("form"), k.alias("key"))),
                         F.transform(_without_one(text), lambda k: F.struct(F.lit(shorter).alias("form"), k.alias("key"))),
                         F.array(F.struct(F.lit(whole).alias("form"), text.alias("key"))))
        return df.select(name, F.explode(F.array_distinct(forms)).alias("k")).select(name, "k.*")

    found = keys(left, "plate", "added", "dropped").join(keys(right, "candidate", "dropped", "added"), ["form", "key"])
    return found.where("plate <> candidate").select("plate", "candidate").distinct()


def plate_typo_matches(facts: DataFrame, registered: DataFrame) -> DataFrame:
    """Billed plates that no registry knows, with the registered plates one typing error away."""
    billed = facts.groupBy("plate").agg(F.count(F.lit(1)).alias("n_months"), F.sum("current_payment").alias("total_payment"))
    unknown = billed.join(registered.select("plate"), "plate", "left_anti")
    pairs = one_error_apart(unknown.select("plate"), registered.select(F.col("plate").alias("candidate")))
    counts = pairs.groupBy("plate").agg(F.count(F.lit(1)).alias("n_candidates"))
    return pairs.join(unknown, "plate").join(counts, "plate").select("plate", "candidate", "n_months", "total_payment", "n_candidates")


def without_value_typos(clean: DataFrame, is_plate: Column) -> DataFrame:
    """Clean ledger lines with mistyped vehicle values set to 0, so that loading fills them in.

    A plate's median spans all its lines with a value.  Texts that aren't plates have no mistyped lines.
    """
    valued = clean.where(is_plate & (F.col("equip_value") > 0))
    middle = exact_quantiles(valued, ["plate"], "equip_value", (0.5,))
    # Twice the median is a whole number of the smallest money unit, so that limits compare exactly.
    middle = middle.select(F.col("plate").alias("_plate"), F.round(2 * F.col("q0"), 6).cast(MONEY).alias("_twice"))
    value, twice = F.col("_value"), F.col("_twice")
    values = valued.select(F.col("plate").alias("_of"), F.col("equip_value").alias("_value")).distinct()
    wrong = values.join(middle, F.col("_of") == F.col("_plate")).where(
        (2 * value >= TYPO_FACTOR * twice) | (2 * TYPO_FACTOR * value <= twice)).select("_of", "_value")
    # Mistyped values are few, so lines mostly meet them where they are, and no task gets all lines of a plate.
    return clean.join(checkpointed(wrong), (F.col("plate") == F.col("_of")) & (F.col("equip_value") == value), "left").withColumn(
        "equip_value", F.when(value.isNotNull(), F.lit(0).cast(MONEY)).otherwise(F.col("equip_value"))).drop("_of", "_value")


def facts_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that only one of two versions of the facts has, or whose other columns differ, with the names of these."""
    others = sorted(c for c in old.columns if c not in keys)
    both = old.select(*keys, F.struct(*others).alias("old")).join(new.select(*keys, F.struct(*others).alias("new")), keys, "full")
    differ = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in others)))
    status = F.when(F.col("old").isNull(), "appears").when(F.col("new").isNull(), "vanishes").when(F.size(differ) > 0, "changes")
    return both.withColumn("status", status).where("status is not null").select(
        *keys, "status", F.col("old.current_payment").alias("old_payment"), F.col("new.current_payment").alias("new_payment"),
        F.when(F.col("status") == "changes", differ).alias("changed"))
