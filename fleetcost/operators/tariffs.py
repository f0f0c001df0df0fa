"""Fee tariffs: validation and first-match tier assignment.

A tariff is a short, hand-entered list of value ranges with a monthly fee.
Its valid tiers are read to the driver once.  The first tier (by start, then
entry position) whose inclusive range holds the value wins.  A short tariff is
compiled into an ordered ``CASE WHEN`` chain.  A longer one is cut into disjoint
intervals with one winner each, among which every value finds its own by binary
search.  Both run on every executor with no join or shuffle.
"""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions.text import MONEY, parse_brl, trim_ws
from fleetcost.operators.ranking import running_totals

# Tier of a row without a usable value, and of a value no tier covers.
NO_VALUE_TIER = "Sem Valor Definido"
OUTSIDE_TIER = "Fora da Faixa"
# Label of a tier entered without a name.
UNNAMED_TIER = "Faixa sem nome"
# The standing tariff of the report.
STANDING_TARIFF = "padrao"


def parse_tariff(tiers: DataFrame) -> DataFrame:
    """Parsed tiers with their rejection reason (null when valid); no ranking, no shuffle."""
    start = parse_brl("start_text")
    end = parse_brl("end_text")
    label = trim_ws("label")
    parsed = tiers.select(
        "tariff_id", "pos",
        F.when(label == "", F.lit(UNNAMED_TIER)).otherwise(label).alias("label"),
        start.alias("start"),
        end.alias("end"),
        F.coalesce(parse_brl("monthly_text"), F.lit(0).cast(MONEY)).alias("fee"),
    )
    reason = (
        F.when(F.col("start").isNull(), F.lit("missing_start"))
        .when(F.col("end").isNotNull() & (F.col("end") < F.col("start")), F.lit("end_below_start"))
    )
    return parsed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def validate_tariff(tiers: DataFrame) -> DataFrame:
    """Parse and check tiers: reason, validity and the rank of valid tiers.

    A tier needs a start, and an end (when given) not below it.  Gaps,
    overlaps and one-point tiers are valid.  Valid tiers rank by start,
    then entry position.
    """
    checked = parse_tariff(tiers)
    order = Window.partitionBy("tariff_id", "valid").orderBy("start", "pos")
    return checked.withColumn(
        "rank", F.when(F.col("valid"), F.row_number().over(order)).cast("int")
    ).select("tariff_id", "pos", "label", "start", "end", "fee", "valid", "reason", "rank")


# Tiers that are tried one after another; generated code has its limits.
SHORT_TARIFF = 40
# The step between two amounts.
LEAST_AMOUNT = Decimal("0.000001")


@dataclass(frozen=True)
class Tier:
    rank: int
    label: str
    start: Decimal
    end: Decimal | None
    fee: Decimal


def load_tiers(tiers: DataFrame) -> dict[str, list[Tier]]:
    """Valid tiers per tariff in rank order (start, then position).

    ``tiers`` is a parsed (or validated) tariff table.  People enter tariffs
    by hand, so they are short whatever the ledger's size.
    """
    rows = tiers.filter("valid").select("tariff_id", "pos", "label", "start", "end", "fee").collect()
    out: dict[str, list[Tier]] = {}
    for r in sorted(rows, key=lambda r: (r["tariff_id"], r["start"], r["pos"])):
        ranked = out.setdefault(r["tariff_id"], [])
        ranked.append(Tier(len(ranked) + 1, r["label"], r["start"], r["end"], r["fee"]))
    return out


def _money(x: Decimal) -> Column:
    return F.lit(x).cast(MONEY)


def disjoint_intervals(tiers: list[Tier]) -> list[tuple[Decimal, Tier | None]]:
    """The starts of intervals in which one tier wins, or none, in ascending order."""
    starts = sorted({t.start for t in tiers} | {t.end + LEAST_AMOUNT for t in tiers if t.end is not None})
    waiting, open_tiers, out = sorted(tiers, key=lambda t: t.start, reverse=True), [], []
    for start in starts:
        while waiting and waiting[-1].start <= start:
            tier = waiting.pop()
            heapq.heappush(open_tiers, (tier.rank, tier))
        while open_tiers and open_tiers[0][1].end is not None and open_tiers[0][1].end < start:
            heapq.heappop(open_tiers)
        winner = open_tiers[0][1] if open_tiers else None
        if not out or out[-1][1] is not winner:
            out.append((start, winner))
    return out


def _interval_search(value: Column, tiers: list[Tier]) -> Column:
    """``struct(tier, fee)`` of the interval that holds a value: the last one that starts at or below it."""
    intervals = disjoint_intervals(tiers)
    starts = F.from_json(F.lit(json.dumps([str(s) for s, _ in intervals])), f"array<{MONEY}>")
    found = [{"tier": t.label, "fee": str(t.fee)} if t else {"tier": OUTSIDE_TIER, "fee": "0"} for t in (None, *(t for _, t in intervals))]
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(intervals).bit_length()))))
    upto = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(starts, at + step - 1) <= value, at + step).otherwise(at))
    return F.get(F.from_json(F.lit(json.dumps(found)), f"array<struct<tier: string, fee: {MONEY}>>"), upto)


def tier_expression(value: Column, tiers: list[Tier]) -> Column:
    """``struct(tier, fee)`` of a value under one tariff's ranked valid tiers."""
    no_value = F.struct(F.lit(NO_VALUE_TIER).alias("tier"), _money(Decimal(0)).alias("fee"))
    out = F.when(value.isNull() | (value <= 0), no_value)
    if len(tiers) > SHORT_TARIFF:
        return out.otherwise(_interval_search(value, tiers))
    for t in tiers:
        cond = value >= _money(t.start)
        if t.end is not None:
            cond = cond & (value <= _money(t.end))
        out = out.when(cond, F.struct(F.lit(t.label).alias("tier"), _money(t.fee).alias("fee")))
    return out.otherwise(F.struct(F.lit(OUTSIDE_TIER).alias("tier"), _money(Decimal(0)).alias("fee")))


def tier_order(tiers: list[Tier]) -> list[str]:
    """Display order of tier labels: tiers by rank, then no value, then outside."""
    seen: list[str] = []
    for t in tiers:
        if t.label not in seen:
            seen.append(t.label)
    return seen + [x for x in (NO_VALUE_TIER, OUTSIDE_TIER) if x not in seen]


def tier_order_expr(tier: Column, order: list[str]) -> Column:
    """1-based display position of a tier label (unknown labels last)."""
    at = F.array_position(F.array(*[F.lit(x) for x in order]), tier).cast("int")
    return F.when(at > 0, at).otherwise(F.lit(len(order) + 1))


def price(facts: DataFrame, validated: DataFrame, tariff_id: str = STANDING_TARIFF,
          value_col: str = "equip_value") -> DataFrame:
    """Add ``tier`` and ``fee`` under one tariff."""
    loaded = load_tiers(validated.filter(F.col("tariff_id") == tariff_id))
    expr = tier_expression(F.col(value_col), loaded.get(tariff_id, []))
    return facts.withColumn("_t", expr).withColumns({"tier": F.col("_t.tier"), "fee": F.col("_t.fee")}).drop("_t")


def assign_tiers(facts: DataFrame, validated: DataFrame, value_col: str = "equip_value") -> DataFrame:
    """One row per fact and tariff with at least one valid tier: ``tariff_id, tier, fee``.

    Each fact row is expanded into its tariffs by a generator, so the facts
    are read once and never shuffled.
    """
    loaded = load_tiers(validated)
    if not loaded:
        return facts.withColumns({
            "tariff_id": F.lit(None).cast("string"), "tier": F.lit(None).cast("string"),
            "fee": F.lit(None).cast(MONEY),
        }).limit(0)
    options = F.array(*[
        F.struct(F.lit(tid).alias("tariff_id"), tier_expression(F.col(value_col), tiers).alias("t"))
        for tid, tiers in sorted(loaded.items())
    ])
    return (
        facts.withColumn("_o", F.explode(options))
        .withColumns({"tariff_id": F.col("_o.tariff_id"), "tier": F.col("_o.t.tier"), "fee": F.col("_o.t.fee")})
        .drop("_o")
    )


def design_two_tiers(facts: DataFrame) -> DataFrame:
    """The two-tier tariff whose fees lie closest to current payments, by squared difference.

    Every vehicle value except the largest may be the boundary.  Counts and payments up to each
    value are running totals over distinct values, from which the error of each boundary follows.
    """
    values = facts.where("equip_value > 0").groupBy("equip_value").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("current_payment").alias("paid"))
    upto = running_totals(values, [], [F.col("equip_value")], {"n": F.col("rows"), "s": F.col("paid")})
    whole = upto.agg(F.max("n").alias("all_n"), F.max_by("s", "n").alias("all_s")).where("all_n is not null")
    n, s, all_n, all_s = F.col("n"), F.col("s"), F.col("all_n"), F.col("all_s")
    apart = (s * all_n - all_s * n).cast("double")  # exact before the cast, so that equal payments are no gain at all
    cuts = upto.join(F.broadcast(whole), n <= all_n).select(  # one row of totals
        "n", "s", F.when(n < all_n, F.col("equip_value")).alias("cut"),
        F.when(n < all_n, apart * apart / (n.cast("double") * (all_n - n))).alias("gain"))
    most = F.broadcast(cuts.agg(F.coalesce(F.max("gain"), F.lit(0.0)).alias("most")))
    # Equal errors can differ in the last digits. The row without a gain holds the totals.
    best = cuts.join(most, F.col("gain").isNull() | (F.col("gain") >= F.col("most") * (1 - 1e-12))).agg(
        F.min("cut").alias("cut"), F.min_by("n", "cut").alias("n"), F.min_by("s", "cut").alias("s"),
        F.max("n").alias("all_n"), F.max_by("s", "n").alias("all_s"))
    low_n, low_s = F.coalesce("n", "all_n"), F.coalesce("s", "all_s")

    def tier(no: int, start: Column, end: Column, paid: Column, rows: Column) -> Column:
        return F.struct(F.lit(no).alias("tier_no"), start.cast(MONEY).alias("start"), end.cast(MONEY).alias("end"),
                        F.try_divide(paid.cast("double"), rows.cast("double")).alias("fee"), rows.cast("bigint").alias("n_rows"))

    tiers = F.array(tier(1, F.lit(0), F.col("cut"), low_s, low_n), tier(2, F.col("cut"), F.lit(None), all_s - low_s, all_n - low_n))
    return best.select(F.explode(tiers).alias("t")).select("t.*").where("n_rows > 0")
