"""Saved report filters as Column predicates.

A filter set is a short, hand-made list; it is read to the driver once
(behind a size check) and compiled into one predicate per filter, so
applying any number of filters is a single scan with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SavedFilter:
    filter_set: str
    filter_id: int
    field: str
    operator: str
    selected: list | None
    query: str | None


def load_filters(filters: DataFrame) -> list[SavedFilter]:
    """All saved filters; people save them by hand, so they are few whatever the ledger's size."""
    rows = filters.select("filter_set", "filter_id", "field", "operator", "selected", "query").collect()
    return sorted(
        (SavedFilter(r[0], r[1], r[2], r[3], None if r[4] is None else list(r[4]), r[5]) for r in rows),
        key=lambda f: (f.filter_set, f.filter_id),
    )


def filter_in(c: Column, selected: list | None) -> Column:
    """Exact membership; ``None`` keeps all, an empty list none; a listed null matches nulls."""
    if selected is None:
        return F.lit(True)
    values = [v for v in selected if v is not None]
    hit = c.isin(*values) if values else F.lit(False)
    if any(v is None for v in selected):
        hit = hit | c.isNull()
    return F.coalesce(hit, F.lit(False))


def filter_not_in(c: Column, selected: list | None) -> Column:
    """Drops listed values and keeps nulls unless a null is listed."""
    if not selected:
        return F.lit(True)
    return ~filter_in(c, selected)


def filter_contains(c: Column, query: str | None) -> Column:
    """Case-insensitive, Unicode-aware regular-expression search; blank keeps all.

    The query is trimmed of white space (Python's and the ledger's notion of
    it agree); null values never match.
    """
    q = (query or "").strip()
    if not q:
        return F.lit(True)
    return F.coalesce(c.rlike("(?iuU)" + q), F.lit(False))


def predicate(f: SavedFilter, fields: dict[str, str]) -> Column:
    """Predicate of one saved filter; unknown fields or operators keep every row."""
    col = fields.get(f.field)
    if col is None:
        return F.lit(True)
    c = F.col(col)
    if f.operator == "in":
        return filter_in(c, f.selected)
    if f.operator == "not in":
        return filter_not_in(c, f.selected)
    if f.operator == "contains":
        return filter_contains(c, f.query)
    return F.lit(True)


def rows_per_filter(df: DataFrame, saved: list[SavedFilter], fields: dict[str, str], keep: list[str]) -> DataFrame:
    """One row per (filter, row it keeps), for each filter on its own."""
    if not saved:
        return df.select(F.lit(None).cast("string").alias("filter_set"),
                         F.lit(None).cast("int").alias("filter_id"), *keep).limit(0)
    hits = F.array(*[
        F.when(predicate(f, fields), F.struct(F.lit(f.filter_set).alias("filter_set"),
                                              F.lit(f.filter_id).cast("int").alias("filter_id")))
        for f in saved
    ])
    return (
        df.select(*keep, F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("_h"))
        .select("_h.filter_set", "_h.filter_id", *keep)
    )


def rows_per_set(df: DataFrame, saved: list[SavedFilter], fields: dict[str, str], keep: list[str]) -> DataFrame:
    """One row per (filter set, row every filter of the set keeps)."""
    sets: dict[str, Column] = {}
    for f in saved:
        p = predicate(f, fields)
        sets[f.filter_set] = p if f.filter_set not in sets else sets[f.filter_set] & p
    if not sets:
        return df.select(F.lit(None).cast("string").alias("filter_set"), *keep).limit(0)
    hits = F.array(*[F.when(p, F.lit(name)) for name, p in sorted(sets.items())])
    return (
        df.select(*keep, F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("filter_set"))
        .select("filter_set", *keep)
    )
