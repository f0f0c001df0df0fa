"""Billing month labels such as ``Março/2025``."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcost.functions.text import WHITE_SPACE, col_of, trim_ws

# Portuguese month names, January to December, matched case-sensitively.
MONTH_NAMES = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]

# Year given to labels that cannot be read, so they sort last.
UNPARSED_YEAR = 9999

# Pseudo month that stands for all months together in drill-downs.
ALL_MONTHS = "Acumulado"


def month_key(label: str | Column) -> Column:
    """Sortable ``struct(year bigint, month_no int)`` of a month label.

    The label must split at ``/`` into exactly two parts whose second part,
    white space aside, is an integer.  An unknown month name gives month 0,
    and anything unreadable gives ``(9999, 0)``.
    """
    c = col_of(label)
    parts = F.split(c, "/", -1)
    year_text = F.try_element_at(parts, F.lit(2))
    ok = (F.size(parts) == 2) & year_text.rlike(f"^{WHITE_SPACE}*[+-]?[0-9]+{WHITE_SPACE}*$")
    year = trim_ws(year_text).try_cast("bigint")
    names = F.create_map(*[x for i, n in enumerate(MONTH_NAMES) for x in (F.lit(n), F.lit(i + 1))])
    month_no = F.coalesce(F.try_element_at(names, trim_ws(F.try_element_at(parts, F.lit(1)))), F.lit(0))
    good = F.coalesce(ok & year.isNotNull(), F.lit(False))
    return F.struct(
        F.when(good, year).otherwise(F.lit(UNPARSED_YEAR).cast("bigint")).alias("year"),
        F.when(good, month_no).otherwise(F.lit(0)).cast("int").alias("month_no"),
    )


def billing_year(label: str | Column) -> Column:
    """The four digits that end a label right after a ``/``, as text."""
    return F.nullif(F.regexp_extract(col_of(label), r"/([0-9]{4})\z", 1), F.lit(""))


# Accented Latin letters and the plain ones they are made of.
_ACCENTED = [c for c in map(chr, range(0xC0, 0x180)) if len(unicodedata.normalize("NFD", c)) > 1]
_PLAIN = [unicodedata.normalize("NFD", c)[0] for c in _ACCENTED]


def without_accents(text: Column) -> Column:
    """``text`` without accents, whether they are part of a letter or follow it as a combining mark."""
    return F.regexp_replace(F.translate(text, "".join(_ACCENTED), "".join(_PLAIN)), r"\p{M}", "")


def recovered_month(date: str | Column, label: str | Column) -> Column:
    """``struct(month, source)``: the standard month label of a date, or else of a loosely typed label.

    Dates are written ``2025-03-23`` or ``23/03/2025``.  Labels may vary in case,
    accents and white space.  Both fields are null if neither can be read.
    """
    date = trim_ws(date)
    iso = F.when(date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), date).when(
        date.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
        F.concat_ws("-", F.substring(date, 7, 4), F.substring(date, 4, 2), F.substring(date, 1, 2)))
    real = iso.try_cast("date").isNotNull()
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    by_date = F.concat(F.get(names, F.month(iso.try_cast("date")) - 1), F.lit("/"), F.substring(iso, 1, 4))

    loose = F.lower(without_accents(col_of(label)))
    parts = rf"^{WHITE_SPACE}*([a-z]+){WHITE_SPACE}*/{WHITE_SPACE}*([0-9]{{4}}){WHITE_SPACE}*\z"
    typed = F.create_map(*[x for n in MONTH_NAMES for x in (F.lower(without_accents(F.lit(n))), F.lit(n))])
    by_label = F.concat(F.try_element_at(typed, F.regexp_extract(loose, parts, 1)), F.lit("/"), F.regexp_extract(loose, parts, 2))
    return F.struct(
        F.when(real, by_date).otherwise(by_label).alias("month"),
        F.when(real, F.lit("date")).when(by_label.isNotNull(), F.lit("label")).alias("source"),
    )
