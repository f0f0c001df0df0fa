"""Text cleaning expressions shared by every job.

All helpers return native Spark ``Column`` expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, the same set Python's ``str.strip()`` removes:
# the ASCII controls TAB..CR and FS..US, space, NEL, no-break space, Ogham
# space mark, the en quad..hair space block, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Optional sign, digits with an optional fraction (or a fraction alone) and
# an optional exponent; applied after white space is trimmed.
NUMERIC_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# The same white space as single characters, for ``btrim``.
WHITE_SPACE_CHARS = "".join(
    chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                     0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

MONEY = "decimal(38,6)"

# Label that stands in for a missing brand, model or entry type.
UNKNOWN_LABEL = "Desconhecido"
# Plate text of a missing plate, as the ledger's loader spells it.
NULL_PLATE = "NAN"
# Equipment type families and the stand-in for a missing type.
TRACTOR, TRAILER, UNKNOWN_TYPE = "CAVALO", "CARRETA", "DESCONHECIDO"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE_CHARS))


def is_numeric(c: str | Column) -> Column:
    """True when the trimmed text is a plain decimal number; false for null."""
    return F.coalesce(trim_ws(c).rlike(NUMERIC_PATTERN), F.lit(False))


def to_decimal(c: str | Column) -> Column:
    """The number of a numeric text as decimal(38,6), else null."""
    return F.when(is_numeric(c), trim_ws(c).try_cast(MONEY))


def to_double(c: str | Column) -> Column:
    """The number of a numeric text as a double, else null.

    A plain cast would also accept ``NaN``, ``Infinity`` and ``1d``.
    """
    return F.when(is_numeric(c), trim_ws(c).try_cast("double"))


def normalize_plate(c: str | Column) -> Column:
    """Trim white space and uppercase; a missing plate becomes ``NAN``.

    Hyphens and inner spaces are kept, so ``ABC-1234`` and ``ABC1234`` stay
    different plates.
    """
    return F.coalesce(F.upper(trim_ws(c)), F.lit(NULL_PLATE))


def normalize_equipment_type(c: str | Column) -> Column:
    """Map a typed equipment type to a family.

    Anything mentioning ``CAV`` is a tractor unit, ``CARRETA`` or ``SEMI`` a
    trailer; blanks and ``NAN``/``NONE`` are unknown; other types keep their
    trimmed, uppercased text.
    """
    t = F.upper(trim_ws(c))
    return (
        F.when(t.isNull() | t.isin("", "NAN", "NONE"), F.lit(UNKNOWN_TYPE))
        .when(t.contains("CAV"), F.lit(TRACTOR))
        .when(t.contains("CARRETA") | t.contains("SEMI"), F.lit(TRAILER))
        .otherwise(t)
    )


def parse_brl(c: str | Column) -> Column:
    """Parse Brazilian-style money text such as ``R$ 1.234,56``.

    ``R$`` and ASCII spaces are removed.  With both separators present the
    dots are thousands separators; a comma alone is the decimal point.  The
    rest must be a plain number, so ``1.234.567`` and ``-`` give null.
    """
    t = trim_ws(c)
    t = F.when(t != "", t)
    t = F.replace(F.replace(t, F.lit("R$"), F.lit("")), F.lit(" "), F.lit(""))
    has_comma = F.instr(t, ",") > 0
    has_dot = F.instr(t, ".") > 0
    t = (
        F.when(has_comma & has_dot, F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))
        .when(has_comma, F.replace(t, F.lit(","), F.lit(".")))
        .otherwise(t)
    )
    return to_decimal(t)


def brand_model(brand: str | Column, model: str | Column) -> Column:
    """``brand — model`` with both parts trimmed; null if either is null."""
    return F.concat(trim_ws(brand), F.lit(" — "), trim_ws(model))


def round_half_even_1(x: Column) -> Column:
    """Round a double to one decimal with ties to even, as report shares are."""
    return F.rint(x * 10) / 10
