"""Fleet age and its report buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcost.functions.text import col_of

# Year that ages are measured from.
AS_OF_YEAR = 2025
# Ages above this many years are treated as typing errors.
MAX_AGE = 80

# Age buckets, youngest first, with the upper bound of each (inclusive),
# then the open bucket and the label of an unknown age.
AGE_BUCKETS = [(2, "0 a 2 anos"), (5, "3 a 5 anos"), (8, "6 a 8 anos"), (12, "9 a 12 anos")]
OLDEST_BUCKET = "13+ anos"
UNKNOWN_AGE = "Não informado"
AGE_BUCKET_ORDER = [label for _, label in AGE_BUCKETS] + [OLDEST_BUCKET, UNKNOWN_AGE]


def base_year(model_year: str | Column, manuf_year: str | Column) -> Column:
    """Model year when positive, else the manufacture year."""
    my = col_of(model_year)
    return F.when(my > 0, my).otherwise(col_of(manuf_year))


def vehicle_age(base: str | Column, as_of_year: int = AS_OF_YEAR) -> Column:
    """``as_of_year - base``; null when unknown or outside 0..80 years."""
    age = F.lit(float(as_of_year)) - col_of(base)
    return F.when(age.between(0, MAX_AGE), age)


def age_bucket(age: str | Column) -> Column:
    a = col_of(age)
    out = F.when(a.isNull(), F.lit(UNKNOWN_AGE))
    for upper, label in AGE_BUCKETS:
        out = out.when(a <= upper, F.lit(label))
    return out.otherwise(F.lit(OLDEST_BUCKET))
