"""Which registry files set the value or years that a plate's lookup has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIELDS = ["equip_value", "manuf_year", "model_year"]


def source_history(contributions: DataFrame, files: DataFrame) -> DataFrame:
    """Per file and plate: the lookup's fields that the file raised, before and after.

    ``contributions`` has what each file says about a plate, ``files`` when each was modified.  The files
    of one month are taken in together.  A field is the largest of all files so far, so a file changed it
    if it has the month's largest, and that is above all earlier ones.  Files that tie all changed it.
    Files are first summed up by plate and month, so running maxima span a plate's months, not its files.
    """
    own = contributions.join(files.select("file_id", F.date_format("modified_at", "yyyy-MM").alias("refresh")), "file_id")
    months = own.groupBy("plate", "refresh").agg(*(F.max(f).alias(f"top_{f}") for f in FIELDS))
    earlier = Window.partitionBy("plate").orderBy("refresh").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumns({f"before_{f}": F.max(f"top_{f}").over(earlier) for f in FIELDS})
    changed = {f: F.coalesce((F.col(f) == F.col(f"top_{f}")) & (F.col(f"before_{f}").isNull() | (F.col(f) > F.col(f"before_{f}"))), F.lit(False))
               for f in FIELDS}
    either = changed[FIELDS[0]] | changed[FIELDS[1]] | changed[FIELDS[2]]
    pairs = [c for f in FIELDS for c in (F.when(changed[f], F.col(f"before_{f}")).alias(f"old_{f}"), F.when(changed[f], F.col(f)).alias(f"new_{f}"))]
    return own.join(months, ["plate", "refresh"]).where(either).select("refresh", "file_id", "plate", *pairs)
