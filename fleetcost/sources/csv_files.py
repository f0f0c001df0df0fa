"""Ledger CSV files in and the priced report out.

Ledger files are read with a declared all-text schema (never inferred) and
the header is checked against it, so a renamed column fails loudly instead
of shifting data.  Cells holding one of the spreadsheet world's
missing-value tokens become null; every other cell keeps its text byte for
byte, white space and Unicode included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcost.sources.tables import LEDGER_COLUMNS

# Cell texts that mean "missing" in the files the ledger comes from.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Timestamps in ledger files keep microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

LEDGER_CSV_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c in ("row_seq", "file_id")
                  else T.TimestampType() if c == "loaded_at" else T.StringType())
    for c in LEDGER_COLUMNS
])

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}


def write_ledger_csv(lines: DataFrame, path: str, file_column: str = "file_id") -> None:
    """Write ledger lines as headed CSV, one folder (and file) per ledger file, in row order."""
    (
        lines.withColumn("_file", F.col(file_column))
        .repartition("_file")
        .sortWithinPartitions("_file", "row_seq")
        .write.options(**CSV_OPTIONS).partitionBy("_file").mode("errorifexists").csv(path)
    )


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ledger lines of every CSV file below ``path``, missing-value tokens as null."""
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .schema(LEDGER_CSV_SCHEMA)
        .csv(path)
    )
    text = [f.name for f in LEDGER_CSV_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
    return raw.withColumns({c: F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)) for c in text})


# Column order and names of the priced report export.
EXPORT_COLUMNS = [
    ("MONTH", "month", "string"), ("LICENSE_PLATE", "plate", "string"),
    ("CURRENT_PAYMENT", "current_payment", "decimal(38,6)"), ("EQUIPMENT_VALUE", "equip_value", "decimal(38,6)"),
    ("EQUIPMENT_TYPE", "equip_type", "string"), ("EQUIPMENT_BRAND", "brand", "string"),
    ("EQUIPMENT_MODEL", "model", "string"), ("MANUFACTURE_YEAR", "manuf_year", "double"),
    ("MODEL_YEAR", "model_year", "double"), ("ENTRY_TYPE", "entry_type", "string"), ("FUNDO", "fund", "string"),
    ("FLEET_YEAR_BASE", "fleet_year_base", "double"), ("FLEET_AGE", "age", "double"),
    ("AGE_BUCKET", "age_bucket", "string"), ("YEAR", "year", "string"), ("EQUIP_VAL_BUCKET", "tier", "string"),
    ("SIMULATED_PAYMENT_BASE", "fee", "decimal(38,6)"), ("BRACKET_NAME", "tier", "string"),
    ("SIMULATED_PAYMENT", "fee", "decimal(38,6)"), ("DIFFERENCE", "difference", "decimal(38,6)"),
    ("MARCA_MODELO", "brand_model", "string"),
]

_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "decimal(38,6)": T.DecimalType(38, 6)}
EXPORT_SCHEMA = T.StructType([T.StructField(name, _TYPES[t]) for name, _, t in EXPORT_COLUMNS])


def export_priced_csv(priced: DataFrame, path: str) -> None:
    """Write priced facts as headed UTF-8 CSV in the report's column order; null is an empty field."""
    priced.select(*[F.col(src).alias(name) for name, src, _ in EXPORT_COLUMNS]) \
        .write.options(**CSV_OPTIONS).option("nullValue", "").mode("errorifexists").csv(path)


# Read-side null marker that never occurs in text, so a quoted empty field
# reads back as an empty string and only an unquoted empty field as null.
_NO_NULL_TOKEN = "\u0000"


def read_priced_csv(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("enforceSchema", "false")
        .option("nullValue", _NO_NULL_TOKEN).option("mode", "FAILFAST").schema(EXPORT_SCHEMA).csv(path)
    )
