"""Ledgers delivered as files under their own headers, read as one ledger.

A folder can hold workbooks and CSV files together, each with its own columns.  Every
data row is a line of its own, numbered through all files: a line's number is its row in the
file plus the rows of all files before it, in the order of their paths.  So equal lines
all count, and "the first known label" means the same however the files are split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.operators import cleaning
from fleetcost.operators.ranking import running_totals
from fleetcost.session import checkpointed
from fleetcost.sources.csv_files import CSV_OPTIONS, MISSING_TOKENS
from fleetcost.sources.ledger_headers import HEADERS, LEDGER_SHEET, header_places, knows_header, ledger_cell
from fleetcost.sources.workbooks import decode_files

_ROWS = ["path", "row_no", "cells", "at"]
_PROBLEMS = "path string, problem string"


def _files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(folder)
            .withColumn("path", F.col("_metadata.file_path")))


def _problem(known) -> F.Column:
    return F.when(~F.coalesce(known, F.lit(False)), F.lit("no known header"))


def read_csv_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Data rows of every CSV file below ``folder`` with the places of the ledger's columns, and the files that give none.

    The first row of a file is its header.  Quoted cells may hold line breaks, but not in the header.
    """
    scan = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
    files = _files(spark, folder, "*.csv").select("path")
    width = spark.read.options(**scan).text(folder).agg(F.max(F.size(F.split("value", ",")))).first()[0]
    if not width:
        return spark.createDataFrame([], "path string, row_no long, cells array<string>").withColumn("at", header_places(F.col("cells"))), \
            files.select("path", F.lit("empty file").alias("problem"))
    names = [f"c{i}" for i in range(width)]
    cells = (spark.read.options(**{**CSV_OPTIONS, **scan, "header": "false", "multiLine": "true"})
             .schema(", ".join(f"{n} string" for n in names)).csv(folder)
             .select(F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("place"), F.array(*names).alias("cells")))
    # A file with quoted line breaks is read by one task from start to end, so places rise by one within it.
    headers = cells.groupBy("path").agg(F.min("place").alias("first"), F.min_by("cells", "place").alias("headers"))
    headers = checkpointed(headers.select("path", "first", header_places(F.col("headers")).alias("at"), knows_header("headers").alias("known")))
    rows = cells.join(headers, "path").where("place > first").select("path", (F.col("place") - F.col("first") + 1).alias("row_no"), "cells", "at")
    problems = files.join(headers.withColumn("read", F.lit(True)), "path", "left").select(
        "path", F.when(F.col("read").isNull(), F.lit("empty file")).otherwise(_problem(F.col("known"))).alias("problem"))
    return rows, problems.where("problem is not null")


def read_workbook_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The same for the ledger sheet of every workbook below ``folder``."""
    decoded = checkpointed(decode_files(_files(spark, folder, "*.xlsx").select("path", "content"), LEDGER_SHEET))
    good = F.col("status") == "ok"
    rows = decoded.where(good).select("path", F.col("row_no").cast("long").alias("row_no"), "cells", header_places(F.col("headers")).alias("at"))
    problems = decoded.groupBy("path").agg(
        F.max(F.when(~good, F.col("status"))).alias("status"), F.bool_or(good & knows_header("headers")).alias("known"))
    return rows, problems.select("path", F.coalesce("status", _problem(F.col("known"))).alias("problem")).where("problem is not null")


def read_deliveries(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All ledger lines below ``folder`` as raw texts with a ``row_seq``, and ``path`` and ``problem`` of files that can't be used
    or have no known header; the rows of the latter are lines without any known column.

    Empty cells and missing-value tokens are null.  A ledger gives the same lines in either format.
    """
    found = [read_csv_files(spark, folder), read_workbook_files(spark, folder)]
    rows, problems = (a.unionByName(b) for a, b in zip(*found))
    rows = checkpointed(rows)
    files = running_totals(rows.groupBy("path").agg(F.max("row_no").alias("rows")), [], [F.col("path")], {"upto": F.col("rows")})

    def text(column: str) -> F.Column:
        cell = ledger_cell(column, F.col("at"))
        return F.when(~cell.isin(*MISSING_TOKENS), cell).alias("month_label" if column == "month" else column)

    lines = rows.join(files.select("path", (F.col("upto") - F.col("rows")).alias("before")), "path")
    return lines.select((F.col("before") + F.col("row_no")).alias("row_seq"), F.lit(None).cast("long").alias("file_id"), *map(text, HEADERS)), problems


def clean_deliveries(lines: DataFrame) -> DataFrame:
    """Typed ledger lines; none is taken for a copy of another."""
    return cleaning.clean_ledger(lines, dedupe=False)
