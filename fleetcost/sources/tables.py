"""Readers for the fleet's stored input tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Readers
select the columns by name so the scan's ``ReadSchema`` stays pruned and a
table with extra columns still loads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LEDGER_COLUMNS = [
    "row_seq", "file_id", "loaded_at", "month_label", "month_date", "plate", "equip_value",
    "equip_type", "brand", "model", "manuf_year", "model_year", "entry_type", "amount", "fund",
]
SOURCE_FILE_COLUMNS = ["file_id", "path", "size_bytes", "modified_at"]
SHEET_COLUMNS = ["file_id", "sheet_no", "sheet_name", "headers"]
CELL_COLUMNS = ["file_id", "sheet_no", "row_no", "cells"]
TARIFF_COLUMNS = ["tariff_id", "pos", "label", "start_text", "end_text", "monthly_text"]
INVOICE_COLUMNS = ["month_label", "tractors", "shared_total", "participation"]
FILTER_COLUMNS = ["filter_set", "filter_id", "field", "operator", "selected", "query"]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table_path(root, name)).select(*columns)


def ledger_entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_entries", LEDGER_COLUMNS)


def source_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "source_files", SOURCE_FILE_COLUMNS)


def registry_sheets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registry_sheets", SHEET_COLUMNS)


def registry_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registry_cells", CELL_COLUMNS)


def tariff_tiers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tariff_tiers", TARIFF_COLUMNS)


def invoice_inputs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "invoice_inputs", INVOICE_COLUMNS)


def report_filters(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_filters", FILTER_COLUMNS)


def ledger_sheets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_sheets", ["book_id", "sheet_no", "sheet_name", "headers"])


def ledger_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_cells", ["book_id", "sheet_no", "row_no", "cells"])
