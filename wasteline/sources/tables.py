"""Readers for the landing tables.

The landing data is a folder of Parquet tables: ``workbook_files`` (one row
per delivered workbook version), ``pickup_rows`` (rows of sheet RawData as
cell-text arrays), ``biowaste_log`` and ``or_case_log`` (rows of the two case
workbook sheets). Readers return lazy DataFrames; Catalyst prunes columns
and pushes filters down to the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

WORKBOOK_FILES = "workbook_files"
PICKUP_ROWS = "pickup_rows"
BIOWASTE_LOG = "biowaste_log"
OR_CASE_LOG = "or_case_log"


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the landing folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landing table as a DataFrame."""
    return spark.read.parquet(table_path(base, name))


def workbook_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, WORKBOOK_FILES)


def pickup_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, PICKUP_ROWS)


def biowaste_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, BIOWASTE_LOG)


def or_case_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, OR_CASE_LOG)
