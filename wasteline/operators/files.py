"""Workbook versions: which delivered files count, and what each gave.

A landing path can be delivered several times; the newest version replaces
the older ones. All operators here work on ``workbook_files``, which holds
one row per delivered version, so they aggregate per path with a partial
(map-side) aggregate and never sort the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PICKUP_PREFIX = "landing/pickups/"
CASE_PREFIX = "landing/or_metrics/"
PICKUP_SHEET = "RawData"
BIOWASTE_SHEET = "Biowaste_Raw_Data"
CASES_SHEET = "OR_Cases_Raw_Data"


def latest_versions(files: DataFrame, prefix: str = PICKUP_PREFIX) -> DataFrame:
    """The newest version of every path under ``prefix``.

    Newest means the largest ``modified_at``, ties broken by the larger
    ``file_id``. Returns ``source, file_id, modified_at, error, sheets,
    versions`` where ``versions`` counts every delivered version of the path.
    """
    order = F.struct("modified_at", "file_id")
    latest = F.max_by(F.struct("file_id", "modified_at", "error", "sheets"), order)
    return (
        files.where(F.col("source").startswith(prefix))
        .groupBy("source")
        .agg(latest.alias("v"), F.count(F.lit(1)).alias("versions"))
        .select("source", "v.file_id", "v.modified_at", "v.error", "v.sheets", "versions")
    )


def current_pickup_files(
    files: DataFrame, prefix: str = PICKUP_PREFIX, sheet: str = PICKUP_SHEET
) -> DataFrame:
    """Pickup export versions the ledger reads.

    One row per path whose newest version opened without error and has the
    sheet ``sheet`` (exact name). An older readable version never stands in
    for a broken newest one.
    """
    latest = latest_versions(files, prefix)
    readable = F.col("error").isNull() & F.coalesce(F.array_contains("sheets", sheet), F.lit(False))
    return latest.where(readable).select(
        "source", "file_id", "modified_at", F.col("versions").cast("bigint").alias("versions")
    )


def files_as_of(files: DataFrame, cutoff: F.Column) -> DataFrame:
    """Workbook versions that had landed by ``cutoff``."""
    return files.where(F.col("modified_at") <= cutoff)


def ingest_report(
    files: DataFrame, pickup_rows: DataFrame, biowaste: DataFrame, cases: DataFrame
) -> DataFrame:
    """Per workbook version and needed sheet: status and distinct data rows read.

    Status is ``error`` (the file did not open), ``missing sheet``,
    ``superseded`` (a pickup version that is not current) or ``ok``.
    """
    needed = F.when(F.col("source").startswith(PICKUP_PREFIX), F.array(F.lit(PICKUP_SHEET))).when(
        F.col("source").startswith(CASE_PREFIX), F.array(F.lit(BIOWASTE_SHEET), F.lit(CASES_SHEET))
    )
    per_sheet = files.select(
        "file_id", "source", "sheets", "error", F.explode(needed).alias("sheet")
    )

    def row_counts(df: DataFrame, sheet: str) -> DataFrame:
        return (
            df.select("file_id", "row_no")
            .distinct()
            .groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("sheet", F.lit(sheet))
        )

    counts = (
        row_counts(pickup_rows.where(F.col("row_no") > 0), PICKUP_SHEET)
        .unionByName(row_counts(biowaste, BIOWASTE_SHEET))
        .unionByName(row_counts(cases, CASES_SHEET))
    )
    current = current_pickup_files(files).select("file_id", F.lit(True).alias("is_current"))
    has_sheet = F.coalesce(F.array_contains("sheets", F.col("sheet")), F.lit(False))
    status = (
        F.when(F.col("error").isNotNull(), F.lit("error"))
        .when(~has_sheet, F.lit("missing sheet"))
        .when((F.col("sheet") == PICKUP_SHEET) & F.col("is_current").isNull(), F.lit("superseded"))
        .otherwise(F.lit("ok"))
    )
    return (
        per_sheet.join(counts, ["file_id", "sheet"], "left")
        .join(current, "file_id", "left")
        .select(
            "file_id",
            "source",
            "sheet",
            status.alias("status"),
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            "error",
        )
    )
