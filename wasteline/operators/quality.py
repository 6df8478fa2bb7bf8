"""Data-quality reports over the stages of the ledger build.

They read the staged frames of ``plans.pickups.PickupLedger``: the aligned
data rows, the key groups with lineage (each group credited to its smallest
``(source, row_no)``) and the per-file headers. All are aggregates keyed by
file, source or month; nothing iterates on the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wasteline.functions.dates import month_key


def blank_rows(aligned: DataFrame) -> DataFrame:
    """Per current file with any: ``source, blank`` = distinct data rows with every cell missing."""
    return (
        aligned.where(F.col("blank"))
        .select("source", "file_id", "row_no")
        .distinct()
        .groupBy("source")
        .agg(F.count(F.lit(1)).cast("bigint").alias("blank"))
    )


def duplicate_groups(groups: DataFrame) -> DataFrame:
    """Groups of two or more equal raw rows, located by their smallest (source, row_no).

    ``groups`` carry the cell under the header 'ticket'.
    """
    return groups.where(F.col("copies") >= 2).select(
        F.col("rep_source").alias("first_source"),
        F.col("rep_row").alias("first_row"),
        "copies",
        "files",
        "ticket",
    )


def undated_rows(groups: DataFrame) -> DataFrame:
    """De-duplicated rows whose service date is missing or unreadable, with raw texts."""
    return groups.where(F.col("service_date").isNull()).select(
        F.col("rep_source").alias("source"),
        F.col("rep_row").alias("row_no"),
        "date_text",
        "site_text",
        "class_text",
        "weight_text",
    )


def weight_exceptions(groups: DataFrame) -> DataFrame:
    """Published rows whose weight text is present but not a number (counted as 0)."""
    return groups.where(F.col("service_date").isNotNull() & F.col("weight_text").isNotNull()).select(
        F.col("rep_source").alias("source"), F.col("rep_row").alias("row_no"), "weight_text"
    )


def quality_report(current: DataFrame, aligned: DataFrame, groups: DataFrame) -> DataFrame:
    """Per current file: read, blank, duplicate, undated, published and zero-weight row counts.

    ``read = blank + duplicate + undated + published`` holds by construction:
    of equal copies, the one with the smallest (source, row_no) is kept.
    """
    rows = aligned.select("source", "file_id", "row_no", F.col("blank").alias("is_blank")).distinct()
    per_file = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("read"), F.count_if("is_blank").alias("blank")
    )
    dated = F.col("service_date").isNotNull()
    zero = dated & ~F.col("weighed")
    kept = groups.groupBy(F.col("rep_source").alias("source")).agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(~dated).alias("undated"),
        F.count_if(dated).alias("published"),
        F.count_if(zero).alias("zero_weight"),
    )
    out = current.select("source").join(per_file, "source", "left").join(kept, "source", "left")
    z = F.lit(0)
    read, blank, kept_n = (F.coalesce(F.col(c), z) for c in ("read", "blank", "kept"))
    return out.select(
        "source",
        read.cast("bigint").alias("read"),
        blank.cast("bigint").alias("blank"),
        (read - blank - kept_n).cast("bigint").alias("duplicate"),
        F.coalesce("undated", z).cast("bigint").alias("undated"),
        F.coalesce("published", z).cast("bigint").alias("published"),
        F.coalesce("zero_weight", z).cast("bigint").alias("zero_weight"),
    )


def published_groups(groups: DataFrame) -> DataFrame:
    """Key groups that reach the ledger, with ``month_year``."""
    return groups.where(F.col("service_date").isNotNull()).withColumn("month_year", month_key("service_date"))


def source_totals(groups: DataFrame) -> DataFrame:
    """Published rows and pounds credited to each source, with first and last month."""
    return (
        published_groups(groups)
        .groupBy(F.col("rep_source").alias("source"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.sum("weight").cast("double").alias("weight"),
            F.min("month_year").alias("first_month"),
            F.max("month_year").alias("last_month"),
        )
    )


def late_arrivals(groups: DataFrame, grace_days: int = 10) -> DataFrame:
    """Per month: all rows and pounds, and those that arrived after the month closed.

    A row's arrival is the earliest ``loaded_at`` among its equal copies; it
    is late after the first day of the following month plus ``grace_days``,
    in UTC.
    """
    pub = published_groups(groups)
    first_of_month = F.to_date(F.concat("month_year", F.lit("-01")))
    close = F.date_add(F.add_months(first_of_month, 1), grace_days)
    deadline = F.make_timestamp(
        F.year(close), F.month(close), F.dayofmonth(close), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    late = F.col("arrival") > deadline
    return pub.groupBy("month_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("weight").cast("double").alias("weight"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("weight"))), F.lit(0.0)).cast("double").alias("late_weight"),
    )


def version_changes(files: DataFrame, pickup_rows: DataFrame, prefix: str = "landing/pickups/") -> DataFrame:
    """For each pickup path with two or more versions: rows added and removed by the latest.

    Versions are ordered by ``modified_at`` then ``file_id``; a path has few
    versions, so the ranking window runs over small per-path partitions. Row
    multisets are compared by grouping on ``(source, cells)`` and counting
    each side, so no row is ever paired with another explicitly.
    """
    w = Window.partitionBy("source").orderBy(F.col("modified_at").desc(), F.col("file_id").desc())
    ranked = (
        files.where(F.col("source").startswith(prefix))
        .select("source", "file_id", "error", F.row_number().over(w).alias("rn"), F.count(F.lit(1)).over(Window.partitionBy("source")).alias("versions"))
        .where(F.col("versions") >= 2)
    )
    pair = ranked.where(F.col("rn") <= 2)
    readable = pair.where(F.col("error").isNull()).select("source", "file_id", "rn")
    rows = (
        pickup_rows.where(F.col("row_no") > 0)
        .groupBy("file_id", "row_no")
        .agg(F.first("cells").alias("cells"))
        .join(readable, "file_id")
    )
    counted = rows.groupBy("source", "cells").agg(
        F.count_if(F.col("rn") == 1).alias("n_latest"), F.count_if(F.col("rn") == 2).alias("n_prev")
    )
    diffs = counted.groupBy("source").agg(
        F.sum(F.greatest(F.col("n_latest") - F.col("n_prev"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("n_prev") - F.col("n_latest"), F.lit(0))).alias("removed"),
    )
    latest = ranked.where(F.col("rn") == 1).select(
        "source", F.col("versions").cast("bigint").alias("versions"), F.col("error").isNull().alias("latest_readable")
    )
    return latest.join(diffs, "source", "left").select(
        "source",
        "versions",
        F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
        "latest_readable",
    )
