"""Ledger queries over a landing folder: ``fn(spark, base) -> DataFrame``.

Each function reads the landing tables under ``base`` and returns a lazy
DataFrame; nothing is collected except the four resolved header names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteline.operators import files as files_ops
from wasteline.operators import headers as header_ops
from wasteline.operators import quality
from wasteline.plans.pickups import PickupLedger
from wasteline.sources import tables


def current_pickup_files(spark: SparkSession, base: str) -> DataFrame:
    """Newest readable version of each pickup path, with its version count."""
    return files_ops.current_pickup_files(tables.workbook_files(spark, base))


def header_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Per current file, the positions of the columns taken as date, site, class and weight."""
    ledger = PickupLedger.load(spark, base)
    return header_ops.header_positions(ledger.headers, ledger.names)


def clean_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The typed, de-duplicated pickup ledger: year, month_year, site_name, material_class, weight."""
    return PickupLedger.load(spark, base).records


def ledger_domains(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct sites and classes of the clean ledger: dimension, value, position."""
    return PickupLedger.load(spark, base).domains


def layout_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Distinct normalised header layouts of current files with file and data-row counts."""
    ledger = PickupLedger.load(spark, base)
    return header_ops.layout_inventory(ledger.headers, ledger.data_rows)


def ingest_report(spark: SparkSession, base: str) -> DataFrame:
    """Per workbook version and needed sheet: status and data rows read."""
    return files_ops.ingest_report(
        tables.workbook_files(spark, base),
        tables.pickup_rows(spark, base),
        tables.biowaste_log(spark, base),
        tables.or_case_log(spark, base),
    )


def _ledger_as_of_cutoff(spark: SparkSession, base: str, cutoff) -> PickupLedger:
    from wasteline.functions.dates import utc_timestamp

    return PickupLedger.load(spark, base).as_of(utc_timestamp(cutoff))


def blank_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per current file, data rows dropped because every cell is missing."""
    return quality.blank_rows(PickupLedger.load(spark, base).aligned)


def duplicate_pickups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of equal raw pickup rows that the ledger collapses into one."""
    return quality.duplicate_groups(PickupLedger.load(spark, base).groups_with("ticket"))


def weight_parse_exceptions(spark: SparkSession, base: str) -> DataFrame:
    """Published rows whose weight text was not a number and counted as zero."""
    return quality.weight_exceptions(PickupLedger.load(spark, base).groups)


def ledger_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per current file: rows read, blank, duplicate, undated, published and zero-weight."""
    ledger = PickupLedger.load(spark, base)
    return quality.quality_report(ledger.current, ledger.aligned, ledger.groups)


def source_file_totals(spark: SparkSession, base: str) -> DataFrame:
    """Published rows and pounds credited to each current source file."""
    return quality.source_totals(PickupLedger.load(spark, base).groups)


def late_arrivals(spark: SparkSession, base: str, grace_days: int = 10) -> DataFrame:
    """Per month, rows and pounds that landed after the month closed (plus grace)."""
    return quality.late_arrivals(PickupLedger.load(spark, base).groups, grace_days)


def version_changes(spark: SparkSession, base: str) -> DataFrame:
    """Rows added and removed by the latest version of each re-delivered pickup path."""
    return quality.version_changes(tables.workbook_files(spark, base), tables.pickup_rows(spark, base))


def monthly_weight_as_of(spark: SparkSession, base: str, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Monthly pounds and rows of the ledger rebuilt from what had landed by ``cutoff`` (UTC)."""
    from wasteline.operators import summary

    ledger = _ledger_as_of_cutoff(spark, base, cutoff)
    return summary.monthly_totals(ledger.records)
