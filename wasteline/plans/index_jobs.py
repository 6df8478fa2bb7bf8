"""Efficiency-index queries over a landing folder: ``fn(spark, base) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wasteline.operators import efficiency as eff
from wasteline.sources import tables


def biowaste_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Biohazard pounds and row count per (year, month) text of the biowaste log."""
    return eff.biowaste_monthly(tables.biowaste_log(spark, base))


def case_hours_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Surgery hours and case count per (year, month) text of the case log."""
    return eff.case_hours_monthly(tables.or_case_log(spark, base))


def efficiency_index(spark: SparkSession, base: str) -> DataFrame:
    """0.7 x biohazard pounds per surgery hour, per month present in both logs."""
    return eff.efficiency_index(tables.biowaste_log(spark, base), tables.or_case_log(spark, base))


def unmatched_periods(spark: SparkSession, base: str) -> DataFrame:
    """Periods present in only one of the two logs."""
    return eff.unmatched_periods(tables.biowaste_log(spark, base), tables.or_case_log(spark, base))


def _logs(spark: SparkSession, base: str):
    return tables.biowaste_log(spark, base), tables.or_case_log(spark, base)


def month_spelling_audit(spark: SparkSession, base: str) -> DataFrame:
    """Year and month texts the index cannot place in the calendar, with row counts."""
    return eff.month_spelling_audit(*_logs(spark, base))


def index_by_workbook(spark: SparkSession, base: str) -> DataFrame:
    """The efficiency index computed separately for each case workbook."""
    return eff.index_by_workbook(*_logs(spark, base))


def index_monthly_change(spark: SparkSession, base: str) -> DataFrame:
    """Change of the index against the previous present period."""
    return eff.monthly_change(eff.efficiency_index(*_logs(spark, base)))


def index_top_months(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k periods with the highest index."""
    return eff.top_months(eff.efficiency_index(*_logs(spark, base)), k)


def index_smoothed(spark: SparkSession, base: str, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed index over periods with a metric."""
    return eff.smoothed(eff.efficiency_index(*_logs(spark, base)), alpha)


def department_biowaste(spark: SparkSession, base: str) -> DataFrame:
    """Biohazard pounds per period and producing department, with share of the period."""
    return eff.department_biowaste(tables.biowaste_log(spark, base))


def room_hours_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Surgery hours, cases and average hours per period and operating room."""
    return eff.room_hours(tables.or_case_log(spark, base))


def repeated_cases(spark: SparkSession, base: str) -> DataFrame:
    """Case references entered in two or more sheet rows."""
    return eff.repeated_cases(tables.or_case_log(spark, base))


def log_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per case workbook and log: unplaceable periods, unreadable measures, repeated refs."""
    return eff.log_quality(*_logs(spark, base))


def index_regression(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares fit of monthly biohazard pounds against surgery hours."""
    return eff.regression(eff.efficiency_index(*_logs(spark, base)))


def index_forecast(spark: SparkSession, base: str, horizon: int = 3) -> DataFrame:
    """Linear-trend forecast of the index for the next calendar months."""
    return eff.forecast(eff.index_with_periods(*_logs(spark, base)), horizon)


def index_as_of(spark: SparkSession, base: str, cutoff: str = "2025-07-01 00:00:00") -> DataFrame:
    """The index from only the log rows entered by ``cutoff`` (UTC); empty when nothing joins."""
    from wasteline.functions.dates import utc_timestamp

    ts = utc_timestamp(cutoff)
    bio, cases = _logs(spark, base)
    return eff.efficiency_index(eff.as_of(bio, ts), eff.as_of(cases, ts))


def index_restatement(spark: SparkSession, base: str, grace_days: int = 10) -> DataFrame:
    """Per valid period: the index at first close, today, and the difference."""
    return eff.restatement(*_logs(spark, base), grace_days=grace_days)


def biohazard_reconciliation(spark: SparkSession, base: str, material: str = "Biohazard") -> DataFrame:
    """Ledger biohazard pounds against logged biohazard pounds per calendar month."""
    from pyspark.sql import functions as F

    from wasteline.functions.dates import period_month_key
    from wasteline.plans.pickups import PickupLedger

    ledger = (
        PickupLedger.load(spark, base)
        .records.where(F.col("material_class") == F.lit(material))
        .groupBy("month_year")
        .agg(F.sum("weight").alias("ledger_weight"))
    )
    logged = (
        eff.biowaste_monthly(tables.biowaste_log(spark, base))
        .select(period_month_key("year", "month").alias("month_year"), "bio_weight")
        .where(F.col("month_year").isNotNull())
        .groupBy("month_year")
        .agg(F.sum("bio_weight").alias("log_weight"))
    )
    both = ledger.join(logged, "month_year", "full_outer")
    lw = F.coalesce("ledger_weight", F.lit(0.0)).cast("double")
    gw = F.coalesce("log_weight", F.lit(0.0)).cast("double")
    return both.select("month_year", lw.alias("ledger_weight"), gw.alias("log_weight"), (lw - gw).alias("diff"))
