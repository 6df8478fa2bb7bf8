"""Summary-page queries over a landing folder: ``fn(spark, base, ...) -> DataFrame``.

All of them start from the clean ledger and its domains (taken from the
unfiltered ledger). Selection parameters follow the page: ``None`` means
all, and any string, even 'ALL', is matched literally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wasteline.functions.text import MISSING_LABEL, clean_label, fold_label, is_real_label
from wasteline.operators import summary as S
from wasteline.plans.pickups import PickupLedger

# Site the summary selections default to: the busiest hospital campus.
DEFAULT_SITE = "Northgate Medical Center"
# Class whose records the record list defaults to.
DEFAULT_MATERIAL = "Biohazard"


def _ledger(spark: SparkSession, base: str) -> PickupLedger:
    return PickupLedger.load(spark, base)


def selection_total(
    spark: SparkSession, base: str, site: str | None = DEFAULT_SITE, material: str | None = None
) -> DataFrame:
    """Total pounds of one selection and its display text."""
    return S.total_weight(S.filter_selection(_ledger(spark, base).records, site, material))


def selection_monthly_trend(
    spark: SparkSession, base: str, site: str | None = DEFAULT_SITE, material: str | None = None
) -> DataFrame:
    """Monthly pounds of one selection, in month order."""
    return S.monthly_trend(S.filter_selection(_ledger(spark, base).records, site, material))


def selection_annual_grid(
    spark: SparkSession,
    base: str,
    site: str | None = DEFAULT_SITE,
    material: str | None = None,
    years: Sequence[str] = S.DEFAULT_YEARS,
) -> DataFrame:
    """Dense year x domain-class grid of one selection."""
    records = _ledger(spark, base).checkpointed_records()
    return S.selection_grid(S.filter_selection(records, site, material), S.labels(records, "material_class"), years)


def filtered_records(
    spark: SparkSession, base: str, site: str | None = None, material: str | None = DEFAULT_MATERIAL
) -> DataFrame:
    """Ledger records of one selection, repeated rows kept."""
    return S.filter_selection(_ledger(spark, base).records, site, material)


def monthly_weight(spark: SparkSession, base: str) -> DataFrame:
    """Pounds and rows per month over the whole ledger, with month position."""
    return S.with_month_position(S.monthly_totals(_ledger(spark, base).records))


def annual_class_totals(spark: SparkSession, base: str) -> DataFrame:
    """Pounds and rows per (year, class label) over every year and label."""
    return S.annual_totals(_ledger(spark, base).records)


def annual_class_pivot(spark: SparkSession, base: str, years: Sequence[str] = S.DEFAULT_YEARS) -> DataFrame:
    """The unfiltered annual grid as one row per domain class with a column per year."""
    ledger = _ledger(spark, base)
    records, domains = ledger.checkpointed_records(), ledger.checkpointed_domains()
    grid = S.selection_grid(records, S.labels(records, "material_class"), years)
    return S.annual_pivot(grid, domains, years)


def all_selection_totals(spark: SparkSession, base: str) -> DataFrame:
    """Totals for every selector state: each site or all, by each class or all."""
    return S.all_selection_totals(_ledger(spark, base).checkpointed_records())


def site_monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    """Monthly pounds and rows for every site label."""
    return S.site_monthly_totals(_ledger(spark, base).records)


def site_class_annual(spark: SparkSession, base: str, years: Sequence[str] = S.DEFAULT_YEARS) -> DataFrame:
    """The dense year x class grid for every domain site."""
    return S.site_class_annual(_ledger(spark, base).checkpointed_records(), years)


def top_sites(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k heaviest sites of each year with their share of the year."""
    return S.top_sites(_ledger(spark, base).checkpointed_records(), k)


def monthly_weight_change(spark: SparkSession, base: str) -> DataFrame:
    """Month-over-month change of total pounds, empty calendar months as zero."""
    return S.monthly_change(_ledger(spark, base).records)


def class_share_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Each class label's share of its year's pounds."""
    return S.class_share_by_year(_ledger(spark, base).records)


def yearly_class_change(spark: SparkSession, base: str) -> DataFrame:
    """Year-over-year change of pounds per domain class."""
    return S.yearly_class_change(_ledger(spark, base).checkpointed_records())


def label_variants(spark: SparkSession, base: str) -> DataFrame:
    """Site and class labels that differ only in case or inner spacing."""
    records = _ledger(spark, base).records
    sides = [F.struct(F.lit(d).alias("dimension"), F.col(c).alias("label")) for d, c in (("site", "site_name"), ("class", "material_class"))]
    labels = (
        records.select(F.inline(F.array(*sides)), "weight")
        .where(is_real_label("label"))
        .groupBy("dimension", "label")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.sum("weight").cast("double").alias("weight"))
        .withColumn("folded", fold_label("label"))
    )
    shared = F.count(F.lit(1)).over(Window.partitionBy("dimension", "folded"))
    return labels.withColumn("n", shared).where(F.col("n") >= 2).select("dimension", "label", "folded", "rows", "weight")


def hauler_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Published pounds and rows per hauler (trimmed text) and month."""
    records = _ledger(spark, base).records_with("hauler")
    return (
        records.withColumn("hauler", clean_label("hauler", MISSING_LABEL))
        .groupBy("hauler", "month_year")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.sum("weight").cast("double").alias("weight"))
    )


def approx_distinct_tickets(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ticket numbers per month (HyperLogLog++, ~1% error)."""
    records = _ledger(spark, base).records_with("ticket")
    return records.groupBy("month_year").agg(
        F.approx_count_distinct("ticket", rsd).cast("double").alias("tickets")
    )


def approx_weight_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile weight per domain class.

    ``percentile_approx`` returns values that occur in the data with a rank
    error of at most ``n / accuracy``.
    """
    records = _ledger(spark, base).records.where(is_real_label("material_class"))
    q = F.percentile_approx("weight", [0.5, 0.9, 0.99], accuracy)
    return records.groupBy("material_class").agg(F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("q")).select(
        "material_class",
        "rows",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def site_class_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly pounds and rows for every (site, class) label pair present.

    The trend of any single-site, single-class selection is one slice of
    this table, so a page can serve every selection without rescanning the
    ledger; all labels are kept, 'nan' and '' included.
    """
    return (
        _ledger(spark, base)
        .records.groupBy("site_name", "material_class", "month_year")
        .agg(F.sum("weight").cast("double").alias("weight"), F.count(F.lit(1)).cast("bigint").alias("rows"))
    )
