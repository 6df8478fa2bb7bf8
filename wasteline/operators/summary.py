"""Summaries of the clean ledger for the reporting page.

Inputs are ledger DataFrames with ``year, month_year, site_name,
material_class, weight``. Every summary aggregates first (partial aggregate
on the map side, one small shuffle on the grouping keys) and applies
windows or dense-grid completion only to the aggregated, label- or
month-sized result.

Dense grids (every year x every domain class, every site x class) start from
a distributed table of labels, each of which expands to its own cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wasteline.functions.numbers import format_quantity, format_whole
from wasteline.functions.text import is_real_label

# Years of the annual grid unless the caller lists others.
DEFAULT_YEARS = ("2024", "2025", "2026")

def filter_selection(ledger: DataFrame, site: str | None = None, material: str | None = None) -> DataFrame:
    """Rows of one selector state. ``None`` means all; strings match exactly."""
    if site is not None:
        ledger = ledger.where(F.col("site_name") == F.lit(site))
    if material is not None:
        ledger = ledger.where(F.col("material_class") == F.lit(material))
    return ledger


def labels(ledger: DataFrame, column: str) -> DataFrame:
    """The selector domain of ``column``: its distinct real labels, in no order."""
    return ledger.select(column).where(is_real_label(column)).distinct()


def _text_array(values: Sequence[str]) -> F.Column:
    return F.array(*[F.lit(str(v)) for v in values]).cast("array<string>")


def _all_values(domain: DataFrame) -> F.Column:
    """Every value of a one-column domain as an array, computed once by a scalar subquery."""
    return domain.agg(F.collect_list(domain.columns[0])).scalar()


def total_weight(selected: DataFrame) -> DataFrame:
    """One row: ``total_weight`` (0 when empty) and its display text."""
    total = F.coalesce(F.sum("weight"), F.lit(0.0)).cast("double")
    return selected.agg(total.alias("total_weight")).select(
        "total_weight", format_quantity("total_weight").alias("displayed")
    )


def monthly_totals(selected: DataFrame) -> DataFrame:
    """``month_year, weight, rows`` per month present."""
    return selected.groupBy("month_year").agg(
        F.sum("weight").cast("double").alias("weight"), F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def with_month_position(monthly: DataFrame) -> DataFrame:
    """Add ``position``: the month's rank in text order (a month-sized window)."""
    return monthly.withColumn("position", F.row_number().over(Window.orderBy("month_year")).cast("int"))


def monthly_trend(selected: DataFrame) -> DataFrame:
    """``month_year, weight, displayed, position`` for the selection."""
    monthly = with_month_position(monthly_totals(selected))
    return monthly.select("month_year", "weight", format_whole("weight").alias("displayed"), "position")


def annual_totals(selected: DataFrame) -> DataFrame:
    """``year, material_class, weight, rows`` per pair present, every label included."""
    return selected.groupBy("year", "material_class").agg(
        F.sum("weight").cast("double").alias("weight"), F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def selection_grid(selected: DataFrame, classes: DataFrame, years: Sequence[str] = DEFAULT_YEARS) -> DataFrame:
    """``year, material_class, weight`` for every listed year and domain class."""
    cells = classes.select(F.explode(_text_array(years)).alias("year"), "material_class")
    sums = selected.groupBy("year", "material_class").agg(F.sum("weight").alias("w"))
    return cells.join(sums, ["year", "material_class"], "left").select(
        "year", "material_class", F.coalesce("w", F.lit(0.0)).cast("double").alias("weight")
    )


def annual_pivot(grid: DataFrame, domains: DataFrame, years: Sequence[str] = DEFAULT_YEARS) -> DataFrame:
    """One row per domain class with one ``y<year>`` column per listed year."""
    years = [str(y) for y in years]
    pivoted = grid.groupBy("material_class").pivot("year", years).agg(F.sum("weight"))
    classes = domains.where(F.col("dimension") == "class").select(
        F.col("value").alias("material_class"), "position"
    )
    cols = [F.coalesce(F.col(f"`{y}`"), F.lit(0.0)).cast("double").alias(f"y{y}") for y in years]
    return classes.join(pivoted, "material_class", "left").select("material_class", *cols, "position")


def all_selection_totals(ledger: DataFrame) -> DataFrame:
    """Totals for every (site or all) x (class or all) selector state.

    One aggregate with a CUBE over (site, class) computes every total in a
    single pass; each site (and the null that stands for all) expands to every class.
    """
    cube = (
        ledger.cube("site_name", "material_class")
        .agg(F.sum("weight").alias("w"), F.grouping_id().alias("g"))
        .select(
            F.when(F.col("g").bitwiseAND(2) == 0, F.col("site_name")).alias("site"),
            F.when(F.col("g").bitwiseAND(1) == 0, F.col("material_class")).alias("material"),
            "w",
        )
    )
    every = ledger.sparkSession.range(1).select(F.lit(None).cast("string").alias("site"))
    sites = labels(ledger, "site_name").withColumnRenamed("site_name", "site").unionByName(every)
    materials = F.concat(_all_values(labels(ledger, "material_class")), F.array(F.lit(None).cast("string")))
    keys = sites.select("site", F.explode(materials).alias("material"))
    joined = keys.join(
        cube,
        keys["site"].eqNullSafe(cube["site"]) & keys["material"].eqNullSafe(cube["material"]),
        "left",
    )
    total = F.coalesce(cube["w"], F.lit(0.0)).cast("double")
    return joined.select(
        keys["site"], keys["material"], total.alias("total_weight"), format_quantity(total).alias("displayed")
    )


def site_monthly_totals(ledger: DataFrame) -> DataFrame:
    """``site_name, month_year, weight, rows`` for every site label present."""
    return ledger.groupBy("site_name", "month_year").agg(
        F.sum("weight").cast("double").alias("weight"), F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def site_class_annual(ledger: DataFrame, years: Sequence[str] = DEFAULT_YEARS) -> DataFrame:
    """Dense ``site x year x class`` grid over the domains."""
    sums = ledger.groupBy("site_name", "year", "material_class").agg(F.sum("weight").alias("w"))
    keys = (
        labels(ledger, "site_name")
        .select("site_name", F.explode(_text_array(years)).alias("year"))
        .select("*", F.explode(_all_values(labels(ledger, "material_class"))).alias("material_class"))
    )
    return keys.join(sums, ["site_name", "year", "material_class"], "left").select(
        "site_name", "year", "material_class", F.coalesce("w", F.lit(0.0)).cast("double").alias("weight")
    )


def top_sites(ledger: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` sites with the most pounds, with their share of the year."""
    per_site = ledger.groupBy("year", "site_name").agg(F.sum("weight").alias("weight"))
    year_total = per_site.groupBy("year").agg(F.sum("weight").alias("year_weight"))
    ranked = per_site.where(is_real_label("site_name")).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("year").orderBy(F.col("weight").desc(), F.col("site_name"))),
    )
    return (
        ranked.where(F.col("rank") <= k)
        .join(year_total, "year")
        .select(
            "year",
            F.col("rank").cast("int").alias("rank"),
            "site_name",
            F.col("weight").cast("double").alias("weight"),
            F.try_divide("weight", F.when(F.col("year_weight") != 0, F.col("year_weight"))).alias("share"),
        )
    )


def monthly_change(ledger: DataFrame) -> DataFrame:
    """Month-over-month change over every calendar month between the first and last."""
    monthly = monthly_totals(ledger)
    span = monthly.agg(F.min("month_year").alias("lo"), F.max("month_year").alias("hi"))
    months = span.select(
        F.explode(
            F.sequence(
                F.to_date(F.concat("lo", F.lit("-01"))),
                F.to_date(F.concat("hi", F.lit("-01"))),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("d")
    ).select(F.date_format("d", "yyyy-MM").alias("month_year"))
    dense = months.join(monthly, "month_year", "left").select(
        "month_year", F.coalesce("weight", F.lit(0.0)).cast("double").alias("weight")
    )
    prev = F.lag("weight").over(Window.orderBy("month_year"))
    out = dense.withColumn("prev_weight", prev).withColumn("change", F.col("weight") - F.col("prev_weight"))
    pct = F.try_divide(F.col("change"), F.when(F.col("prev_weight") != 0, F.col("prev_weight"))) * F.lit(100.0)
    return out.select("month_year", "weight", "prev_weight", "change", pct.alias("pct_change"))


def class_share_by_year(ledger: DataFrame) -> DataFrame:
    """Each class's share of its year's pounds, every label included."""
    per = annual_totals(ledger)
    year_total = F.sum("weight").over(Window.partitionBy("year"))
    return per.select(
        "year",
        "material_class",
        "weight",
        F.try_divide(F.col("weight"), F.when(year_total != 0, year_total)).alias("share"),
    )


def yearly_class_change(ledger: DataFrame) -> DataFrame:
    """Year-over-year change per domain class over every year between the first and last."""
    span = ledger.agg(F.sequence(F.min("year").cast("int"), F.max("year").cast("int"))).scalar()
    keys = labels(ledger, "material_class").select("material_class", F.explode(span).alias("y"))
    keys = keys.select("material_class", F.lpad(F.col("y").cast("string"), 4, "0").alias("year"))
    sums = annual_totals(ledger).select("year", "material_class", F.col("weight").alias("w"))
    dense = keys.join(sums, ["year", "material_class"], "left").select(
        "material_class", "year", F.coalesce("w", F.lit(0.0)).cast("double").alias("weight")
    )
    prev = F.lag("weight").over(Window.partitionBy("material_class").orderBy("year"))
    return dense.withColumn("prev_weight", prev).withColumn("change", F.col("weight") - F.col("prev_weight"))


def summary_rows(selected: DataFrame, classes: DataFrame, years: Sequence[str] = DEFAULT_YEARS) -> DataFrame:
    """Total, monthly trend and annual grid of one selection in one pass.

    The selection is summed once per month and class. Each sum then counts
    towards the total, its month and its grid cell. Zero rows for the total
    and for every listed year and domain class make the result dense.
    """
    none = F.lit(None).cast("string")

    def part(kind, key1, key2, weight, listed):
        fields = {"kind": F.lit(kind), "key1": key1, "key2": key2, "weight": weight, "listed": F.lit(listed)}
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    sums = selected.groupBy("year", "month_year", "material_class").agg(F.sum("weight").cast("double").alias("w"))
    counted = sums.select(
        F.inline(
            F.array(
                part("total", none, none, F.col("w"), True),
                part("month", F.col("month_year"), none, F.col("w"), True),
                part("grid", F.col("year"), F.col("material_class"), F.col("w"), False),
            )
        )
    )
    zero = F.lit(0.0)
    total = selected.sparkSession.range(1).select(F.inline(F.array(part("total", none, none, zero, True))))
    cells = classes.select("material_class", F.explode(_text_array(years)).alias("year"))
    cells = cells.select(F.inline(F.array(part("grid", F.col("year"), F.col("material_class"), zero, True))))
    rows = counted.unionByName(total).unionByName(cells).groupBy("kind", "key1", "key2")
    shown = F.when(F.col("kind") == "total", format_quantity("weight")).when(F.col("kind") == "month", format_whole("weight"))
    return (
        rows.agg(F.sum("weight").alias("weight"), F.max("listed").alias("listed"))
        .where("listed")
        .select("kind", "key1", "key2", "weight", shown.alias("displayed"))
    )
