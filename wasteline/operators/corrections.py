"""Repairs of what hauler exports leave unclear: label spellings, missing labels, unread dates, missing months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wasteline.functions.dates import MONTH_NAMES, month_key
from wasteline.functions.text import fold_label, is_real_label, trim_edges

#: Spreadsheet day numbers count from this day; those up to 60 are left out, as spreadsheets disagree on them.
DAY_ZERO = "1899-12-30"
DAY_NUMBERS = (61, 2958465)
NAMED_DATE = r"^([A-Za-z]+) (\d{1,2}), (\d{4})$"


def canonical_labels(ledger: DataFrame, column: str) -> DataFrame:
    """``column, canonical`` for labels that are spelt otherwise more often.

    Labels are variants of each other when they differ in case or white
    space only; the one with the most rows stands for all, the smallest in
    code-point order where several have as many.
    """
    counts = ledger.where(is_real_label(column)).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    folded = counts.withColumn("folded", fold_label(column))
    chosen = folded.groupBy("folded").agg(F.min_by(column, F.struct(-F.col("n"), F.col(column))).alias("canonical"))
    return folded.join(chosen, "folded").where(F.col(column) != F.col("canonical")).select(column, "canonical")


def conformed(ledger: DataFrame, columns=("site_name", "material_class")) -> DataFrame:
    """The ledger with each label replaced by its most frequent spelling; all rows stay."""
    for column in columns:
        other = canonical_labels(ledger, column)
        merged = ledger.join(other, column, "left").withColumn(column, F.coalesce("canonical", column))
        ledger = merged.select(*ledger.columns)
    return ledger


def month_gaps(ledger: DataFrame) -> DataFrame:
    """Longest runs of calendar months in which a site had no row of a class it otherwise has.

    Pairs are watched from their first month to the last one of the ledger.
    Rows without a site or class are left out.
    """
    number = F.substring("month_year", 1, 4).cast("int") * 12 + F.substring("month_year", 6, 2).cast("int") - 1
    months = ledger.where(is_real_label("site_name") & is_real_label("material_class"))
    months = months.select("site_name", "material_class", number.alias("month")).distinct()
    last = months.agg(F.max("month")).first()[0]
    in_order = Window.partitionBy("site_name", "material_class").orderBy("month")
    following = F.coalesce(F.lead("month").over(in_order), F.lit((last or 0) + 1))
    runs = months.select("site_name", "material_class", (F.col("month") + 1).alias("a"), (following - 1).alias("b")).where("a <= b")
    text = lambda m: F.format_string("%04d-%02d", F.floor(m / 12).cast("int"), m % 12 + 1)
    return runs.select(
        "site_name", "material_class", text(F.col("a")).alias("gap_from"), text(F.col("b")).alias("gap_to"),
        (F.col("b") - F.col("a") + 1).cast("int").alias("months"), (F.col("b") == F.lit(last)).alias("ongoing"),
    )


def recovered_date(text: F.Column | str) -> F.Column:
    """The date of a spreadsheet day number or of a text like 'Nov 2, 2024'; null for all others."""
    text = trim_edges(text)
    number = F.when(text.rlike(r"^[0-9]{2,9}$"), text.try_cast("int"))
    day = F.when(number.between(*DAY_NUMBERS), F.date_add(F.lit(DAY_ZERO).cast("date"), number))
    name = F.lower(F.regexp_extract(text, NAMED_DATE, 1))
    month = F.coalesce(*(F.when(name.isin(m.lower(), m[:3].lower()), F.lit(k)) for k, m in enumerate(MONTH_NAMES, 1)))
    parts = F.concat_ws("-", F.regexp_extract(text, NAMED_DATE, 3), month.cast("string"), F.regexp_extract(text, NAMED_DATE, 2))
    return F.coalesce(day, F.when(month.isNotNull(), F.try_to_timestamp(parts, F.lit("yyyy-M-d"))).cast("date"))


def recovered_rows(groups: DataFrame) -> DataFrame:
    """Undated rows whose date can be read after all, with the fields the ledger would give them."""
    undated = groups.where(F.col("service_date").isNull()).withColumn("service_date", recovered_date("date_text"))
    return undated.where(F.col("service_date").isNotNull()).select(
        F.col("rep_source").alias("source"), F.col("rep_row").alias("row_no"), "service_date",
        month_key("service_date").alias("month_year"), "site_name", "material_class", "weight",
    )


def suspected_doubles(clean: DataFrame) -> DataFrame:
    """Dated rows that agree in day, labels and weight but not in every cell; ``clean`` carries the ticket."""
    rows = clean.where(F.col("service_date").isNotNull() & (F.col("weight") != 0))
    return (
        rows.groupBy(F.to_date("service_date").alias("service_date"), "site_name", "material_class", "weight")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ticket").alias("tickets"))
        .where(F.col("rows") >= 2)
        .withColumn("excess_weight", F.col("weight") * (F.col("rows") - 1))
    )
