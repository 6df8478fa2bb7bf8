"""The clean pickup ledger: alignment, de-duplication and typed records.

A data row is aligned by pairing each cell with its file's normalised header
name. Its *row key* is a 128-bit digest of the ``(name, value)`` pairs of its
non-missing cells. Two rows are equal in every aligned column, missing
equal to missing and absent columns counting as missing, exactly when their
row keys are equal. So de-duplication across files of different layouts is a
plain group-by on 16 bytes and the typed fields: one shuffle, with map-side
partial aggregation collapsing copies before they leave a task, whatever the
share of one group. Cell texts stay where they were read, except those that
a report on unreadable values needs.

Cells compare as raw text before any cleaning, so rows that differ only in a
ticket number or a trailing space both stay, while two identical lines in
overlapping exports collapse to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteline.functions.dates import month_key, parse_service_date, year_key
from wasteline.functions.numbers import is_number_text, parse_number
from wasteline.functions.text import MISSING_LABEL, clean_cell_label, is_missing, is_real_label
from wasteline.operators.headers import numbered_repeats

LEDGER_COLUMNS = ("year", "month_year", "site_name", "material_class", "weight")


def distinct_data_rows(pickup_rows: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct ``(file_id, row_no)`` data rows of current files with their source."""
    return (
        pickup_rows.where(F.col("row_no") > 0)
        .select("file_id", "row_no")
        .distinct()
        .join(current.select("file_id", "source"), "file_id")
    )


def row_key(names: F.Column, cells: F.Column) -> F.Column:
    """Digest of the ``(name, value)`` pairs of the non-missing cells of one row, whatever their order.

    ``zip_with`` pads the shorter array with nulls (a cell beyond the header
    gets the name ''). Each pair and then the row are hashed twice, from
    different seeds, so short numbers are sorted and not texts.
    """

    def digest(*values: F.Column) -> F.Column:
        return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))

    pairs = F.zip_with(names, cells, lambda n, v: F.when(~is_missing(v), digest(F.coalesce(n, F.lit("")), v)))
    return digest(F.sort_array(pairs))


def has_content(cells: F.Column) -> F.Column:
    """True when at least one cell of the raw row is not missing."""
    return F.coalesce(F.exists(cells, lambda v: ~is_missing(v)), F.lit(False))


# Raw fields read from each row: the cells under the four resolved columns.
TEXT_FIELDS = (
    ("service_date", "date_text"),
    ("site_name", "site_text"),
    ("material_class", "class_text"),
    ("weight", "weight_text"),
)
TYPED_FIELDS = ("service_date", "weight", "site_name", "material_class")

# Rows of one sheet are numbered far below this bound (spreadsheets stop at
# 2**20 rows), so ``source rank * ROW_SPAN + row_no`` orders rows by
# (source, row_no) as a single number that a hash aggregate can take the
# minimum of.
ROW_SPAN = 2**31


def with_positions(headers: DataFrame, names: dict[str, str], extra=()) -> DataFrame:
    """Add each file's 1-based position of the resolved names (and ``extra`` headers); 0 when absent."""
    cols = [F.array_position("headers", F.lit(names[c])).cast("int").alias(f"{t}_pos") for c, t in TEXT_FIELDS]
    cols += [F.array_position("headers", F.lit(h)).cast("int").alias(f"{h}_pos") for h in extra]
    return headers.select("*", *cols)


def _cell_at(cells: F.Column, pos: F.Column) -> F.Column:
    """The cell at a 1-based position, null when absent or missing."""
    value = F.when(pos > 0, F.try_element_at(cells, pos))
    return F.when(~is_missing(value), value)


def aligned_rows(pickup_rows: DataFrame, headers: DataFrame, extra=(), carried=()) -> DataFrame:
    """Data rows of current files with their row key and raw field texts.

    Returns ``source, source_rank, file_id, row_no, loaded_at, blank, key``,
    the raw texts of the resolved columns (``date_text`` ...) and of
    ``extra`` headers; repeated copies of one ``(file_id, row_no)`` are still
    present. ``headers`` comes from ``with_positions``, and its ``carried``
    columns are kept. The texts are read
    from the cells by position, so filters on them never re-evaluate the key;
    ``blank`` comes from the raw cells for the same reason.
    """
    data = pickup_rows.where(F.col("row_no") > 0).select("file_id", "row_no", "cells", "loaded_at")
    per_file = headers.select(
        "file_id", "source", "source_rank", numbered_repeats(F.col("headers")).alias("headers"),
        *[f"{t}_pos" for _, t in TEXT_FIELDS], *[f"{h}_pos" for h in extra], *carried,
    )
    cells = F.col("cells")
    return data.join(per_file, "file_id").select(
        "source",
        "source_rank",
        "file_id",
        "row_no",
        "loaded_at",
        (~has_content(cells)).alias("blank"),
        row_key(F.col("headers"), cells).alias("key"),
        *[_cell_at(cells, F.col(f"{t}_pos")).alias(t) for _, t in TEXT_FIELDS],
        *[_cell_at(cells, F.col(f"{h}_pos")).alias(h) for h in extra],
        *carried,
    )


def with_clean_fields(rows: DataFrame, no_site: str = MISSING_LABEL, no_class: str = MISSING_LABEL) -> DataFrame:
    """Add the typed ledger fields parsed from the raw field texts.

    ``service_date`` is null when the date does not parse; ``weight`` is 0
    for a missing or non-numeric text; missing labels become ``no_site`` and
    ``no_class``.
    """
    return (
        rows.withColumn("service_date", parse_service_date("date_text"))
        .withColumn("weight", parse_number("weight_text"))
        .withColumn("site_name", clean_cell_label("site_text", no_site))
        .withColumn("material_class", clean_cell_label("class_text", no_class))
    )


def distinct_rows(aligned: DataFrame, extra=(), **labels: str) -> DataFrame:
    """Non-blank distinct rows with their typed fields: the de-duplicated ledger.

    The fields are functions of the row, so they join the key as grouping
    columns; with no aggregate functions the de-duplication is a hash
    aggregate with a map-side partial step, whatever the share of one group.
    ``labels`` are those of ``with_clean_fields``; as they are no part of the
    key, they never make rows equal.
    """
    rows = with_clean_fields(aligned.where(~F.col("blank")), **labels)
    return rows.select("key", *TYPED_FIELDS, *extra).distinct()


def faulty_texts() -> list[F.Column]:
    """The raw texts that reports show: all of an undated row, else a weight that is not a number."""
    undated = F.col("service_date").isNull()
    texts = [F.when(undated, F.col(t)).alias(t) for _, t in TEXT_FIELDS if t != "weight_text"]
    return [*texts, F.when(undated | ~is_number_text("weight_text"), F.col("weight_text")).alias("weight_text")]


def key_groups(aligned: DataFrame, extra=()) -> DataFrame:
    """Non-blank rows grouped by row key, with lineage and clean fields.

    Returns ``key, rep_source, rep_row, copies, files, arrival``, the typed
    fields, ``weighed`` (the weight cell holds a number), the raw texts of
    ``faulty_texts`` and ``extra``. The representative is the smallest
    ``(source, row_no)`` of the group, ``copies`` counts distinct
    ``(file_id, row_no)`` rows, ``files`` distinct files and ``arrival`` the
    earliest ``loaded_at``.

    Two hash-aggregation levels, each with a map-side partial step: per
    ``(key, file_id)`` (repeated copies of a row collapse before the
    shuffle), then per ``key``, so even a group holding a large share of all
    rows reaches the final task as one partial row per upstream task. The
    representative is tracked as one number (see ``ROW_SPAN``) so that every
    aggregate buffer is fixed-width.
    """
    rows = with_clean_fields(aligned.where(~F.col("blank"))).select(
        "key", "file_id", "row_no", "loaded_at", *TYPED_FIELDS, *extra, *faulty_texts(),
        is_number_text("weight_text").alias("weighed"),
        (F.col("source_rank").cast("bigint") * F.lit(ROW_SPAN) + F.col("row_no")).alias("rep_code"),
    )
    group = ["key", *TYPED_FIELDS, "weighed", *(t for _, t in TEXT_FIELDS), *extra]
    per_file = rows.groupBy(*group, "file_id").agg(
        F.min("rep_code").alias("rep_code"),
        F.count_distinct("row_no").alias("copies"),
        F.min("loaded_at").alias("arrival"),
    )
    groups = per_file.groupBy(*group).agg(
        F.min("rep_code").alias("rep_code"),
        F.sum("copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.min("arrival").alias("arrival"),
    )
    return groups.select(
        "*",
        F.floor(F.col("rep_code") / F.lit(ROW_SPAN)).cast("int").alias("rep_rank"),
        (F.col("rep_code") % F.lit(ROW_SPAN)).alias("rep_row"),
    )


def with_rep_source(groups: DataFrame, ranks: DataFrame) -> DataFrame:
    """Resolve the representative's source name from its rank (a per-file table)."""
    names = ranks.select(F.col("source_rank").alias("rep_rank"), F.col("source").alias("rep_source"))
    return groups.join(names, "rep_rank").drop("rep_code")


def ledger_records(clean: DataFrame, extra=()) -> DataFrame:
    """Project dated rows to the five ledger columns (plus ``extra``). Equal-looking rows all stay."""
    return clean.where(F.col("service_date").isNotNull()).select(
        year_key("service_date").alias("year"),
        month_key("service_date").alias("month_year"),
        "site_name",
        "material_class",
        F.col("weight").cast("double").alias("weight"),
        *extra,
    )


def dimension_values(ledger: DataFrame) -> DataFrame:
    """Sorted site and class domains: ``dimension, value, position``.

    Values 'nan' and '' are left out; ``position`` ranks values in code-point
    order within a dimension. Domains are small (one row per label), so the
    final ranking window runs on already-aggregated data.
    """
    from pyspark.sql import Window

    pairs = ledger.select("site_name", "material_class").distinct()
    sides = [F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value")) for d, c in (("site", "site_name"), ("class", "material_class"))]
    values = pairs.select(F.inline(F.array(*sides))).where(is_real_label("value")).distinct()
    w = Window.partitionBy("dimension").orderBy("value")
    return values.select("dimension", "value", F.row_number().over(w).cast("int").alias("position"))
