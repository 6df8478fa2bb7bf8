"""Header rows of pickup exports: normalisation, layouts and column resolution.

Hauler exports name their columns differently (order, case, spacing, short
names). Each file's header row (``row_no = 0``) is normalised; the ledger
then aligns files by normalised header name and resolves the four columns it
needs against one combined header list over all files.

Only the resolution result (four names) and, on failure, the distinct header
names reach the Spark driver; both are bounded by the header vocabulary, not
by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteline.functions.text import is_missing, normalize_header

# Canonical ledger columns and the normalised header each one is resolved from.
TARGETS = (
    ("service_date", "service date"),
    ("site_name", "site name"),
    ("material_class", "material class"),
    ("weight", "weight (lbs)"),
)


class HeaderResolutionError(ValueError):
    """A required ledger column matches no header of any current file."""


class HeaderCollisionError(ValueError):
    """Columns of one file have the same normalised header."""


def file_headers(pickup_rows: DataFrame, current: DataFrame) -> DataFrame:
    """One row per current file: ``file_id, source, [source_rank,] raw_headers, headers``.

    ``headers`` are the normalised names, left to right; a null or empty
    header becomes ''. Repeated copies of a header row collapse to one. A
    file without a header row has null ``raw_headers`` and no ``headers``.
    """
    header_rows = (
        pickup_rows.where(F.col("row_no") == 0)
        .groupBy("file_id")
        .agg(F.first("cells").alias("raw_headers"))
    )
    keep = [c for c in ("file_id", "source", "source_rank") if c in current.columns]
    names = F.coalesce(F.transform("raw_headers", normalize_header), F.array().cast("array<string>"))
    return current.select(*keep).join(header_rows, "file_id", "left").select(*keep, "raw_headers", names.alias("headers"))


def numbered_repeats(headers: F.Column) -> F.Column:
    """The names with the second and later columns of one name told apart, so that the first keeps it."""

    def name(header: F.Column, place: F.Column) -> F.Column:
        before = F.size(F.filter(F.slice(headers, 1, place), lambda other: other == header))
        return F.when((before > 0) & (header != ""), F.concat(header, F.lit("\x00"), before.cast("string"))).otherwise(header)

    return F.transform(headers, name)


def colliding_names(headers: F.Column) -> F.Column:
    """Names that two or more columns of a file share, each once, in code-point order."""
    repeated = F.filter(headers, lambda h: (h != "") & (F.size(F.filter(headers, lambda other: other == h)) > 1))
    return F.array_sort(F.array_distinct(repeated))


def header_audit(headers: DataFrame, pickup_rows: DataFrame) -> DataFrame:
    """Per current file, whether a ledger build can tell its columns apart.

    ``headers`` counts named columns, ``colliding`` lists the names that
    several columns share, and ``unnamed`` counts the cell positions that
    hold values in some data row but have no header. ``ready`` files have a
    header row and no colliding names.
    """
    names = headers.select("file_id", "headers")
    unnamed = F.filter(
        F.transform("cells", lambda v, i: F.when(~is_missing(v) & (F.coalesce(F.get("headers", i), F.lit("")) == ""), i)),
        lambda i: i.isNotNull(),
    )
    places = (
        pickup_rows.where(F.col("row_no") > 0)
        .join(names, "file_id")
        .select("file_id", F.explode(unnamed).alias("place"))
        .distinct()
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("unnamed"))
    )
    has_header = F.col("raw_headers").isNotNull()
    audited = headers.withColumn("colliding", colliding_names(F.col("headers"))).join(places, "file_id", "left")
    return audited.select(
        "source",
        has_header.alias("has_header"),
        F.size(F.filter("headers", lambda h: h != "")).cast("bigint").alias("headers"),
        "colliding",
        F.coalesce("unnamed", F.lit(0)).cast("bigint").alias("unnamed"),
        (has_header & (F.size("colliding") == 0)).alias("ready"),
    )


def require_distinct_names(headers: DataFrame, shown: int = 20) -> None:
    """Raise ``HeaderCollisionError`` naming sources and headers when columns of a file share a name."""
    found = headers.select("source", colliding_names(F.col("headers")).alias("names")).where(F.size("names") > 0)
    first = found.orderBy("source").limit(shown + 1).collect()
    if first:
        listed = "; ".join(f"{row['source']}: {', '.join(row['names'])}" for row in first[:shown])
        raise HeaderCollisionError(f"columns share a header in {listed}{' and more' if len(first) > shown else ''}")


def combined_header_list(headers: DataFrame) -> DataFrame:
    """Distinct non-empty normalised names with their first occurrence.

    Files are taken in source order (code point) and headers left to right;
    ``first_source`` and ``first_pos`` locate the first occurrence, which
    gives the combined list its order.
    """
    exploded = headers.select("source", F.posexplode("headers").alias("pos", "name"))
    return (
        exploded.where(F.col("name") != "")
        .groupBy("name")
        .agg(F.min(F.struct("source", "pos")).alias("first"))
        .select("name", F.col("first.source").alias("first_source"), F.col("first.pos").alias("first_pos"))
    )


def resolve_targets(header_list: DataFrame, targets=TARGETS) -> DataFrame:
    """One row with the chosen header name for each target (null when none).

    The target itself wins when listed; otherwise the first listed name that
    contains the target or is contained in it.
    """
    aggs = []
    for column, target in targets:
        t = F.lit(target)
        exact = F.col("name") == t
        loose = (F.instr(t, F.col("name")) > 0) | (F.instr(F.col("name"), t) > 0)
        rank = F.when(exact | loose, F.struct((~exact).cast("int"), "first_source", "first_pos"))
        aggs.append(F.min_by("name", rank).alias(column))
    return header_list.agg(*aggs)


def resolved_names(header_list: DataFrame, targets=TARGETS) -> dict[str, str]:
    """Resolve the targets and return ``{column: header name}``.

    Raises ``HeaderResolutionError`` naming the target and listing the
    headers found when a target has no candidate.
    """
    row = resolve_targets(header_list, targets).first()
    result = {column: (row[column] if row is not None else None) for column, _ in targets}
    missing = [target for column, target in targets if result[column] is None]
    if missing:
        names = [
            r["name"]
            for r in header_list.orderBy("first_source", "first_pos").select("name").collect()
        ]
        raise HeaderResolutionError(
            f"cannot resolve required column(s) {missing}; headers found: {names}"
        )
    return result


def header_positions(headers: DataFrame, names: dict[str, str]) -> DataFrame:
    """Per file, the 1-based position of each resolved name (null when absent)."""
    cols = []
    for column, label in (
        ("service_date", "date_pos"),
        ("site_name", "site_pos"),
        ("material_class", "class_pos"),
        ("weight", "weight_pos"),
    ):
        pos = F.array_position("headers", F.lit(names[column])).cast("int")
        cols.append(F.when(pos > 0, pos).alias(label))
    return headers.select("source", *cols)


def layout_inventory(headers: DataFrame, data_rows: DataFrame) -> DataFrame:
    """Distinct normalised header layouts with their file and data-row counts.

    ``data_rows`` holds the distinct ``(file_id, row_no)`` data rows of the
    current files.
    """
    per_file = data_rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        headers.join(per_file, "file_id", "left")
        .groupBy("headers")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("data_rows"),
        )
    )
