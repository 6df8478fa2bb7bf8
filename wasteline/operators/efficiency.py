"""The efficiency index: biohazard pounds per operating-room hour, by month.

Each log is summed per ``(year, month)`` text key *before* the join (joining
raw rows would multiply both sums), so the join sees one row per period on
each side. Period keys are the cell texts with edge space removed and case
kept, so 'March' and 'march' are different periods and do not meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wasteline.functions.dates import month_number, period_label, year_number
from wasteline.functions.numbers import parse_number, round_metric, scaled_ratio
from wasteline.functions.text import clean_label

# Biohazard pounds are scaled by this factor before dividing by surgery hours.
FACTOR = 0.7

PERIOD = ("year", "month")


class EmptyIndexError(ValueError):
    """The two logs share no period, so there is no index to publish."""


def log_rows(log: DataFrame, measure: str, alias: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean one log: period keys, parsed measure; a repeated (file_id, row_no) once.

    Rows that share ``(file_id, row_no)`` are copies of one sheet row, so
    they are dropped with a partial (map-side) aggregate before the shuffle.
    Returns ``file_id, row_no, year, month, <alias>`` plus ``extra`` columns.
    """
    extra = tuple(c for c in extra if c not in ("file_id", "row_no"))
    once = log.select("file_id", "row_no", "year", "month", measure, *extra).distinct()
    return once.select(
        "file_id",
        "row_no",
        clean_label("year").alias("year"),
        clean_label("month").alias("month"),
        parse_number(measure).alias(alias),
        *extra,
    )


def biowaste_rows(biowaste: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return log_rows(biowaste, "weight_lbs", "weight", extra)


def case_rows(cases: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return log_rows(cases, "surgery_hours", "hours", extra)


def sum_by_period(rows: DataFrame, measure: str, total: str, count: str, by=()) -> DataFrame:
    """Sum ``measure`` and count rows per period (and ``by`` columns)."""
    return rows.groupBy(*by, *PERIOD).agg(
        F.sum(measure).alias(total), F.count(F.lit(1)).cast("bigint").alias(count)
    )


def biowaste_monthly(biowaste: DataFrame, by=()) -> DataFrame:
    """``year, month, bio_weight, rows`` per period of the biowaste log."""
    return sum_by_period(biowaste_rows(biowaste, tuple(by)), "weight", "bio_weight", "rows", by)


def case_hours_monthly(cases: DataFrame, by=()) -> DataFrame:
    """``year, month, surg_hours, cases`` per period of the case log."""
    return sum_by_period(case_rows(cases, tuple(by)), "hours", "surg_hours", "cases", by)


def calendar_order(year: str = "year", month: str = "month") -> list:
    """Sort keys placing periods in calendar order, with the texts as tie-breaks."""
    return [year_number(year), month_number(month), F.col(year), F.col(month)]


def join_periods(bio: DataFrame, hours: DataFrame, by=()) -> DataFrame:
    """Inner join of the two monthly sums on exact period text (and ``by``)."""
    return bio.join(hours, [*by, *PERIOD], "inner")


def index_rows(joined: DataFrame, factor: float = FACTOR, by=()) -> DataFrame:
    """Label, unrounded sums, rounded metric and calendar position per period.

    The joined frame has one row per period, so the ranking window works on
    a month-sized table, partitioned by ``by`` when the index is per workbook.
    """
    w = Window.partitionBy(*by).orderBy(*calendar_order()) if by else Window.orderBy(*calendar_order())
    return joined.select(
        *by,
        "year",
        "month",
        period_label("month", "year").alias("label"),
        F.col("bio_weight").cast("double").alias("bio_weight"),
        F.col("surg_hours").cast("double").alias("surg_hours"),
        round_metric(scaled_ratio("bio_weight", "surg_hours", factor)).alias("metric"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def index_with_periods(biowaste: DataFrame, cases: DataFrame, factor: float = FACTOR) -> DataFrame:
    """The index with its ``year`` and ``month`` key texts kept."""
    return index_rows(join_periods(biowaste_monthly(biowaste), case_hours_monthly(cases)), factor)


def efficiency_index(biowaste: DataFrame, cases: DataFrame, factor: float = FACTOR) -> DataFrame:
    """Monthly index over the two logs: ``label, bio_weight, surg_hours, metric, position``."""
    return index_with_periods(biowaste, cases, factor).drop("year", "month")


def unmatched_periods(biowaste: DataFrame, cases: DataFrame) -> DataFrame:
    """Periods found in exactly one log: ``year, month, side, rows``."""
    bio = biowaste_monthly(biowaste).select(*PERIOD, F.col("rows").alias("bio_rows"))
    hrs = case_hours_monthly(cases).select(*PERIOD, F.col("cases").alias("case_rows"))
    both = bio.join(hrs, list(PERIOD), "full_outer")
    return both.where(F.col("bio_rows").isNull() | F.col("case_rows").isNull()).select(
        *PERIOD,
        F.when(F.col("bio_rows").isNotNull(), F.lit("biowaste")).otherwise(F.lit("cases")).alias("side"),
        F.coalesce("bio_rows", "case_rows").cast("bigint").alias("rows"),
    )


def require_overlap(index: DataFrame, biowaste: DataFrame, cases: DataFrame) -> None:
    """Raise ``EmptyIndexError`` naming unmatched periods when the index is empty."""
    if index.isEmpty():
        unmatched = [
            f"{r['side']}: {r['month']} {r['year']}"
            for r in unmatched_periods(biowaste, cases).orderBy("side", "year", "month").collect()
        ]
        raise EmptyIndexError(
            "the two logs share no (year, month) period; check month spelling. "
            f"Unmatched periods: {unmatched}"
        )


def month_spelling_audit(biowaste: DataFrame, cases: DataFrame) -> DataFrame:
    """Period texts the index cannot place: ``log, field, value, rows``.

    A month is valid only as an exact full English month name, a year only
    as four digits; null cells appear as 'nan'.
    """
    from wasteline.functions.dates import is_valid_month, is_valid_year

    def audit(rows: DataFrame, log: str) -> DataFrame:
        fields = rows.select(
            F.explode(
                F.array(
                    F.struct(F.lit("year").alias("field"), F.col("year").alias("value"), is_valid_year("year").alias("ok")),
                    F.struct(F.lit("month").alias("field"), F.col("month").alias("value"), is_valid_month("month").alias("ok")),
                )
            ).alias("f")
        ).select("f.*")
        return (
            fields.where(~F.col("ok"))
            .groupBy("field", "value")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(log).alias("log"), "field", "value", "rows")
        )

    return audit(biowaste_rows(biowaste), "biowaste").unionByName(audit(case_rows(cases), "cases"))


def index_by_workbook(biowaste: DataFrame, cases: DataFrame, factor: float = FACTOR) -> DataFrame:
    """The index computed separately per case workbook (``file_id``)."""
    by = ("file_id",)
    joined = join_periods(biowaste_monthly(biowaste, by), case_hours_monthly(cases, by), by)
    return index_rows(joined, factor, by).select(
        "file_id", "label", "year", "month", "bio_weight", "surg_hours", "metric", "position"
    )


def monthly_change(index: DataFrame) -> DataFrame:
    """Index change against the previous present period (month-sized window)."""
    prev = F.lag("metric").over(Window.orderBy("position"))
    out = index.select("label", "position", "metric", prev.alias("prev_metric"))
    ok = F.col("metric").isNotNull() & F.col("prev_metric").isNotNull() & (F.col("prev_metric") != 0)
    change = F.when(ok, F.col("metric") - F.col("prev_metric"))
    return out.select(
        "label", "position", "metric", "prev_metric",
        change.alias("change"),
        F.when(ok, (F.col("metric") - F.col("prev_metric")) / F.col("prev_metric") * F.lit(100.0)).alias("pct_change"),
    )


def top_months(index: DataFrame, k: int = 5) -> DataFrame:
    """The k periods with the highest metric; ties go to the smaller position."""
    w = Window.orderBy(F.col("metric").desc(), F.col("position"))
    return (
        index.where(F.col("metric").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", "label", "metric", "bio_weight", "surg_hours")
    )


def smoothed(index: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed metric over periods with a metric, in position order.

    The recursion runs as an array fold over the running list of metrics;
    the index has one row per period, so each list is month-sized.
    """
    w = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    a = F.lit(float(alpha))
    fold = F.aggregate(
        F.collect_list("metric").over(w),
        F.lit(None).cast("double"),
        lambda acc, x: F.when(acc.isNull(), x).otherwise(a * x + (F.lit(1.0) - a) * acc),
    )
    return index.where(F.col("metric").isNotNull()).select("label", "position", "metric", fold.alias("smoothed"))


def department_biowaste(biowaste: DataFrame) -> DataFrame:
    """Biohazard pounds per period and department with the department's share of the period."""
    per = sum_by_period(biowaste_rows(biowaste, ("department",)), "weight", "bio_weight", "rows", ("department",))
    total = F.sum("bio_weight").over(Window.partitionBy(*PERIOD))
    return per.select(
        "year", "month", "department",
        F.col("bio_weight").cast("double").alias("bio_weight"),
        F.try_divide(F.col("bio_weight"), F.when(total != 0, total)).alias("share"),
    )


def room_hours(cases: DataFrame) -> DataFrame:
    """Surgery hours, cases and average hours per period and room."""
    per = sum_by_period(case_rows(cases, ("room",)), "hours", "surg_hours", "cases", ("room",))
    return per.select(
        "year", "month", "room",
        F.col("surg_hours").cast("double").alias("surg_hours"),
        "cases",
        (F.col("surg_hours") / F.col("cases")).alias("avg_hours"),
    )


def repeated_cases(cases: DataFrame) -> DataFrame:
    """Case references entered in two or more distinct sheet rows."""
    rows = case_rows(cases, ("case_ref",))
    return (
        rows.groupBy("case_ref")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("entries"),
            F.sum("hours").cast("double").alias("hours"),
            F.count_distinct("file_id").cast("bigint").alias("files"),
        )
        .where(F.col("entries") >= 2)
    )


def log_quality(biowaste: DataFrame, cases: DataFrame) -> DataFrame:
    """Per workbook and log: rows, unplaceable periods, unreadable measures, repeated case refs."""
    from wasteline.functions.dates import is_valid_month, is_valid_year
    from wasteline.functions.numbers import is_number_text

    bad_period = ~(is_valid_year("year") & is_valid_month("month"))

    def per_file(log: DataFrame, measure: str, name: str, extra=()) -> DataFrame:
        once = log.select("file_id", "row_no", "year", "month", measure, *extra).distinct().select(
            "file_id", clean_label("year").alias("year"), clean_label("month").alias("month"), measure, *extra
        )
        counts = once.groupBy("file_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(bad_period).cast("bigint").alias("bad_period"),
            F.count_if(~is_number_text(measure)).cast("bigint").alias("bad_measure"),
        )
        return counts.withColumn("log", F.lit(name)), once

    bio_counts, _ = per_file(biowaste, "weight_lbs", "biowaste")
    case_counts, case_once = per_file(cases, "surgery_hours", "cases", ("case_ref",))
    refs = (
        case_once.groupBy("file_id", "case_ref")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("file_id")
        .agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).cast("bigint").alias("repeated_refs"))
    )
    cols = ["file_id", "log", "rows", "bad_period", "bad_measure", "repeated_refs"]
    return bio_counts.withColumn("repeated_refs", F.lit(0).cast("bigint")).select(*cols).unionByName(
        case_counts.join(refs, "file_id", "left")
        .withColumn("repeated_refs", F.coalesce("repeated_refs", F.lit(0)).cast("bigint"))
        .select(*cols)
    )


def regression(index: DataFrame) -> DataFrame:
    """OLS fit bio_weight = intercept + slope x surg_hours over periods with hours > 0."""
    rows = index.where(F.col("surg_hours") > 0)
    var_x = F.var_pop("surg_hours")
    fit = rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.covar_pop("surg_hours", "bio_weight").alias("cov"),
        var_x.alias("vx"),
        F.var_pop("bio_weight").alias("vy"),
        F.avg("surg_hours").alias("mx"),
        F.avg("bio_weight").alias("my"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("cov") / F.col("vx"))
    r2 = F.when(ok, F.when(F.col("vy") > 0, F.col("cov") * F.col("cov") / (F.col("vx") * F.col("vy"))).otherwise(F.lit(1.0)))
    return fit.select(
        "n",
        slope.alias("slope"),
        F.when(ok, F.col("my") - F.col("cov") / F.col("vx") * F.col("mx")).alias("intercept"),
        r2.alias("r2"),
    )


def as_of(log: DataFrame, cutoff: F.Column) -> DataFrame:
    """Log rows entered by ``cutoff``."""
    return log.where(F.col("logged_at") <= cutoff)


def restatement(biowaste: DataFrame, cases: DataFrame, grace_days: int = 10, factor: float = FACTOR) -> DataFrame:
    """Per valid period of the index: its metric at first close versus today.

    First close of a period is the first day of the following month plus
    ``grace_days``, UTC. A period's metric depends only on its own rows, so
    the first-close sums are conditional sums over rows logged by then: one
    aggregate per log, no per-period recomputation of the index.
    """
    from wasteline.functions.dates import is_valid_month, is_valid_year, period_month_key

    def with_close(rows: DataFrame) -> DataFrame:
        first_day = F.to_date(F.concat(period_month_key("year", "month"), F.lit("-01")))
        close = F.date_add(F.add_months(first_day, 1), grace_days)
        deadline = F.make_timestamp(
            F.year(close), F.month(close), F.dayofmonth(close), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
        )
        return rows.where(is_valid_year("year") & is_valid_month("month")).withColumn(
            "on_time", F.col("logged_at") <= deadline
        )

    bio = with_close(biowaste_rows(biowaste, ("logged_at",)))
    hrs = with_close(case_rows(cases, ("logged_at",)))
    bio_sums = bio.groupBy(*PERIOD).agg(
        F.sum("weight").alias("bio_weight"),
        F.sum(F.when(F.col("on_time"), F.col("weight"))).alias("bio_first"),
        F.count_if("on_time").alias("bio_n"),
    )
    hrs_sums = hrs.groupBy(*PERIOD).agg(
        F.sum("hours").alias("surg_hours"),
        F.sum(F.when(F.col("on_time"), F.col("hours"))).alias("hrs_first"),
        F.count_if("on_time").alias("hrs_n"),
    )
    joined = bio_sums.join(hrs_sums, list(PERIOD))
    first = F.when(
        (F.col("bio_n") > 0) & (F.col("hrs_n") > 0),
        round_metric(scaled_ratio("bio_first", "hrs_first", factor)),
    )
    final = round_metric(scaled_ratio("bio_weight", "surg_hours", factor))
    return joined.select(
        period_label("month", "year").alias("label"),
        first.alias("first_metric"),
        final.alias("final_metric"),
    ).withColumn("delta", F.col("final_metric") - F.col("first_metric"))


def forecast(index: DataFrame, horizon: int = 3) -> DataFrame:
    """Linear-trend forecast of the metric for the next ``horizon`` calendar months.

    Fits metric = a + b x month ordinal by least squares over the periods
    that can be placed in the calendar (four-digit year, full month name)
    and have a metric, then projects the months after the last of them.
    Returns ``month_year, horizon, forecast, n``.
    """
    from wasteline.functions.dates import is_valid_month, is_valid_year

    placed = index.where(is_valid_year("year") & is_valid_month("month") & F.col("metric").isNotNull()).select(
        (F.col("year").cast("int") * 12 + month_number("month") - 1).alias("t"), "metric"
    )
    fit = placed.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("t", "metric").alias("cov"),
        F.var_pop("t").alias("vt"),
        F.avg("t").alias("mt"),
        F.avg("metric").alias("mm"),
        F.max("t").alias("last"),
    )
    slope = F.when(F.col("vt") > 0, F.col("cov") / F.col("vt")).otherwise(F.lit(0.0))
    steps = fit.where(F.col("n") > 0).select(
        "*", slope.alias("b"), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    )
    t = F.col("last") + F.col("h")
    value = F.col("mm") + F.col("b") * (t - F.col("mt"))
    month_year = F.format_string("%04d-%02d", F.floor(t / 12).cast("int"), (t % 12 + 1).cast("int"))
    return steps.select(
        month_year.alias("month_year"),
        F.col("h").cast("int").alias("horizon"),
        round_metric(value).alias("forecast"),
        F.col("n").cast("bigint").alias("n"),
    )
