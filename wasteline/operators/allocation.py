"""Weight and hours set against those who answer for them: haulers' invoices and departments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteline.functions.numbers import parse_number, round_metric, scaled_ratio
from wasteline.functions.text import trim_edges
from wasteline.operators import efficiency as eff

BILLED = ("hauler", "month_year", "ticket")


def invoice_match(invoices: DataFrame, ledger: DataFrame) -> DataFrame:
    """Billed pounds per hauler, month and ticket against those of the ledger.

    ``ledger`` carries the raw cells ``hauler`` and ``ticket``. Both sides are
    summed up before they meet. Missing texts form groups of their own on the
    billed side and match nothing.
    """
    billed = invoices.select(
        trim_edges("hauler").alias("hauler"), F.col("service_month").alias("month_year"), "ticket", parse_number("billed_lbs").alias("pounds")
    )
    billed = billed.groupBy(*BILLED).agg(F.count(F.lit(1)).alias("lines"), F.sum("pounds").alias("billed_weight"))
    carried = ledger.where(F.col("hauler").isNotNull() & F.col("ticket").isNotNull()).withColumn("hauler", trim_edges("hauler"))
    carried = carried.groupBy(*BILLED).agg(F.count(F.lit(1)).alias("ledger_rows"), F.sum("weight").alias("ledger_weight"))
    return billed.join(carried, list(BILLED), "left").na.fill(0, ["ledger_rows", "ledger_weight"]).withColumn(
        "uncovered", F.greatest(F.col("billed_weight") - F.col("ledger_weight"), F.lit(0.0))
    )


def department_shares(blocks: DataFrame) -> DataFrame:
    """``service_line, department, share``: reserved hours of each department in those of the service line."""
    hours = blocks.select("service_line", "department", parse_number("block_hours").alias("hours"))
    hours = hours.where(F.col("service_line").isNotNull() & F.col("department").isNotNull() & (F.col("hours") > 0))
    held = hours.groupBy("service_line", "department").agg(F.sum("hours").alias("hours"))
    total = held.groupBy("service_line").agg(F.sum("hours").alias("total"))
    return held.join(total, "service_line").select("service_line", "department", (F.col("hours") / F.col("total")).alias("share"))


def index_by_department(biowaste: DataFrame, cases: DataFrame, blocks: DataFrame) -> DataFrame:
    """The efficiency index per department, with surgery hours split by the departments' reserved hours.

    Hours of a service line without reserved hours, and waste without a
    department, stand under a null department, which has no metric; so both
    measures add up to those of the whole index.
    """
    period = list(eff.PERIOD)
    waste = eff.biowaste_monthly(biowaste, ("department",))
    hours = eff.case_hours_monthly(cases, ("service_line",))
    split = hours.join(department_shares(blocks), "service_line", "left").select(
        *period, "department", F.lit(0.0).alias("bio_weight"), (F.col("surg_hours") * F.coalesce("share", F.lit(1.0))).alias("surg_hours")
    )
    both = waste.select(*period, "department", "bio_weight", F.lit(0.0).alias("surg_hours")).unionByName(split)
    sums = both.groupBy(*period, "department").agg(F.sum("bio_weight").alias("bio_weight"), F.sum("surg_hours").alias("surg_hours"))
    sums = sums.join(waste.select(*period).distinct(), period, "left_semi").join(hours.select(*period).distinct(), period, "left_semi")
    ratio = round_metric(scaled_ratio("bio_weight", "surg_hours"))
    return sums.withColumn("metric", F.when(F.col("department").isNotNull(), ratio))
