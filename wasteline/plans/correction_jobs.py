"""Jobs that trace, repair and reconcile the ledger: ``fn(spark, base) -> DataFrame``.

Each job that keeps its result publishes it as a run of its own output under
``root`` (see ``sources.publish``) and returns what it wrote; the ledger
itself stays as it is.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteline.operators import allocation, corrections, history, quality
from wasteline.operators import headers as header_ops
from wasteline.operators import ledger as ledger_ops
from wasteline.plans.pickups import PickupLedger
from wasteline.plans.refresh import default_root
from wasteline.session import ensure_checkpoint_dir
from wasteline.sources import publish, tables

log = logging.getLogger(__name__)

NO_SITE, NO_CLASS = "Unknown Site", "Unclassified"


def _published(spark: SparkSession, base: str, root: str | None, output: str, rows: DataFrame, with_domains: bool = False) -> DataFrame:
    """Write the rows, and the domains of their labels if wanted, as one run; return the written rows."""
    run = publish.RunWriter.start(spark, root or default_root(spark, base), output)
    counts = {"rows": run.write(rows, "rows")}
    written = spark.read.schema(rows.schema).parquet(f"{run.path}/rows")
    if with_domains:
        counts["domains"] = run.write(ledger_ops.dimension_values(written), "domains")
    run.commit(counts)
    log.info("published %s run %s with %s", output, run.run_id, counts)
    return written


def ledger_history(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every past state of the ledger as dated rows, written as a table."""
    ensure_checkpoint_dir(spark)
    rows = history.ledger_history(tables.workbook_files(spark, base), tables.pickup_rows(spark, base))
    return _published(spark, base, root, "ledger_history", rows)


def monthly_close(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Each month's pounds as known at every monthly close.

    Closes that an earlier run recorded are taken over as they are; a run
    adds those that have come since.
    """
    root = root or default_root(spark, base)
    closes = history.monthly_closes(ledger_history(spark, base, root), tables.workbook_files(spark, base))
    recorded = publish.read_latest(spark, root, "monthly_close", "rows", schema=closes.schema, optional=True)
    last = recorded.agg(F.max("close_month")).first()[0]
    new = closes if last is None else closes.where(F.col("close_month") > last)
    return _published(spark, base, root, "monthly_close", recorded.unionByName(new))


def header_audit(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Per current pickup file, missing, colliding and unnamed headers; ``strict`` fails on a collision."""
    ledger = PickupLedger.load(spark, base)
    if strict:
        header_ops.require_distinct_names(ledger.headers)
    return header_ops.header_audit(ledger.headers, ledger.rows)


def hauler_invoice_match(spark: SparkSession, base: str) -> DataFrame:
    """Invoiced pounds per hauler, month and ticket, and how many of them the ledger does not carry."""
    ledger = PickupLedger.load(spark, base).records_with("hauler", "ticket")
    return allocation.invoice_match(tables.read_table(spark, base, "hauler_invoices"), ledger)


def index_by_department(spark: SparkSession, base: str) -> DataFrame:
    """The efficiency index per department, with surgery hours apportioned by service line."""
    blocks = tables.read_table(spark, base, "department_blocks")
    return allocation.index_by_department(tables.biowaste_log(spark, base), tables.or_case_log(spark, base), blocks)


def conformed_ledger(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The ledger with spelling variants of a label merged, written with its domains."""
    records = PickupLedger.load(spark, base).checkpointed_records()
    return _published(spark, base, root, "conformed_ledger", corrections.conformed(records), with_domains=True)


def ledger_default_labels(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The ledger with missing labels written as 'Unclassified' and 'Unknown Site', written with its domains."""
    clean = ledger_ops.distinct_rows(PickupLedger.load(spark, base).aligned, no_site=NO_SITE, no_class=NO_CLASS)
    return _published(spark, base, root, "ledger_default_labels", ledger_ops.ledger_records(clean), with_domains=True)


def pickup_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of months in which a site had no pickups of a class it otherwise has."""
    return corrections.month_gaps(corrections.conformed(PickupLedger.load(spark, base).checkpointed_records()))


def undated_quarantine(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """De-duplicated pickup rows dropped for a missing or unreadable service date, written to a table of their own."""
    return _published(spark, base, root, "undated_quarantine", quality.undated_rows(PickupLedger.load(spark, base).groups))


def undated_recovery(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Quarantined pickups whose date is readable in another spelling, written to a table of their own."""
    return _published(spark, base, root, "undated_recovery", corrections.recovered_rows(PickupLedger.load(spark, base).groups))


def suspected_double_pickups(spark: SparkSession, base: str) -> DataFrame:
    """Published pickups that agree in date, site, class and weight but not in every cell."""
    ledger = PickupLedger.load(spark, base)
    return corrections.suspected_doubles(ledger_ops.distinct_rows(ledger.aligned_with("ticket"), ("ticket",)))
