"""The daily jobs: publish the ledger with its domains and the efficiency index.

``daily_refresh`` rebuilds both outputs from the landing tables and publishes
each only when its build succeeds (see ``sources.publish``). The ledger and
its domains are one output, so they succeed or fail together. When a build
fails, its earlier published run stays the newest one, the other output is
still attempted, and the run then fails.

Published layout under ``root``::

    ledger/run=<id>/records/year=YYYY/...   the clean ledger, partitioned by year
    ledger/run=<id>/domains/                 site and class domains
    ledger/run=<id>/files/                   data rows read per source
    index/run=<id>/series/                   the index rows
    index/run=<id>/document/                 the index as one JSON array document
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteline.operators import efficiency as eff
from wasteline.operators import ledger as ledger_ops
from wasteline.operators import summary as S
from wasteline.plans.pickups import PickupLedger
from wasteline.session import ensure_checkpoint_dir, work_dir
from wasteline.sources import publish, tables

log = logging.getLogger(__name__)

LEDGER_OUTPUT = "ledger"
INDEX_OUTPUT = "index"
LEDGER_DISPLAY = (
    ("year", "Year"),
    ("month_year", "MonthYear"),
    ("site_name", "Site Name"),
    ("material_class", "Material Class"),
    ("weight", "Weight (lbs)"),
)


# Schema of the published ledger records; ``year`` is the partition column and stays text.
LEDGER_SCHEMA = "month_year string, site_name string, material_class string, weight double, year string"


class NoReadableSourceError(RuntimeError):
    """No current pickup export could be read, so there is no ledger to publish."""


def default_root(spark: SparkSession, base: str) -> str:
    """Published outputs of one landing folder, under the session's shared work folder."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/published/{tag}"


def publish_ledger(spark: SparkSession, base: str, root: str) -> dict[str, int]:
    """Build the clean ledger and publish it with its domains; return row counts."""
    ledger = PickupLedger.load(spark, base)
    if ledger.current.isEmpty():
        raise NoReadableSourceError(f"no readable pickup export under {base}")
    names = ledger.names
    run = publish.RunWriter.start(spark, root, LEDGER_OUTPUT)
    counts = {"ledger": run.write(ledger.records, "records", partition_by=("year",))}
    written = spark.read.schema(LEDGER_SCHEMA).parquet(f"{run.path}/records")
    domains = ledger_ops.dimension_values(written)
    run.write(
        domains,
        "domains",
        metrics=(
            F.count_if(F.col("dimension") == "site").alias("sites"),
            F.count_if(F.col("dimension") == "class").alias("classes"),
        ),
    )
    counts["sites"] = int(run.observed["domains"]["sites"])
    counts["classes"] = int(run.observed["domains"]["classes"])
    per_file = ledger.data_rows.groupBy("source").agg(F.count(F.lit(1)).alias("rows_read"))
    run.write(per_file, "files")
    run.commit(counts)
    log.info("published ledger run %s with %s (columns %s)", run.run_id, counts, names)
    return counts


def read_published_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed ledger records, ``year`` kept as text."""
    return publish.read_latest(spark, root, LEDGER_OUTPUT, "records", schema=LEDGER_SCHEMA).select(
        *ledger_ops.LEDGER_COLUMNS
    )


def series_document_of(index: DataFrame) -> DataFrame:
    """One row, ``document``: the index as a strict JSON array in position order.

    The index has one row per period, so gathering it into one document
    moves a month-sized list; a null metric is written as JSON null.
    """
    rows = F.array_sort(F.collect_list(F.struct("position", "label", "bio_weight", "surg_hours", "metric")))
    items = F.transform(rows, lambda r: F.struct(r["label"].alias("label"), r["bio_weight"].alias("bio_weight"),
                                                 r["surg_hours"].alias("surg_hours"), r["metric"].alias("metric")))
    return index.agg(F.to_json(items, {"ignoreNullFields": "false"}).alias("document")).select(
        F.coalesce("document", F.lit("[]")).alias("document")
    )


def publish_index(spark: SparkSession, base: str, root: str) -> dict[str, int]:
    """Build the efficiency index and publish it; fails without writing when the join is empty."""
    bio, cases = tables.biowaste_log(spark, base), tables.or_case_log(spark, base)
    ensure_checkpoint_dir(spark)
    # month-sized, and kept so that checking and writing it compute it once
    index = eff.efficiency_index(bio, cases).checkpoint()
    eff.require_overlap(index, bio, cases)
    run = publish.RunWriter.start(spark, root, INDEX_OUTPUT)
    written = run.write(index, "series")
    series = spark.read.parquet(f"{run.path}/series")
    run.write(series_document_of(series), "document", fmt="text", single_file=True)
    run.commit({"index": written})
    log.info("published index run %s with %d rows", run.run_id, written)
    return {"index": written}


def daily_refresh(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Rebuild and publish the ledger, domains and index; report rows per output.

    Returns ``output, rows`` for 'ledger', 'sites', 'classes' and 'index'.
    Raises ``RuntimeError`` after both builds were attempted if either failed.
    """
    root = root or default_root(spark, base)
    counts: dict[str, int] = {}
    errors: list[str] = []
    for name, build in (("ledger", publish_ledger), ("index", publish_index)):
        try:
            counts.update(build(spark, base, root))
        except Exception as exc:
            log.error("%s build failed; earlier output kept: %s", name, exc)
            errors.append(f"{name}: {exc}")
    if errors:
        raise RuntimeError("daily refresh failed: " + "; ".join(errors))
    rows = [(k, int(counts[k])) for k in ("ledger", "sites", "classes", "index")]
    return spark.createDataFrame(rows, "output string, rows bigint")


def series_document(spark: SparkSession, base: str) -> DataFrame:
    """The efficiency index as one ordered JSON array document."""
    return series_document_of(
        eff.efficiency_index(tables.biowaste_log(spark, base), tables.or_case_log(spark, base))
    )


def ledger_document(spark: SparkSession, base: str) -> DataFrame:
    """The ledger document the page fetches, as JSON lines: one domains line, then every record.

    ``part`` is 'domains' for the line holding ``material_classes`` and
    ``site_locations`` (sorted arrays) and 'record' for each ledger row with
    the page's display field names. Records stay distributed; only the
    label-sized domain arrays are gathered into one row.
    """
    ledger = PickupLedger.load(spark, base)
    d = ledger.checkpointed_domains()
    arrays = d.groupBy().agg(
        F.array_sort(F.collect_list(F.when(F.col("dimension") == "class", F.col("value")))).alias("material_classes"),
        F.array_sort(F.collect_list(F.when(F.col("dimension") == "site", F.col("value")))).alias("site_locations"),
    )
    head = arrays.select(
        F.lit("domains").alias("part"),
        F.to_json(F.struct("material_classes", "site_locations")).alias("document"),
    )
    records = ledger.checkpointed_records().select(
        F.lit("record").alias("part"),
        F.to_json(F.struct(*[F.col(c).alias(n) for c, n in LEDGER_DISPLAY])).alias("document"),
    )
    return head.unionByName(records)


def sustainability_summary(
    spark: SparkSession,
    base: str,
    site: str | None = "Northgate Medical Center",
    material: str | None = None,
    years=S.DEFAULT_YEARS,
    root: str | None = None,
) -> DataFrame:
    """Total, monthly trend and annual grid of one selection, read from the published ledger.

    Reads the newest published run, and publishes one first only where none
    exists, so the page computation never touches the raw rows; domains come
    from the unfiltered published ledger.
    """
    root = root or default_root(spark, base)
    if publish.latest_run_path(spark, root, LEDGER_OUTPUT) is None:
        publish_ledger(spark, base, root)
    records = read_published_ledger(spark, root)
    domains = publish.read_latest(spark, root, LEDGER_OUTPUT, "domains")
    classes = domains.where("dimension = 'class'").select(F.col("value").alias("material_class"))
    return S.summary_rows(S.filter_selection(records, site, material), classes, years)
