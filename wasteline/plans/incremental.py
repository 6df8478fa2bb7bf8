"""Incremental ledger maintenance: merge newly landed workbook versions into a stored ledger.

The stored ledger lies in buckets: one per month and share of the row keys.
A batch adds its rows to the buckets they fall into and leaves stored rows
where earlier batches wrote them, so a late row or a stray date costs no more
than any other row. Stored rows are moved only where their key may be among
the new or retracted ones. A bucket that has gathered many runs is rewritten
as a whole, without the rows that no current file has.

Each batch commits one run folder through ``sources.publish``, so a batch is
atomic and a failed one leaves the previous state in place. It holds

``ledger``   rows added to buckets, each with its ``key``, the ``files`` that
             have it and the ``holder``, the file that it counts for: a row is
             in the ledger while its holder is current. A row whose key is in
             the ledger already has no holder and only names further files;
``pending``  landed rows whose file version or header row has not landed yet;

and small tables of the whole state: ``registry`` (versions merged so far),
``headers`` (of current files), ``names`` (the resolved columns), ``buckets``
(the runs that hold each bucket), ``file_buckets`` (the buckets of each file)
and ``totals`` (pounds and rows per bucket, month and labels).

Where a file is superseded, its rows leave the ledger with the same commit
that adds the new version's. If another current file has one of them, that
file becomes the holder. Equal rows of different batches have equal keys and
fall into one bucket. Only where new headers change which columns the ledger
takes are all landed rows read again.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteline.operators import files as files_ops
from wasteline.operators import headers as header_ops
from wasteline.operators import ledger as ledger_ops
from wasteline.operators.key_filter import key_filter
from wasteline.sources import publish

log = logging.getLogger(__name__)

OUTPUT = "ledger_state"
LEDGER_FIELDS = "year string, month_year string, site_name string, material_class string, weight double"
SCHEMAS = {
    "registry": "file_id bigint, source string, sheets array<string>, size_bytes bigint, modified_at timestamp, error string",
    "headers": "file_id bigint, source string, raw_headers array<string>, headers array<string>",
    "names": "service_date string, site_name string, material_class string, weight string",
    "pending": "file_id bigint, row_no bigint, cells array<string>, loaded_at timestamp",
    "buckets": "bucket string, run string",
    "file_buckets": "file_id bigint, bucket string",
    "totals": "bucket string, month_year string, site_name string, material_class string, weight double, rows bigint",
    "added": f"key struct<a:bigint,b:bigint>, file_id bigint, {LEDGER_FIELDS}, bucket string",
    "kept": f"key struct<a:bigint,b:bigint>, file_id bigint, {LEDGER_FIELDS}, bucket string, stored boolean, held boolean",
    "ledger": f"key struct<a:bigint,b:bigint>, {LEDGER_FIELDS}, files array<bigint>, holder bigint",
}
#: Rows that a task merges, on average.
TASK_ROWS = 1_000_000


@dataclass
class LedgerStore:
    """A stored, incrementally maintained ledger under ``root``, with ``shares`` buckets per month.

    A bucket is rewritten when a batch touches it after ``most_runs`` runs have added to it.
    """

    spark: SparkSession
    root: str
    shares: int = 1
    most_runs: int = 16

    def _part(self, part: str) -> DataFrame:
        """A table of the newest committed run; empty before the first."""
        return publish.read_latest(self.spark, self.root, OUTPUT, part, schema=SCHEMAS[part], optional=True)

    def bucket_runs(self) -> dict[str, list[str]]:
        """The runs that hold rows of each bucket; their number is bounded by months, shares and ``most_runs``."""
        runs: dict[str, list[str]] = {}
        for row in self._part("buckets").orderBy("bucket", "run").collect():
            runs.setdefault(row["bucket"], []).append(row["run"])
        return runs

    def _in_buckets(self, runs: dict[str, list[str]]) -> DataFrame:
        """All stored rows of the given buckets, read from the runs that hold them."""
        paths = [f"{self.root}/{OUTPUT}/run={run}/ledger/bucket={bucket}" for bucket in sorted(runs) for run in runs[bucket]]
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS["ledger"])
        return self.spark.read.schema(SCHEMAS["ledger"]).parquet(*paths)

    def ledger(self) -> DataFrame:
        rows = _of_files(self._in_buckets(self.bucket_runs()), self._part("headers"), "holder")
        return rows.select(*ledger_ops.LEDGER_COLUMNS)

    def domains(self) -> DataFrame:
        return ledger_ops.dimension_values(self._part("totals"))

    def monthly(self) -> DataFrame:
        return self._part("totals").groupBy("month_year").agg(F.sum("weight").alias("weight"), F.sum("rows").alias("rows"))

    def merge(
        self, versions: DataFrame, new_rows: DataFrame, landed_rows: DataFrame, wait_for_headers: bool = False
    ) -> dict[str, int]:
        """Merge newly landed workbook versions and rows, then commit a run; returns row counts of its parts.

        ``versions`` and ``new_rows`` hold what landed since the last merge, in
        any order: rows wait until their file's version and header row are
        there. ``landed_rows`` holds all rows landed so far and is read only
        where the columns that the ledger takes have changed. Replayed rows,
        and a repeated merge of the same input, change nothing. With
        ``wait_for_headers`` a header list that cannot resolve every ledger
        column yet gives an empty ledger instead of an error.
        """
        spark = self.spark
        run = publish.RunWriter.start(spark, self.root, OUTPUT)
        counts = {}

        def write(part: str, rows: DataFrame, **options) -> DataFrame:
            counts[part] = run.write(rows, part, **options)
            return spark.read.schema(SCHEMAS[part]).parquet(f"{run.path}/{part}")

        before = self._part("registry")
        registry = write("registry", before.unionByName(versions.select(*before.columns)).dropDuplicates(["file_id"]))
        current = files_ops.current_pickup_files(registry)
        rows = self._part("pending").unionByName(new_rows.select("file_id", "row_no", "cells", "loaded_at"))
        known = self._part("headers").join(current.select("file_id"), "file_id", "left_semi")
        landed = header_ops.file_headers(rows, current).where(F.col("raw_headers").isNotNull())
        headers = write("headers", known.unionByName(landed.join(known, "file_id", "left_anti")))
        outdated = registry.join(current, "file_id", "left_anti").select("file_id")
        waiting = _of_files(_of_files(rows, headers, how="left_anti"), outdated, how="left_anti")

        names = self._resolved(headers, wait_for_headers)
        runs, marks = self.bucket_runs(), self._part("file_buckets")
        if not names or names != self._names():
            rows, runs, marks = landed_rows, {}, marks.limit(0)
        write("pending", waiting)
        write("names", spark.createDataFrame([tuple(names.values())] if names else [], SCHEMAS["names"]))

        # new entries are kept once, since both their keys and their rows are needed
        entries = self._entries(rows, headers, names) if names else spark.createDataFrame([], SCHEMAS["added"])
        added = write("added", entries)
        gone = _of_files(marks, headers, how="left_anti")
        touched = _buckets_of(gone) | _buckets_of(added)
        full = {b for b in touched if len(runs.get(b, ())) >= self.most_runs}
        kept = write("kept", self._kept({b: runs[b] for b in touched if b in runs}, full, added, counts["added"], gone, headers))

        entries = kept.unionByName(added.withColumns({"stored": F.lit(False), "held": F.lit(False)}))
        known = F.collect_set(F.when(F.col("stored"), F.col("file_id"))).alias("known")
        merged = self._merged(entries, len(touched), known, F.max("held").alias("held"))
        files = F.when(F.col("held"), F.array_except("files", "known")).otherwise(F.col("files"))
        merged = merged.withColumn("files", files).withColumn("holder", F.when(~F.col("held"), F.array_min("files")))
        run.write(merged.where(F.size("files") > 0).drop("known", "held"), "ledger", partition_by=("bucket",))
        runs = {b: r for b, r in runs.items() if b not in full}
        for bucket in _buckets_of(spark.read.schema(f"{SCHEMAS['ledger']}, bucket string").parquet(f"{run.path}/ledger")):
            runs[bucket] = [*runs.get(bucket, ()), run.run_id]

        ledger = _of_files(self._in_buckets({b: runs[b] for b in touched if b in runs}), headers, "holder")
        totals = ledger.groupBy(self._bucket().alias("bucket"), "month_year", "site_name", "material_class").agg(
            F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("rows")
        )
        stays = F.col("bucket").isin(*runs.keys() - touched)
        write("totals", self._part("totals").where(stays).unionByName(totals))
        write("file_buckets", _of_files(marks, headers).unionByName(added.select("file_id", "bucket")).distinct())
        write("buckets", spark.createDataFrame([(b, r) for b in sorted(runs) for r in runs[b]], SCHEMAS["buckets"]))
        counts["rewritten"] = len(touched)
        run.commit(counts)
        log.info("merged into run %s: %s", run.run_id, counts)
        return counts

    def _names(self) -> dict[str, str] | None:
        row = self._part("names").first()
        return row.asDict() if row else None

    def _resolved(self, headers: DataFrame, wait: bool) -> dict[str, str] | None:
        """The columns that the ledger takes; None while no file is ready, or as long as it may ``wait`` for one."""
        header_list = header_ops.combined_header_list(headers)
        if header_list.isEmpty():
            return None
        try:
            return header_ops.resolved_names(header_list)
        except header_ops.HeaderResolutionError:
            if wait:
                return None
            raise

    def _bucket(self) -> F.Column:
        return F.concat_ws("-", "month_year", F.pmod("key.a", F.lit(self.shares)))

    def _kept(
        self, runs: dict[str, list[str]], full: set[str], added: DataFrame, rows: int, gone: DataFrame, headers: DataFrame
    ) -> DataFrame:
        """Entries of stored rows that new rows or the rows of files that are ``gone`` may be equal to.

        ``held`` tells the entry of a row's current holder. Buckets that are ``full`` give all their entries as if new.
        """
        if not runs:
            return self.spark.createDataFrame([], SCHEMAS["kept"])
        ledger = self._in_buckets(runs).withColumn("bucket", self._bucket())
        lost = _of_files(ledger, gone.select("file_id").distinct(), "holder")
        listed = key_filter(added.select("key.a").unionByName(lost.select("key.a")), rows)
        whole = F.col("bucket").isin(*full)
        near = ledger.where(~whole & listed("key.a"))
        if full:
            near = near.unionByName(ledger.where(whole))
        entries = _of_files(near.withColumn("file_id", F.explode("files")), headers)
        held = ~whole & F.coalesce(F.col("holder") == F.col("file_id"), F.lit(False))
        return entries.select(*added.columns, (~whole).alias("stored"), held.alias("held"))

    def _merged(self, entries: DataFrame, buckets: int, *aggregates: F.Column) -> DataFrame:
        """One row per key with the files that have it. Rows move once: a bucket's go to as few tasks as can hold them."""
        rows = entries.count()
        slices = rows // (TASK_ROWS * max(buckets, 1)) + 1
        tasks = min(buckets * slices, rows // TASK_ROWS + self.spark.sparkContext.defaultParallelism)
        dealt = entries.withColumn("slice", F.pmod("key.b", F.lit(slices))).repartition(max(tasks, 1), "bucket", "slice")
        fields = ["key", *ledger_ops.LEDGER_COLUMNS, "bucket"]
        return dealt.groupBy(*fields, "slice").agg(F.collect_set("file_id").alias("files"), *aggregates).drop("slice")

    def _entries(self, rows: DataFrame, headers: DataFrame, names: dict[str, str]) -> DataFrame:
        """The dated rows of files with headers, with key and file."""
        positioned = ledger_ops.with_positions(headers.withColumn("source_rank", F.lit(0)), names)
        fields = ledger_ops.with_clean_fields(ledger_ops.aligned_rows(rows, positioned).where(~F.col("blank")))
        entries = ledger_ops.ledger_records(fields, extra=("key", "file_id"))
        return entries.select("key", "file_id", *ledger_ops.LEDGER_COLUMNS).withColumn("bucket", self._bucket())


def _buckets_of(rows: DataFrame) -> set[str]:
    return {row["bucket"] for row in rows.select("bucket").distinct().collect()}


def _of_files(rows: DataFrame, files: DataFrame, column: str = "file_id", how: str = "left_semi") -> DataFrame:
    """Rows whose ``column`` is one of the ids of ``files``, or with ``left_anti`` is none; only the ids are moved."""
    return rows.join(F.broadcast(files.select(F.col("file_id").alias(column))), column, how).select(*rows.columns)


def rows_of(pickup_rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Rows of the given versions; the range of their ids lets the scan skip other parts of the table."""
    ids = versions.agg(F.min("file_id").alias("lo"), F.max("file_id").alias("hi")).first()
    near = pickup_rows.where(F.col("file_id").between(ids["lo"], ids["hi"]))
    return _of_files(near, versions)


def batch_bounds(files: DataFrame, batches: int) -> list[tuple]:
    """Cut the ``modified_at`` range of ``files`` into equal spans, earliest first.

    Returns ``(lo, hi, last)`` bounds; a version belongs to a span when
    ``lo <= modified_at < hi`` (``<= hi`` for the last span).
    """
    row = files.agg(F.min("modified_at").alias("lo"), F.max("modified_at").alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return []
    step = (hi - lo) / batches
    return [(lo + step * i, lo + step * (i + 1) if i < batches - 1 else hi, i == batches - 1) for i in range(batches)]


def in_span(lo, hi, last: bool) -> F.Column:
    ts = F.col("modified_at")
    upper = ts <= F.lit(hi) if last else ts < F.lit(hi)
    return (ts >= F.lit(lo)) & upper


def fresh_store(spark: SparkSession, base: str, name: str) -> LedgerStore:
    """A new, empty store for ``base`` under the session's shared work folder."""
    from wasteline.plans.refresh import default_root

    return LedgerStore(spark, f"{default_root(spark, base)}/{name}/{publish.new_run_id()}")


def ledger_incremental_append(spark: SparkSession, base: str, batches: int = 4, store: LedgerStore | None = None) -> DataFrame:
    """Build the ledger by merging workbook versions batch by batch, earliest first.

    The ``modified_at`` range of all workbook versions is cut into
    ``batches`` equal spans; each span's versions are merged into the stored
    ledger in one atomic commit. Returns the stored ledger after the last batch.
    """
    from wasteline.sources import tables

    files, rows = tables.workbook_files(spark, base), tables.pickup_rows(spark, base)
    store = store or fresh_store(spark, base, "incremental")
    for lo, hi, last in batch_bounds(files, batches):
        versions = files.where(in_span(lo, hi, last))
        store.merge(versions, rows_of(rows, versions), rows, wait_for_headers=not last)
    return store.ledger()


def source_upsert(spark: SparkSession, base: str, store: LedgerStore | None = None) -> DataFrame:
    """Replace re-delivered pickup paths in a stored ledger with their newest versions.

    The store first holds the ledger as it was before the newest version of
    every re-delivered path landed; then those newest versions are upserted:
    each path's old rows are retracted and the new version's rows merged, all
    in one commit. Rows still present in another current file stay.
    """
    from pyspark.sql import Window

    from wasteline.sources import tables

    files, rows = tables.workbook_files(spark, base), tables.pickup_rows(spark, base)
    w = Window.partitionBy("source").orderBy(F.col("modified_at").desc(), F.col("file_id").desc())
    ranked = files.withColumn("rn", F.row_number().over(w)).withColumn(
        "versions", F.count(F.lit(1)).over(Window.partitionBy("source"))
    )
    is_new = F.col("source").startswith(files_ops.PICKUP_PREFIX) & (F.col("versions") >= 2) & (F.col("rn") == 1)
    store = store or fresh_store(spark, base, "upsert")
    for part, waits in ((~is_new, True), (is_new, False)):
        versions = ranked.where(part).drop("rn", "versions")
        store.merge(versions, rows_of(rows, versions), rows, wait_for_headers=waits)
    return store.ledger()
