"""Incremental merges end equal to a full build of the ledger."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from duckdb_check import data_dir
from landing_tables import PICKUP_ROWS_SCHEMA, T0, WORKBOOK_FILES_SCHEMA, landing_folder, pickup_file
from wasteline.plans import incremental, ledger_jobs


@pytest.mark.parametrize("job", [incremental.ledger_incremental_append, incremental.source_upsert])
def test_incremental_equals_full_build(spark, job):
    base = data_dir("odd")
    want = Counter(tuple(r) for r in ledger_jobs.clean_ledger(spark, base).collect())
    got = Counter(tuple(r) for r in job(spark, base).collect())
    assert got == want


def test_batches_commit_and_domains_follow(spark, tmp_path):
    base = data_dir("sf0.001")
    store = incremental.LedgerStore(spark, str(tmp_path / "store"))
    incremental.ledger_incremental_append(spark, base, batches=3, store=store)
    from wasteline.sources import publish

    assert len(publish.committed_runs(spark, store.root, incremental.OUTPUT)) == 3
    sites = {r.value for r in store.domains().where("dimension = 'site'").collect()}
    assert sites == {r.site_name for r in store.ledger().collect()} - {"nan", ""}


@pytest.mark.parametrize("job", [incremental.ledger_incremental_append, incremental.source_upsert])
def test_an_early_batch_without_a_needed_column_waits(spark, tmp_path, job):
    header = ["Service Date", "Site Name", "Material Class"]
    first = pickup_file(1, "landing/pickups/a.xlsx", header, [["2025-01-02", "North", "Red"]])
    later = pickup_file(2, "landing/pickups/b.xlsx", [*header, "Weight (lbs)"], [["2025-02-03", "South", "Blue", "5"]], T0 + dt.timedelta(days=40))
    again = pickup_file(3, "landing/pickups/b.xlsx", [*header, "Weight (lbs)"], [["2025-02-03", "South", "Blue", "6"]], T0 + dt.timedelta(days=50))
    base = landing_folder(spark, tmp_path / "landing", *(sum(part, []) for part in zip(first, later, again)))
    got = sorted((r.site_name, r.weight) for r in job(spark, base).collect())
    assert got == [("North", 0.0), ("South", 6.0)]


def test_a_batch_reads_new_rows_and_rewrites_their_buckets(spark, tmp_path):
    header = ["Service Date", "Site Name", "Material Class", "Weight (lbs)"]
    first = pickup_file(1, "landing/pickups/a.xlsx", header, [["2025-01-02", "North", "Red", "1"], ["2025-02-03", "North", "Red", "2"]])
    other = pickup_file(2, "landing/pickups/b.xlsx", header, [["2025-03-04", "South", "Red", "4"], ["2025-02-03", "North", "Red", "2"]])
    again = pickup_file(3, "landing/pickups/b.xlsx", header, [["2025-03-04", "South", "Red", "5"]], T0 + dt.timedelta(days=1))
    store = incremental.LedgerStore(spark, str(tmp_path / "store"), shares=1)
    frames = lambda part: (spark.createDataFrame(part[0], WORKBOOK_FILES_SCHEMA), spark.createDataFrame(part[1], PICKUP_ROWS_SCHEMA))
    unread = spark.createDataFrame(first[1], PICKUP_ROWS_SCHEMA).withColumn("file_id", F.raise_error("read all rows").cast("bigint"))

    assert store.merge(*frames(first), frames(first)[1])["rewritten"] == 2
    held = store.bucket_runs()
    # the second delivery has a row of February that the first has, too; its new version lacks that row
    assert store.merge(*frames(other), unread)["rewritten"] == 2
    assert store.merge(*frames(again), unread)["rewritten"] == 2
    assert store.bucket_runs()["2025-01-0"] == held["2025-01-0"]
    assert sorted((r.month_year, r.weight) for r in store.ledger().collect()) == [("2025-01", 1.0), ("2025-02", 2.0), ("2025-03", 5.0)]
    assert sorted(tuple(r) for r in store.monthly().collect()) == [("2025-01", 1.0, 1), ("2025-02", 2.0, 1), ("2025-03", 5.0, 1)]


def test_rows_move_once_into_their_buckets(spark, tmp_path):
    store = incremental.LedgerStore(spark, str(tmp_path / "store"))
    row = ((1, 2), "2025", "2025-01", "North", "Red", 1.0, "2025-01-1")
    entries = spark.createDataFrame([(row[0], file_id, *row[1:]) for file_id in (7, 8, 7)], incremental.SCHEMAS["added"])
    merged = store._merged(entries, 1)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [(r.weight, sorted(r.files)) for r in merged.collect()] == [(1.0, [7, 8])]


@pytest.mark.parametrize("most_runs", [2, 16])
def test_a_batch_adds_rows_and_moves_no_others(spark, tmp_path, most_runs):
    header, day = ["Service Date", "Site Name", "Material Class", "Weight (lbs)"], dt.timedelta(days=1)
    shared, own = ["2025-02-03", "North", "Red", "1"], [["2025-02-04", "North", "Red", str(w)] for w in range(10, 15)]
    batches = [
        (pickup_file(1, "landing/pickups/a.xlsx", header, [shared, *own]), 6, 6),
        # a row that the ledger has already, and a new one of the same month
        (pickup_file(2, "landing/pickups/b.xlsx", header, [shared, ["2025-02-05", "South", "Red", "2"]]), 7, 2),
        # the first file no longer has the shared row, which now counts for the second one; its others are replaced
        (pickup_file(3, "landing/pickups/a.xlsx", header, own[:2], T0 + day), 4, 4 if most_runs == 2 else 3),
        (pickup_file(4, "landing/pickups/b.xlsx", header, own[:1], T0 + day), 2, 1),
    ]
    store, landed = incremental.LedgerStore(spark, str(tmp_path / "store"), most_runs=most_runs), []
    for (files, rows), in_ledger, written in batches:
        landed += rows
        frames = (spark.createDataFrame(x, s) for x, s in ((files, WORKBOOK_FILES_SCHEMA), (rows, PICKUP_ROWS_SCHEMA), (landed, PICKUP_ROWS_SCHEMA)))
        store.merge(*frames)
        newest = store.bucket_runs()["2025-02-0"][-1]
        assert store.ledger().count() == in_ledger == store.monthly().first()["rows"]
        assert spark.read.parquet(f"{store.root}/{incremental.OUTPUT}/run={newest}/ledger").count() == written
    assert sorted(r.weight for r in store.ledger().collect()) == [10.0, 11.0]
    assert len(store.bucket_runs()["2025-02-0"]) == (2 if most_runs == 2 else 4)
