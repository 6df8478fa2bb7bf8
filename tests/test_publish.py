"""Publishing: round trips, and a failed build keeps the earlier output."""

from __future__ import annotations

import json

import pytest

from landing_tables import landing_folder, pickup_file
from duckdb_check import data_dir
from wasteline.plans import ledger_jobs, refresh
from wasteline.sources import publish


def test_daily_refresh_round_trip(spark, tmp_path):
    base = data_dir("sf0.001")
    root = str(tmp_path / "out")
    report = {r.output: r.rows for r in refresh.daily_refresh(spark, base, root).collect()}
    ledger = ledger_jobs.clean_ledger(spark, base)
    assert report["ledger"] == ledger.count()
    stored = refresh.read_published_ledger(spark, root)
    assert sorted(map(tuple, stored.select(*ledger.columns).collect())) == sorted(map(tuple, ledger.collect()))
    doc = publish.read_latest(spark, root, "index", "document", fmt="text").first()[0]
    assert len(json.loads(doc)) == report["index"]
    domains = publish.read_latest(spark, root, "ledger", "domains")
    assert domains.where("dimension = 'site'").count() == report["sites"]


def test_failed_build_keeps_earlier_output(spark, tmp_path):
    good_f, good_r = pickup_file(1, "landing/pickups/a.xlsx", ["Service Date", "Site Name", "Material Class", "Weight (lbs)"],
                                 [["2024-10-05", "North", "Biohazard", "1"]])
    good = landing_folder(spark, tmp_path / "good", good_f, good_r)
    bad_f, bad_r = pickup_file(1, "landing/pickups/a.xlsx", ["When", "Site Name", "Material Class", "Weight (lbs)"],
                               [["2024-10-05", "North", "Biohazard", "2"]])
    bad = landing_folder(spark, tmp_path / "bad", bad_f, bad_r)
    root = str(tmp_path / "out")
    refresh.publish_ledger(spark, good, root)
    first = publish.committed_runs(spark, root, "ledger")
    with pytest.raises(Exception):
        refresh.publish_ledger(spark, bad, root)
    assert publish.committed_runs(spark, root, "ledger") == first
    assert [r.weight for r in refresh.read_published_ledger(spark, root).collect()] == [1.0]


def test_no_readable_source_fails(spark, tmp_path):
    f, r = pickup_file(1, "landing/pickups/a.xlsx", ["Service Date"], [], sheets=None, error="not a valid workbook archive")
    base = landing_folder(spark, tmp_path / "broken", f, r)
    with pytest.raises(refresh.NoReadableSourceError):
        refresh.publish_ledger(spark, base, str(tmp_path / "out"))
