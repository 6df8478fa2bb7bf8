"""The efficiency index on hand-made logs and on the published golden series."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from landing_tables import landing_folder
from wasteline.operators.efficiency import EmptyIndexError
from wasteline.plans import index_jobs, refresh

T = dt.datetime(2025, 1, 1)


def _logs(waste, cases):
    bio = [(10, i, y, m, w, "OR", f"RB-{i}", T) for i, (y, m, w) in enumerate(waste, start=2)]
    cas = [(10, i, f"CS{i}", y, m, h, "OR 1", "General", None, T) for i, (y, m, h) in enumerate(cases, start=2)]
    return bio, cas


DIRTY_WASTE = [
    ("2024", "October", "600"), ("2024", " October ", "400"), ("2024", "November", "bad"),
    ("2025", "January", "300"), ("2025", "February", "50"), ("2025", "Sept", "70"),
    ("2025", "march", "10"), ("FY", "May", "10"),
]
DIRTY_CASES = [
    ("2024", "October", "10"), ("2024", "October", "10"), ("2024", "November", "5"),
    ("2025", "January", "9"), ("2025", "February", "0"), ("2025", "Sept", "7"),
    ("2025", "March", "4"), ("FY", "May", "2"),
]


def test_dirty_logs(spark, tmp_path):
    bio, cas = _logs(DIRTY_WASTE, DIRTY_CASES)
    base = landing_folder(spark, tmp_path / "logs", biowaste=bio, cases=cas)
    got = [tuple(r) for r in index_jobs.efficiency_index(spark, base).orderBy("position").collect()]
    assert got == [
        ("May FY", 10.0, 2.0, 3.5, 1),
        ("October 2024", 1000.0, 20.0, 35.0, 2),
        ("November 2024", 0.0, 5.0, 0.0, 3),
        ("January 2025", 300.0, 9.0, 23.3333, 4),
        ("Sept 2025", 70.0, 7.0, 7.0, 5),
        ("February 2025", 50.0, 0.0, None, 6),
    ]
    unmatched = {(r.year, r.month, r.side) for r in index_jobs.unmatched_periods(spark, base).collect()}
    assert unmatched == {("2025", "march", "biowaste"), ("2025", "March", "cases")}
    doc = json.loads(refresh.series_document(spark, base).first().document)
    assert [d["label"] for d in doc][:2] == ["May FY", "October 2024"]
    assert doc[-1]["metric"] is None


GOLDEN = [
    ("October 2024", 100263, 2908.05, 24.1344),
    ("November 2024", 94291, 2673.4333333333334, 24.6887),
    ("December 2024", 91508, 2564.3, 24.9798),
    ("January 2025", 99662, 2841.9, 24.5482),
    ("February 2025", 91896, 2571.85, 25.012),
    ("March 2025", 102137, 2796.366666666667, 25.5674),
    ("April 2025", 100276, 2813.35, 24.95),
    ("May 2025", 94391, 2820.7, 23.4246),
    ("June 2025", 86623, 2758.766666666667, 21.9794),
    ("July 2025", 90768, 3151.5666666666666, 20.1606),
    ("August 2025", 90227, 2942.1833333333334, 21.4667),
    ("September 2025", 88938, 2863.8166666666666, 21.739),
    ("October 2025", 89646, 2981.4166666666665, 21.0478),
    ("November 2025", 81597, 2540.05, 22.4869),
    ("December 2025", 85889, 2758.133333333333, 21.7982),
    ("January 2026", 85036, 2916.0833333333335, 20.4127),
    ("February 2026", 72437, 2482.483333333333, 20.4255),
]


def test_golden_series(spark, tmp_path):
    shuffled = GOLDEN[:]
    random.Random(7).shuffle(shuffled)
    waste = [(lab.split()[1], lab.split()[0], repr(float(w))) for lab, w, _, _ in shuffled]
    cases = [(lab.split()[1], lab.split()[0], repr(h)) for lab, _, h, _ in shuffled]
    bio, cas = _logs(waste, cases)
    base = landing_folder(spark, tmp_path / "golden", biowaste=bio, cases=cas)
    got = [(r.label, r.bio_weight, r.surg_hours, r.metric) for r in index_jobs.efficiency_index(spark, base).orderBy("position").collect()]
    assert got == [(lab, float(w), h, m) for lab, w, h, m in GOLDEN]


def test_empty_join_refuses_to_publish(spark, tmp_path):
    bio, cas = _logs([("2025", "March", "1")], [("2025", "march", "1")])
    base = landing_folder(spark, tmp_path / "empty", biowaste=bio, cases=cas)
    root = str(tmp_path / "published")
    with pytest.raises(EmptyIndexError, match="march"):
        refresh.publish_index(spark, base, root)
    assert index_jobs.index_as_of(spark, base).count() == 0


def test_smoothing_and_changes_by_brute_force(spark, tmp_path):
    bio, cas = _logs(DIRTY_WASTE, DIRTY_CASES)
    base = landing_folder(spark, tmp_path / "smooth", biowaste=bio, cases=cas)
    index = [r for r in index_jobs.efficiency_index(spark, base).orderBy("position").collect()]
    metrics = [r.metric for r in index if r.metric is not None]
    expected, s = [], None
    for m in metrics:
        s = m if s is None else 0.3 * m + 0.7 * s
        expected.append(s)
    got = [r.smoothed for r in index_jobs.index_smoothed(spark, base).orderBy("position").collect()]
    assert got == pytest.approx(expected)
    change = index_jobs.index_monthly_change(spark, base).orderBy("position").collect()
    assert change[0].prev_metric is None and change[1].change == pytest.approx(35.0 - 3.5)
    assert change[2].pct_change == pytest.approx(-100.0)
    assert change[3].change is None  # previous metric is 0
    top = index_jobs.index_top_months(spark, base).collect()
    assert [r.label for r in top] == ["October 2024", "January 2025", "Sept 2025", "May FY", "November 2024"]
