"""The dirty two-file ledger with hand-derived results.

Sites, tickets and weights are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landing_tables import landing_folder, pickup_file
from wasteline.operators.headers import HeaderResolutionError
from wasteline.plans import correction_jobs, ledger_jobs, refresh, summary_jobs

HEADER_A = ["Service Date", "Site Name", "Material Class", "Weight (lbs)", "Ticket"]
HEADER_B = HEADER_A + ["Note"]
ROWS_A = [
    ["2024-10-05", "North", "Biohazard", "100", "T1"],
    ["2024-10-05", "North", "Biohazard", "100", "T1"],
    ["2024-10-05", "North", "Biohazard", "100", "T2"],
    ["2024-10-05", "North ", "Biohazard", "100", "T1"],
    [None, None, None, None, None],
    ["pending", "North", "Biohazard", "999", "T3"],
    ["2024-12-01", "South", "Recycling", "1,200", "T4"],
    ["2025-01-15", "South", None, "40.5", "T5"],
    ["2025-01-20", None, "Recycling", "10", "T6"],
    ["2023-06-30", "North", "Recycling", "7", "T7"],
]
ROWS_B = [
    ["2024-10-05", "North", "Biohazard", "100", "T1", None],
    ["2025-03-02", "South", "compost", "-5", "T8", "credit"],
    ["2025-03-09", "South", " ", "2", "T9", None],
]
SOURCE_A = "landing/pickups/a/export_a.xlsx"
SOURCE_B = "landing/pickups/b/export_b.xlsx"


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    fa, ra = pickup_file(1, SOURCE_A, HEADER_A, ROWS_A)
    fb, rb = pickup_file(2, SOURCE_B, HEADER_B, ROWS_B)
    # one repeated copy of a header row and of a data row, as landings deliver them
    ra = ra + [ra[0], ra[3]]
    return landing_folder(spark, tmp_path_factory.mktemp("dirty"), fa + fb, ra + rb)


def test_records(spark, base):
    got = sorted(tuple(r) for r in ledger_jobs.clean_ledger(spark, base).collect())
    assert got == sorted([
        ("2024", "2024-10", "North", "Biohazard", 100.0),
        ("2024", "2024-10", "North", "Biohazard", 100.0),
        ("2024", "2024-10", "North", "Biohazard", 100.0),
        ("2024", "2024-12", "South", "Recycling", 0.0),
        ("2025", "2025-01", "South", "nan", 40.5),
        ("2025", "2025-01", "nan", "Recycling", 10.0),
        ("2023", "2023-06", "North", "Recycling", 7.0),
        ("2025", "2025-03", "South", "compost", -5.0),
        ("2025", "2025-03", "South", "", 2.0),
    ])


def test_domains(spark, base):
    got = [(r.dimension, r.value, r.position) for r in ledger_jobs.ledger_domains(spark, base).orderBy("dimension", "position").collect()]
    assert got == [("class", "Biohazard", 1), ("class", "Recycling", 2), ("class", "compost", 3),
                   ("site", "North", 1), ("site", "South", 2)]


@pytest.mark.parametrize(
    "site,material,total,displayed,months",
    [
        (None, None, 354.5, "355 lbs", {"2023-06": 7.0, "2024-10": 300.0, "2024-12": 0.0, "2025-01": 50.5, "2025-03": -3.0}),
        ("South", None, 37.5, "38 lbs", {"2024-12": 0.0, "2025-01": 40.5, "2025-03": -3.0}),
        ("North", "compost", 0.0, "0 lbs", {}),
    ],
)
def test_selections(spark, base, site, material, total, displayed, months):
    t = summary_jobs.selection_total(spark, base, site, material).first()
    assert (t.total_weight, t.displayed) == (total, displayed)
    trend = summary_jobs.selection_monthly_trend(spark, base, site, material).collect()
    assert {r.month_year: r.weight for r in trend} == months
    assert sorted(r.position for r in trend) == list(range(1, len(months) + 1))
    grid = summary_jobs.selection_annual_grid(spark, base, site, material).collect()
    assert len(grid) == 9
    nonzero = {(r.material_class, r.year): r.weight for r in grid if r.weight != 0}
    expected = {
        None: {("Biohazard", "2024"): 300.0, ("Recycling", "2025"): 10.0, ("compost", "2025"): -5.0},
        "South": {("compost", "2025"): -5.0},
        "North": {},
    }[site]
    assert nonzero == expected


def test_summary_matches_parts(spark, base):
    rows = refresh.sustainability_summary(spark, base, site="South", material=None).collect()
    kinds = {k: [r for r in rows if r.kind == k] for k in ("total", "month", "grid")}
    assert [(r.weight, r.displayed) for r in kinds["total"]] == [(37.5, "38 lbs")]
    assert sorted((r.key1, r.weight) for r in kinds["month"]) == [("2024-12", 0.0), ("2025-01", 40.5), ("2025-03", -3.0)]
    assert len(kinds["grid"]) == 9


def test_quality_report_law(spark, base):
    rows = {r.source: r for r in ledger_jobs.ledger_quality_report(spark, base).collect()}
    a, b = rows[SOURCE_A], rows[SOURCE_B]
    assert (a.read, a.blank, a.duplicate, a.undated, a.published, a.zero_weight) == (10, 1, 1, 1, 7, 1)
    assert (b.read, b.blank, b.duplicate, b.undated, b.published, b.zero_weight) == (3, 0, 1, 0, 2, 0)


def test_duplicates_and_quarantine(spark, base):
    dups = [tuple(r) for r in ledger_jobs.duplicate_pickups(spark, base).collect()]
    assert dups == [(SOURCE_A, 1, 3, 2, "T1")]
    undated = [tuple(r) for r in correction_jobs.undated_quarantine(spark, base).collect()]
    assert undated == [(SOURCE_A, 6, "pending", "North", "Biohazard", "999")]
    exc = [tuple(r) for r in ledger_jobs.weight_parse_exceptions(spark, base).collect()]
    assert exc == [(SOURCE_A, 7, "1,200")]
    blanks = [tuple(r) for r in ledger_jobs.blank_rows(spark, base).collect()]
    assert blanks == [(SOURCE_A, 1)]


def test_source_totals_add_up(spark, base):
    totals = ledger_jobs.source_file_totals(spark, base).agg(F.sum("rows"), F.sum("weight")).first()
    assert tuple(totals) == (9, 354.5)


def test_loading_a_file_twice_changes_nothing(spark, tmp_path):
    fa, ra = pickup_file(1, SOURCE_A, HEADER_A, ROWS_A)
    fb, rb = pickup_file(2, SOURCE_B, HEADER_B, ROWS_B)
    fc, rc = pickup_file(3, "landing/pickups/c/copy_of_a.xlsx", HEADER_A, ROWS_A)
    once = landing_folder(spark, tmp_path / "once", fa + fb, ra + rb)
    twice = landing_folder(spark, tmp_path / "twice", fa + fb + fc, ra + rb + rc)
    a = sorted(tuple(r) for r in ledger_jobs.clean_ledger(spark, once).collect())
    b = sorted(tuple(r) for r in ledger_jobs.clean_ledger(spark, twice).collect())
    assert a == b


def test_superseded_version_is_not_read(spark, tmp_path):
    import datetime as dt

    old_f, old_r = pickup_file(1, SOURCE_A, HEADER_A, ROWS_A[:1], modified_at=dt.datetime(2025, 1, 1))
    new_f, new_r = pickup_file(2, SOURCE_A, HEADER_A, [["2025-02-01", "East", "Landfill", "5", "T9"]],
                               modified_at=dt.datetime(2025, 2, 1))
    base = landing_folder(spark, tmp_path / "v", old_f + new_f, old_r + new_r)
    assert [tuple(r) for r in ledger_jobs.clean_ledger(spark, base).collect()] == [("2025", "2025-02", "East", "Landfill", 5.0)]
    cur = ledger_jobs.current_pickup_files(spark, base).collect()
    assert [(r.file_id, r.versions) for r in cur] == [(2, 2)]
    changes = ledger_jobs.version_changes(spark, base).collect()
    assert [(r.added, r.removed, r.latest_readable) for r in changes] == [(1, 1, True)]


def test_unresolvable_header_fails(spark, tmp_path):
    f, r = pickup_file(1, SOURCE_A, ["service_date", "Site Name", "Material Class", "Weight (lbs)"],
                       [["2024-10-05", "North", "Biohazard", "1"]])
    base = landing_folder(spark, tmp_path / "bad", f, r)
    with pytest.raises(HeaderResolutionError, match="service date"):
        ledger_jobs.clean_ledger(spark, base)
