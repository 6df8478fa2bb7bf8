"""Summaries of a small made-up ledger against rows worked out by hand."""

from __future__ import annotations

import pytest

from landing_tables import landing_folder, pickup_file
from wasteline.operators import summary as S
from wasteline.plans import refresh, summary_jobs

ROWS = [
    ("2024", "2024-01", "North", "Sharps", 10.0),
    ("2024", "2024-01", "North", "nan", 5.0),
    ("2026", "2026-03", "South", "Paper", 2.5),
    ("2026", "2026-03", "nan", "Sharps", 1.0),
    ("2019", "2019-07", "North", "Sharps", 4.0),
]


@pytest.fixture(scope="module")
def ledger(spark):
    return spark.createDataFrame(ROWS, "year string, month_year string, site_name string, material_class string, weight double")


def test_every_selection_has_a_total(ledger):
    found = {(r.site, r.material): r.total_weight for r in S.all_selection_totals(ledger).collect()}
    assert found == {
        (None, None): 22.5, (None, "Sharps"): 15.0, (None, "Paper"): 2.5,
        ("North", None): 19.0, ("North", "Sharps"): 14.0, ("North", "Paper"): 0.0,
        ("South", None): 2.5, ("South", "Sharps"): 0.0, ("South", "Paper"): 2.5,
    }


def test_grids_are_dense_over_real_labels(ledger):
    cells = {(r.site_name, r.year, r.material_class): r.weight for r in S.site_class_annual(ledger, ["2024", "2026"]).collect()}
    assert len(cells) == 2 * 2 * 2
    assert {k: v for k, v in cells.items() if v} == {("North", "2024", "Sharps"): 10.0, ("South", "2026", "Paper"): 2.5}
    grid = S.selection_grid(S.filter_selection(ledger, "South"), S.labels(ledger, "material_class"), ["2026"])
    assert sorted(map(tuple, grid.collect())) == [("2026", "Paper", 2.5), ("2026", "Sharps", 0.0)]


def test_change_covers_every_year_between(ledger):
    change = {(r.material_class, r.year): (r.weight, r.change) for r in S.yearly_class_change(ledger).collect()}
    assert len(change) == 2 * 8
    assert change["Sharps", "2019"] == (4.0, None) and change["Sharps", "2020"] == (0.0, -4.0)
    assert change["Paper", "2026"] == (2.5, 2.5)


def test_an_empty_ledger_has_only_the_grand_total(ledger):
    none = ledger.limit(0)
    assert [(r.site, r.material, r.total_weight) for r in S.all_selection_totals(none).collect()] == [(None, None, 0.0)]
    assert S.site_class_annual(none).isEmpty() and S.yearly_class_change(none).isEmpty()
    assert [(r.kind, r.weight) for r in S.summary_rows(none, S.labels(none, "material_class")).collect()] == [("total", 0.0)]


HEADER = ["Service Date", "Site Name", "Material Class", "Weight (lbs)"]


def test_summary_reads_the_published_ledger_once(spark, tmp_path):
    def landed(name, weight):
        files, rows = pickup_file(1, "landing/pickups/a.xlsx", HEADER, [["2025-02-03", "North", "Sharps", weight], ["2025-02-04", "South", "Paper", "7"]])
        return landing_folder(spark, tmp_path / name, files, rows)

    root = str(tmp_path / "published")
    summary = refresh.sustainability_summary(spark, landed("first", "3"), "North", years=["2025"], root=root)
    rows = {(r.kind, r.key1, r.key2): r.weight for r in summary.collect()}
    assert rows == {("total", None, None): 3.0, ("month", "2025-02", None): 3.0, ("grid", "2025", "Sharps"): 3.0, ("grid", "2025", "Paper"): 0.0}
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [month_year") == 1
    later = refresh.sustainability_summary(spark, landed("second", "4"), "North", years=["2025"], root=root)
    assert later.where("kind = 'total'").first().weight == 3.0


def test_spellings_of_one_label_are_listed_together(spark, tmp_path):
    data = [["2025-02-03", "North Wing", "Sharps", "1"], ["2025-02-03", "north  wing", "Sharps", "2"], ["2025-02-03", "South", "Paper", "4"]]
    base = landing_folder(spark, tmp_path / "landing", *pickup_file(1, "landing/pickups/a.xlsx", HEADER, data))
    found = summary_jobs.label_variants(spark, base).select("dimension", "label", "rows", "weight").collect()
    assert sorted(map(tuple, found)) == [("site", "North Wing", 1, 1.0), ("site", "north  wing", 1, 2.0)]
