"""Corrections, reconciliations and history of the ledger on small made-up deliveries."""

from __future__ import annotations

import datetime as dt

import pytest

from landing_tables import BIOWASTE_SCHEMA, CASES_SCHEMA, T0, landing_folder, pickup_file
from wasteline.operators import allocation, corrections
from wasteline.operators.headers import HeaderCollisionError
from wasteline.plans import correction_jobs, ledger_jobs

HEADER = ["Service Date", "Site Name", "Material Class", "Weight (lbs)", "Ticket", "Hauler"]
LEDGER = "year string, month_year string, site_name string, material_class string, weight double"


def day(n):
    return T0 + dt.timedelta(days=n)


def folder(spark, path, *files):
    return landing_folder(spark, path, *(sum(part, []) for part in zip(*files)))


def records(*rows):
    return [(month[:4], month, site, kind, float(weight)) for month, site, kind, weight in rows]


def test_history_follows_versions_and_columns(spark, tmp_path):
    north, south = ["2024-01-02", "North", "Red", "5"], ["2024-01-03", "South", "Red", "7"]
    base = folder(
        spark, tmp_path / "landing",
        # until another file has 'Weight (lbs)', the ledger takes 'Gross Weight (lbs)'
        pickup_file(1, "landing/pickups/a", ["Service Date", "Site Name", "Material Class", "Gross Weight (lbs)"], [["2024-02-01", "Old", "Red", "9"]], day(0)),
        pickup_file(2, "landing/pickups/b", HEADER[:4], [north, south], day(10)),
        pickup_file(3, "landing/pickups/b", HEADER[:4], [north], day(20)),
        pickup_file(4, "landing/pickups/b", HEADER[:4], [north, south], day(30)),
        pickup_file(5, "landing/pickups/b", HEADER[:4], [], day(40), error="broken"),
        pickup_file(6, "landing/pickups/c", HEADER[:4], [north], day(40)),
    )
    at = lambda n: None if n is None else day(n).replace(tzinfo=None)
    want = [("Old", 9.0, 0, 10), ("Old", 0.0, 10, None), ("North", 5.0, 10, None), ("South", 7.0, 10, 20), ("South", 7.0, 30, 40)]
    want = [(s, w, at(a), at(b)) for s, w, a, b in want]
    got = correction_jobs.ledger_history(spark, base, str(tmp_path / "out")).collect()
    assert sorted(((r.site_name, r.weight, r.valid_from, r.valid_to) for r in got), key=str) == sorted(want, key=str)

    closes = correction_jobs.monthly_close(spark, base, str(tmp_path / "out"))
    rows = [(r.month_year, r.close_month, r.weight, r.rows, r.adjustment, r.row_change) for r in closes.collect()]
    # deliveries span 1 January to 10 February 2025; closes are on 11 January and 11 February
    assert sorted(rows) == [
        ("2024-01", "2024-12", 12.0, 2, 12.0, 2), ("2024-01", "2025-01", 5.0, 1, -7.0, -1),
        ("2024-02", "2024-12", 0.0, 1, 0.0, 1), ("2024-02", "2025-01", 0.0, 1, 0.0, 0),
    ]
    again = correction_jobs.monthly_close(spark, base, str(tmp_path / "out"))
    assert sorted(tuple(r) for r in again.collect()) == sorted(rows)


def test_headers_are_audited(spark, tmp_path):
    files, rows = pickup_file(3, "landing/pickups/c", [], [["2024-01-02", "x"]])
    base = folder(
        spark, tmp_path / "landing",
        pickup_file(1, "landing/pickups/a", [*HEADER, " site  NAME ", "note", "Note", None], [["2024-01-02", "North", "Red", "5", "T", "H", "other", None, "n", "lost", "beyond"], ["NULL"]]),
        pickup_file(2, "landing/pickups/b", HEADER, []),
        (files, rows[1:]),
        (pickup_file(4, "landing/pickups/d", [], [])[0], []),
    )
    got = [tuple(r) for r in correction_jobs.header_audit(spark, base).orderBy("source").collect()]
    assert got == [
        ("landing/pickups/a", True, 9, ["note", "site name"], 2, False), ("landing/pickups/b", True, 6, [], 0, True),
        ("landing/pickups/c", False, 0, [], 2, False), ("landing/pickups/d", False, 0, [], 0, False),
    ]
    with pytest.raises(HeaderCollisionError, match="landing/pickups/a: note, site name"):
        correction_jobs.header_audit(spark, base, strict=True)
    # of columns that share a header the first counts, and files without headers stay in all reports
    assert [r.site_name for r in ledger_jobs.clean_ledger(spark, base).collect()] == ["North"]
    assert {tuple(r.headers): (r.files, r.data_rows) for r in ledger_jobs.layout_inventory(spark, base).collect()}[()] == (2, 1)
    quality = {r.source[-1]: (r.read, r.blank, r.undated, r.published) for r in ledger_jobs.ledger_quality_report(spark, base).collect()}
    assert quality == {"a": (2, 1, 0, 1), "b": (0, 0, 0, 0), "c": (1, 0, 1, 0), "d": (0, 0, 0, 0)}


def test_labels_are_conformed_and_gaps_found(spark):
    rows = records(("2024-01", "North", "Red", 1), ("2024-04", "north", "RED", 2), ("2024-04", "North", "Red", 0), ("2024-05", "South  A", "Red", 3), ("2024-06", "South A", "nan", 4), ("2023-12", "", "Red", 5))
    merged = corrections.conformed(spark.createDataFrame(rows, LEDGER))
    assert sorted((r.site_name, r.material_class) for r in merged.collect()) == [("", "Red"), *[("North", "Red")] * 3, ("South  A", "Red"), ("South  A", "nan")]
    assert sorted(tuple(r) for r in corrections.month_gaps(merged).collect()) == [("North", "Red", "2024-02", "2024-03", 2, False), ("North", "Red", "2024-05", "2024-05", 1, True)]
    assert corrections.month_gaps(merged.limit(0)).count() == 0


def test_missing_labels_and_undated_rows(spark, tmp_path):
    dates = ["45570", " nov 2, 2024 ", "March 30, 2025", "Feb 30, 2025", "60", "2958466", "pending", None, "Sept 3, 2024"]
    rows = [[d, "North", None, "1,0", str(i), "H"] for i, d in enumerate(dates)]
    labels = [["2024-01-02", None, " ", "2", None, None], ["2024-01-02", "Unknown Site", " ", "2", None, None], ["2024-01-02", " nan ", "N/A", "3", None, None]]
    base = folder(spark, tmp_path / "landing", pickup_file(1, "landing/pickups/a", HEADER, rows + labels))
    got = [(r.row_no, str(r.service_date), r.month_year, r.material_class, r.weight) for r in correction_jobs.undated_recovery(spark, base, str(tmp_path / "out")).collect()]
    assert sorted(got) == [(1, "2024-10-05", "2024-10", "nan", 0.0), (2, "2024-11-02", "2024-11", "nan", 0.0), (3, "2025-03-30", "2025-03", "nan", 0.0)]
    named = correction_jobs.ledger_default_labels(spark, base, str(tmp_path / "out"))
    assert sorted((r.site_name, r.material_class) for r in named.collect()) == [("Unknown Site", ""), ("Unknown Site", ""), ("nan", "Unclassified")]


def test_invoices_meet_the_ledger(spark):
    invoices = [(" H ", "2024-01", "T1", "10"), ("H", "2024-01", "T1", "5.5"), ("H", "2024-01", "T2", "1,020"), ("H", None, "T1", "3"), (None, "2024-01", None, "4")]
    carried = [("2024-01", 12.0, "H ", "T1"), ("2024-01", 1.0, "H", "t1"), ("2024-01", 9.0, None, None), ("2024-01", -2.0, "H", "T2")]
    got = allocation.invoice_match(
        spark.createDataFrame(invoices, "hauler string, service_month string, ticket string, billed_lbs string"),
        spark.createDataFrame(carried, "month_year string, weight double, hauler string, ticket string"),
    )
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted([
        ("H", "2024-01", "T1", 2, 15.5, 1, 12.0, 3.5), ("H", "2024-01", "T2", 1, 0.0, 1, -2.0, 2.0),
        ("H", None, "T1", 1, 3.0, 0, 0.0, 3.0), (None, "2024-01", None, 1, 4.0, 0, 0.0, 4.0),
    ], key=str)


def test_hours_are_split_by_reserved_time(spark):
    waste = [(1, k, "2024", "May", w, d, None, T0) for k, (w, d) in enumerate([("7", "A"), ("3", "A"), ("4", "C"), ("2", None)])]
    cases = [(1, k, f"c{k}", "2024", "May", h, None, line, None, T0) for k, (h, line) in enumerate([("8", "Eyes"), ("2", None), ("1", "Ears")])]
    blocks = [(1, "A", "Eyes", "3"), (2, "B", "Eyes", "0.5"), (3, "B", "Eyes", "0.5"), (4, None, "Eyes", "9"), (5, "A", "Ears", "closed")]
    got = allocation.index_by_department(
        spark.createDataFrame([*waste, (1, 9, "2024", "June", "5", "A", None, T0)], BIOWASTE_SCHEMA), spark.createDataFrame(cases, CASES_SCHEMA),
        spark.createDataFrame(blocks, "block_id long, department string, service_line string, block_hours string"),
    )
    assert {r.department: (r.month, r.bio_weight, r.surg_hours, r.metric) for r in got.collect()} == {
        "A": ("May", 10.0, 6.0, 1.1667), "B": ("May", 0.0, 2.0, 0.0), "C": ("May", 4.0, 0.0, None), None: ("May", 2.0, 3.0, None),
    }


def test_double_pickups_are_suspected(spark, tmp_path):
    rows = [["2024-01-02", "North", "Red", "5", "T1"], ["2024-01-02 08:00", "North", "Red", "5.0", None], ["2024-01-02", "North", "Red", "0", "T1"], ["2024-01-02", "North", "Red", "0", "T2"]]
    base = folder(spark, tmp_path / "landing", pickup_file(1, "landing/pickups/a", HEADER[:5], rows))
    assert [tuple(r)[1:] for r in correction_jobs.suspected_double_pickups(spark, base).collect()] == [("North", "Red", 5.0, 2, 1, 5.0)]


def test_every_delivery_has_a_status(spark, tmp_path):
    log = pickup_file(5, "landing/or_metrics/m", [], [], sheets=("Biowaste_Raw_Data",))[0]
    files = [
        pickup_file(1, "landing/pickups/a", HEADER, [["x"], ["y"]]), pickup_file(2, "landing/pickups/a", HEADER, [["x"]], day(1)),
        pickup_file(3, "landing/pickups/b", HEADER, [], error="bad zip", sheets=None), pickup_file(4, "landing/pickups/c", HEADER, [], sheets=("Sheet1",)), (log, []),
    ]
    base = landing_folder(spark, tmp_path / "landing", *(sum(part, []) for part in zip(*files)), biowaste=[(5, 2, "2024", "May", "1", None, None, T0)] * 2)
    got = {(r.file_id, r.sheet): (r.status, r.n_rows, r.error) for r in ledger_jobs.ingest_report(spark, base).collect()}
    assert got == {
        (1, "RawData"): ("superseded", 2, None), (2, "RawData"): ("ok", 1, None), (3, "RawData"): ("error", 0, "bad zip"), (4, "RawData"): ("missing sheet", 0, None),
        (5, "Biowaste_Raw_Data"): ("ok", 1, None), (5, "OR_Cases_Raw_Data"): ("missing sheet", 0, None),
    }
