"""Streaming builds on small hand-made arrivals end equal to the batch build of the same rows.

Sites, tickets and weights are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from landing_tables import BIOWASTE_SCHEMA, CASES_SCHEMA, PICKUP_ROWS_SCHEMA, WORKBOOK_FILES_SCHEMA, landing_folder
from wasteline.plans import index_jobs, ledger_jobs
from wasteline.streaming import index_stream, ledger_stream

T = dt.datetime(2025, 1, 1)
HEADER = ["Service Date", "Site Name", "Material Class", "Weight (lbs)", "Ticket"]
A, B = "landing/pickups/a/x.xlsx", "landing/pickups/b/y.xlsx"


def _at(hours):
    return T + dt.timedelta(hours=hours)


# (arrival chunk, table, row)
ARRIVALS = [
    # chunk 0: file 1 complete; data rows of file 2 arrive before its header and version
    (0, "files", (1, A, ["RawData"], 10, _at(0), None)),
    (0, "rows", (1, 0, HEADER, _at(0))),
    (0, "rows", (1, 1, ["2024-10-05", "North", "Biohazard", "100", "T1"], _at(0))),
    (0, "rows", (1, 2, ["2024-10-06", "North", "Recycling", "5", "T2"], _at(0))),
    (0, "rows", (2, 1, ["2024-11-01", "South", "Biohazard", "7", "T3"], _at(1))),
    # chunk 1: file 2's header and version; a replay of file 1 row 1; a late row of file 1
    (1, "files", (2, B, ["RawData"], 10, _at(2), None)),
    (1, "rows", (2, 0, HEADER, _at(2))),
    (1, "rows", (1, 1, ["2024-10-05", "North", "Biohazard", "100", "T1"], _at(0))),
    (1, "rows", (1, 3, ["2024-10-07", " North", "Compost", "1,200", "T4"], _at(3))),
    # chunk 2: a new version of path A replaces file 1; one of its rows equals a row of file 2
    (2, "files", (3, A, ["RawData"], 10, _at(5), None)),
    (2, "rows", (3, 0, HEADER, _at(5))),
    (2, "rows", (3, 1, ["2024-10-05", "North", "Biohazard", "100", "T1"], _at(5))),
    (2, "rows", (3, 2, ["2024-11-01", "South", "Biohazard", "7", "T3"], _at(5))),
    (2, "rows", (3, 3, [None, None, None, None, None], _at(5))),
]


def _land(spark, folder, arrivals, names_schemas):
    for chunk in sorted({a[0] for a in arrivals}):
        for table, (name, schema) in names_schemas.items():
            data = [row for c, t, row in arrivals if c == chunk and t == table]
            spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def test_ledger_stream_matches_batch_and_survives_a_rerun(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, landing, ARRIVALS, {"files": ("workbook_files", WORKBOOK_FILES_SCHEMA),
                                     "rows": ("pickup_rows", PICKUP_ROWS_SCHEMA)})
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    ledger_stream.start_ledger_stream(spark, landing, state, ckpt).awaitTermination()
    files = [row for _, t, row in ARRIVALS if t == "files"]
    rows = [row for _, t, row in ARRIVALS if t == "rows"]
    base = landing_folder(spark, tmp_path / "batch", files, rows)
    want = Counter(tuple(r) for r in ledger_jobs.clean_ledger(spark, base).collect())
    assert want == Counter({
        ("2024", "2024-10", "North", "Biohazard", 100.0): 1,
        ("2024", "2024-11", "South", "Biohazard", 7.0): 1,
    })
    got = Counter(tuple(r) for r in ledger_stream.maintained_ledger(spark, state).collect())
    assert got == want
    # the same batch merged again (as after a failure before the offset commit) changes nothing
    from wasteline.plans.incremental import LedgerStore

    store = LedgerStore(spark, f"{state}/store")
    store.merge(spark.createDataFrame([], WORKBOOK_FILES_SCHEMA), spark.createDataFrame(rows, PICKUP_ROWS_SCHEMA),
                ledger_stream.LandedStore(spark, f"{state}/landed").all_rows(), wait_for_headers=True)
    assert Counter(tuple(r) for r in store.ledger().collect()) == want


def test_index_stream_absorbs_replays_and_late_rows(spark, tmp_path):
    bio = [
        (0, (7, 2, "2025", "January", "300", "OR", "RB-1", _at(0))),
        (0, (7, 3, "2025", "February", "50", "OR", "RB-2", _at(0))),
        (1, (7, 2, "2025", "January", "300", "OR", "RB-1", _at(0))),
        (1, (7, 4, "2025", "January", "100", "OR", "RB-3", _at(900))),
    ]
    cases = [
        (0, (7, 2, "C1", "2025", "January", "8", "OR 1", "General", None, _at(0))),
        (1, (7, 3, "C2", "2025", "February", "0", "OR 1", "General", None, _at(1))),
    ]
    landing = str(tmp_path / "landing")
    arrivals = [(c, "bio", r) for c, r in bio] + [(c, "cases", r) for c, r in cases]
    _land(spark, landing, arrivals, {"bio": ("biowaste_log", BIOWASTE_SCHEMA), "cases": ("or_case_log", CASES_SCHEMA)})
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    index_stream.start_index_stream(spark, landing, state, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in index_stream.maintained_index(spark, state).collect())
    base = landing_folder(spark, tmp_path / "batch", biowaste=[r for _, r in bio], cases=[r for _, r in cases])
    want = sorted(tuple(r) for r in index_jobs.efficiency_index(spark, base).collect())
    assert got == want == [("February 2025", 50.0, 0.0, None, 2), ("January 2025", 400.0, 8.0, 35.0, 1)]
