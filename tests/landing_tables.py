"""Builders of small landing tables for tests."""

from __future__ import annotations

import datetime as dt

WORKBOOK_FILES_SCHEMA = (
    "file_id bigint, source string, sheets array<string>, size_bytes bigint, modified_at timestamp, error string"
)
PICKUP_ROWS_SCHEMA = "file_id bigint, row_no bigint, cells array<string>, loaded_at timestamp"
BIOWASTE_SCHEMA = (
    "file_id bigint, row_no bigint, year string, month string, weight_lbs string, department string, "
    "container_tag string, logged_at timestamp"
)
CASES_SCHEMA = (
    "file_id bigint, row_no bigint, case_ref string, year string, month string, surgery_hours string, "
    "room string, service_line string, case_note string, logged_at timestamp"
)

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def landing_folder(spark, path, files=(), rows=(), biowaste=(), cases=()) -> str:
    """Write small landing tables built in a test to ``path`` and return it."""
    for name, data, schema in (
        ("workbook_files", files, WORKBOOK_FILES_SCHEMA),
        ("pickup_rows", rows, PICKUP_ROWS_SCHEMA),
        ("biowaste_log", biowaste, BIOWASTE_SCHEMA),
        ("or_case_log", cases, CASES_SCHEMA),
    ):
        spark.createDataFrame(list(data), schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def pickup_file(file_id, source, header, data, modified_at=T0, sheets=("RawData",), error=None):
    """A workbook_files row and its pickup_rows (header at row 0, data from row 1)."""
    files = [(file_id, source, list(sheets) if sheets is not None else None, 1000, modified_at, error)]
    rows = [(file_id, 0, list(header), modified_at)]
    rows += [(file_id, i, list(cells), modified_at) for i, cells in enumerate(data, start=1)]
    return files, rows
