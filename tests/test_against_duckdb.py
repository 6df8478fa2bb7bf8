"""Every query with a DuckDB statement agrees with it on the small and the odd tables."""

from __future__ import annotations

import pytest

from duckdb_check import assert_same, data_dir
from wasteline.plans import (
    correction_jobs,
    index_jobs,
    index_sql,
    ledger_jobs,
    ledger_sql,
    quality_sql,
    refresh,
    summary_jobs,
    summary_sql,
)

PAIRS = {
    "current_pickup_files": (ledger_jobs.current_pickup_files, ledger_sql.CURRENT_PICKUP_FILES_SQL),
    "header_resolution": (ledger_jobs.header_resolution, ledger_sql.HEADER_RESOLUTION_SQL),
    "clean_ledger": (ledger_jobs.clean_ledger, ledger_sql.CLEAN_LEDGER_SQL),
    "ledger_domains": (ledger_jobs.ledger_domains, ledger_sql.LEDGER_DOMAINS_SQL),
    "biowaste_monthly": (index_jobs.biowaste_monthly, index_sql.BIOWASTE_MONTHLY_SQL),
    "case_hours_monthly": (index_jobs.case_hours_monthly, index_sql.CASE_HOURS_MONTHLY_SQL),
    "efficiency_index": (index_jobs.efficiency_index, index_sql.EFFICIENCY_INDEX_SQL),
    "unmatched_periods": (index_jobs.unmatched_periods, index_sql.UNMATCHED_PERIODS_SQL),
    "month_spelling_audit": (index_jobs.month_spelling_audit, index_sql.MONTH_SPELLING_AUDIT_SQL),
    "index_by_workbook": (index_jobs.index_by_workbook, index_sql.INDEX_BY_WORKBOOK_SQL),
    "index_monthly_change": (index_jobs.index_monthly_change, index_sql.INDEX_MONTHLY_CHANGE_SQL),
    "index_top_months": (index_jobs.index_top_months, index_sql.INDEX_TOP_MONTHS_SQL),
    "department_biowaste": (index_jobs.department_biowaste, index_sql.DEPARTMENT_BIOWASTE_SQL),
    "room_hours_monthly": (index_jobs.room_hours_monthly, index_sql.ROOM_HOURS_MONTHLY_SQL),
    "repeated_cases": (index_jobs.repeated_cases, index_sql.REPEATED_CASES_SQL),
    "log_quality_report": (index_jobs.log_quality_report, index_sql.LOG_QUALITY_REPORT_SQL),
    "index_regression": (index_jobs.index_regression, index_sql.INDEX_REGRESSION_SQL),
    "biohazard_reconciliation": (index_jobs.biohazard_reconciliation, index_sql.BIOHAZARD_RECONCILIATION_SQL),
    "index_as_of": (index_jobs.index_as_of, index_sql.INDEX_AS_OF_SQL),
    "index_restatement": (index_jobs.index_restatement, index_sql.INDEX_RESTATEMENT_SQL),
    "blank_rows": (ledger_jobs.blank_rows, quality_sql.BLANK_ROWS_SQL),
    "duplicate_pickups": (ledger_jobs.duplicate_pickups, quality_sql.DUPLICATE_PICKUPS_SQL),
    "undated_quarantine": (correction_jobs.undated_quarantine, quality_sql.UNDATED_QUARANTINE_SQL),
    "weight_parse_exceptions": (ledger_jobs.weight_parse_exceptions, quality_sql.WEIGHT_PARSE_EXCEPTIONS_SQL),
    "ledger_quality_report": (ledger_jobs.ledger_quality_report, quality_sql.LEDGER_QUALITY_REPORT_SQL),
    "source_file_totals": (ledger_jobs.source_file_totals, quality_sql.SOURCE_FILE_TOTALS_SQL),
    "late_arrivals": (ledger_jobs.late_arrivals, quality_sql.LATE_ARRIVALS_SQL),
    "version_changes": (ledger_jobs.version_changes, quality_sql.VERSION_CHANGES_SQL),
    "monthly_weight_as_of": (ledger_jobs.monthly_weight_as_of, quality_sql.MONTHLY_WEIGHT_AS_OF_SQL),
    "sustainability_summary": (refresh.sustainability_summary, summary_sql.SUSTAINABILITY_SUMMARY_SQL),
}
for _name in (
    "selection_total selection_monthly_trend selection_annual_grid filtered_records monthly_weight "
    "annual_class_totals annual_class_pivot all_selection_totals site_monthly_totals site_class_annual "
    "top_sites monthly_weight_change class_share_by_year yearly_class_change label_variants hauler_monthly site_class_monthly"
).split():
    PAIRS[_name] = (getattr(summary_jobs, _name), getattr(summary_sql, _name.upper() + "_SQL"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_duckdb(spark, name, scale):
    fn, sql = PAIRS[name]
    base = data_dir(scale)
    assert_same(fn(spark, base), base, sql)
