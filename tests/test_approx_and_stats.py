"""Queries without an exact statement, checked against brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from duckdb_check import data_dir
from wasteline.plans import index_jobs, summary_jobs
from wasteline.plans.pickups import PickupLedger


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_tickets_within_five_percent(spark, scale):
    base = data_dir(scale)
    exact = {
        r.month_year: r.n
        for r in PickupLedger.load(spark, base)
        .records_with("ticket")
        .groupBy("month_year")
        .agg(F.count_distinct("ticket").alias("n"))
        .collect()
    }
    approx = {r.month_year: r.tickets for r in summary_jobs.approx_distinct_tickets(spark, base).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n, (month, n, approx[month])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weight_quantiles_are_close_in_rank(spark, scale):
    base = data_dir(scale)
    ledger = PickupLedger.load(spark, base).records
    weights: dict[str, list[float]] = {}
    for r in ledger.select("material_class", "weight").collect():
        weights.setdefault(r.material_class, []).append(r.weight)
    got = summary_jobs.approx_weight_quantiles(spark, base).collect()
    assert {r.material_class for r in got} == {c for c in weights if c not in ("nan", "")}
    for r in got:
        ws = sorted(weights[r.material_class])
        n = len(ws)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in ws
            lo, hi = ws.index(v), n - 1 - ws[::-1].index(v)
            target = q * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else math.inf) <= 0.01 * n + 1


def test_regression_by_brute_force(spark, data_root):
    base = data_dir("sf0.01")
    rows = [r for r in index_jobs.efficiency_index(spark, base).collect() if r.surg_hours > 0]
    xs, ys = [r.surg_hours for r in rows], [r.bio_weight for r in rows]
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    sxx = sum((x - mx) ** 2 for x in xs)
    syy = sum((y - my) ** 2 for y in ys)
    got = index_jobs.index_regression(spark, base).first()
    assert got.n == n
    assert got.slope == pytest.approx(sxy / sxx)
    assert got.intercept == pytest.approx(my - sxy / sxx * mx)
    assert got.r2 == pytest.approx(sxy * sxy / (sxx * syy))


def test_forecast_follows_a_linear_trend(spark, tmp_path):
    import datetime as dt

    from landing_tables import landing_folder

    months = ["January", "February", "March", "April", "May", "June"]
    t = dt.datetime(2025, 1, 1)
    bio = [(1, i, "2025", m, str(10.0 * (i + 1)), "OR", None, t) for i, m in enumerate(months)]
    cas = [(1, i, f"C{i}", "2025", m, "7", "OR 1", None, None, t) for i, m in enumerate(months)]
    base = landing_folder(spark, tmp_path / "trend", biowaste=bio, cases=cas)
    got = [(r.month_year, r.horizon, r.forecast) for r in index_jobs.index_forecast(spark, base).orderBy("horizon").collect()]
    assert got == [("2025-07", 1, 7.0), ("2025-08", 2, 8.0), ("2025-09", 3, 9.0)]


def test_monthly_laws(spark):
    base = data_dir("sf0.01")
    ledger = PickupLedger.load(spark, base).records
    total = ledger.agg(F.sum("weight")).first()[0]
    months = summary_jobs.monthly_weight(spark, base).agg(F.sum("weight")).first()[0]
    assert months == pytest.approx(total)
    cells = summary_jobs.all_selection_totals(spark, base).count()
    sites = summary_jobs.site_class_annual(spark, base).select("site_name").distinct().count()
    classes = summary_jobs.annual_class_pivot(spark, base).count()
    assert cells == (sites + 1) * (classes + 1)


def test_repartitioning_changes_nothing(spark, tmp_path):
    base = data_dir("sf0.001")
    from wasteline.plans import ledger_jobs

    a = sorted(tuple(r) for r in ledger_jobs.clean_ledger(spark, base).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in ledger_jobs.clean_ledger(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
