"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pandas as pd

from paystrata import jobs


def test_distinct_employees_within_error(spark, sf01):
    emp = pd.read_parquet(f"{sf01}/employees.parquet")
    exact = emp.groupby(emp.department_id.fillna("<null>"), dropna=False).employee_id.nunique().to_dict()
    got = {(r.department_id if r.department_id is not None else "<null>"): r.approx_employees
           for r in jobs.approx_distinct_employees_by_department(spark, sf01).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_within_rank_error(spark, sf01):
    enriched = jobs.employees_enriched(spark, sf01).toPandas()
    enriched = enriched[enriched.total_monthly_compensation.notna()]
    got = {r.department_id: r for r in jobs.approx_salary_quantiles_by_department(spark, sf01).collect()}
    for dept, grp in enriched.groupby(enriched.department_id.fillna("<null>"), dropna=False):
        values = sorted(float(v) for v in grp.total_monthly_compensation)
        n = len(values)
        row = got[None if dept == "<null>" else dept]
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, f"{est} is not a value of the group"
            slack = max(1, 0.01 * n)
            assert min(abs(r - target) for r in ranks) <= slack


def test_top_titles_cover_heavy_hitters(spark, sf01):
    emp = pd.read_parquet(f"{sf01}/employees.parquet")
    keys = emp.job_title.dropna().str.strip().str.lower()
    exact = keys.value_counts()
    n = len(keys)
    got = {r.title_key: r.approx_count for r in jobs.approx_top_job_titles(spark, sf01).collect()}
    assert len(got) <= 20
    for title, c in exact.items():
        if c > 0.02 * n:
            assert title in got
    for title, c in got.items():
        assert abs(c - exact[title]) <= 0.005 * n
