"""Gold reports and enrichment against reference SQL evaluated by DuckDB."""

from __future__ import annotations

import pytest

from row_checks import assert_same_rows
from paystrata import jobs
from paystrata.plans import enrichment, reports

CASES = [
    ("employees_enriched", enrichment.EMPLOYEES_ENRICHED_SQL),
    ("latest_salary_per_employee", enrichment.LATEST_SALARY_PER_EMPLOYEE_SQL),
    ("tenure_years", enrichment.TENURE_YEARS_SQL),
    ("total_compensation", enrichment.TOTAL_COMPENSATION_SQL),
    ("dept_payroll_summary", reports.DEPT_PAYROLL_SUMMARY_SQL),
    ("headcount_vs_budget", reports.HEADCOUNT_VS_BUDGET_SQL),
    ("budget_status", reports.BUDGET_STATUS_SQL),
    ("payroll_by_currency", reports.PAYROLL_BY_CURRENCY_SQL),
    ("headcount_by_employment_type", reports.HEADCOUNT_BY_EMPLOYMENT_TYPE_SQL),
    ("location_budget_rollup", reports.LOCATION_BUDGET_ROLLUP_SQL),
    ("tenure_band_distribution", reports.TENURE_BAND_DISTRIBUTION_SQL),
    ("top_paid_per_department", reports.TOP_PAID_PER_DEPARTMENT_SQL),
    ("compensation_vs_department_avg", reports.COMPENSATION_VS_DEPARTMENT_AVG_SQL),
    ("hires_by_month", reports.HIRES_BY_MONTH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, duck, name, sql):
    df = getattr(jobs, name)(spark, sf01)
    assert_same_rows(df, duck, sql)


def test_budget_status_order(spark, sf01):
    rows = jobs.budget_status(spark, sf01).collect()
    gaps = [r.over_under_budget for r in rows]
    known = [g for g in gaps if g is not None]
    assert known == sorted(known, reverse=True)
    assert all(g is None for g in gaps[len(known):])
