"""Data-quality audits and reader policies against reference SQL evaluated by DuckDB."""

from __future__ import annotations

import pytest

from row_checks import assert_same_rows
from paystrata import jobs
from paystrata.plans import audits, secured

CASES = [
    ("employment_type_violations", audits.EMPLOYMENT_TYPE_VIOLATIONS_SQL),
    ("email_conflicts", audits.EMAIL_CONFLICTS_SQL),
    ("employees_without_salary", audits.EMPLOYEES_WITHOUT_SALARY_SQL),
    ("unknown_department_employees", audits.UNKNOWN_DEPARTMENT_EMPLOYEES_SQL),
    ("orphan_salaries", audits.ORPHAN_SALARIES_SQL),
    ("salary_anomalies", audits.SALARY_ANOMALIES_SQL),
    ("duplicate_employee_ids", audits.DUPLICATE_EMPLOYEE_IDS_SQL),
    ("update_feed_resends", audits.UPDATE_FEED_RESENDS_SQL),
    ("new_hires_from_updates", audits.NEW_HIRES_FROM_UPDATES_SQL),
    ("title_changes_from_updates", audits.TITLE_CHANGES_FROM_UPDATES_SQL),
    ("manager_span_of_control", audits.MANAGER_SPAN_OF_CONTROL_SQL),
    ("manager_reference_check", audits.MANAGER_REFERENCE_CHECK_SQL),
    ("late_salary_events", audits.LATE_SALARY_EVENTS_SQL),
    ("landing_inventory", audits.LANDING_INVENTORY_SQL),
    ("salary_as_of_date", audits.SALARY_AS_OF_DATE_SQL),
    ("stale_salary_records", audits.STALE_SALARY_RECORDS_SQL),
    ("pii_column_mask", secured.PII_COLUMN_MASK_SQL),
    ("department_row_filter", secured.DEPARTMENT_ROW_FILTER_SQL),
    ("secured_enriched", secured.SECURED_ENRICHED_SQL),
    ("secured_payroll_summary", secured.SECURED_PAYROLL_SUMMARY_SQL),
    ("secured_headcount_vs_budget", secured.SECURED_HEADCOUNT_VS_BUDGET_SQL),
    ("reader_access_summary", secured.READER_ACCESS_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, duck, name, sql):
    df = getattr(jobs, name)(spark, sf01)
    assert_same_rows(df, duck, sql)
