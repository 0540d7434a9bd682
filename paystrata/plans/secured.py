"""Reports as a given reader may see them.

The row filter always runs before any aggregation, so a reader limited to
some departments gets totals over exactly those rows, never a filtered view
of totals computed over everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.operators.policy import (
    ADMIN_GROUP,
    PII_GROUP,
    Reader,
    filter_departments,
    is_member,
    mask_columns,
    reader_column,
)
from paystrata.plans import reports
from paystrata.plans.enrichment import EMPLOYEES_ENRICHED_SQL, enrich
from paystrata.schemas import EMPLOYEE_COLUMNS


def pii_column_mask(employees: DataFrame, group_members: DataFrame, reader: Reader) -> DataFrame:
    """Employee rows with name and e-mail hidden unless the reader may see personal data."""
    return mask_columns(employees.select(*EMPLOYEE_COLUMNS), group_members, reader)


def department_row_filter(
    enriched: DataFrame, group_members: DataFrame, entitlements: DataFrame, reader: Reader
) -> DataFrame:
    """Enriched rows limited to the reader's departments, or all of them for HR admins."""
    return filter_departments(enriched, group_members, entitlements, reader)


def secured_enriched(
    enriched: DataFrame, group_members: DataFrame, entitlements: DataFrame, reader: Reader
) -> DataFrame:
    """Enriched rows under both the department filter and the personal-data mask."""
    visible = filter_departments(enriched, group_members, entitlements, reader)
    return mask_columns(visible, group_members, reader)


def secured_payroll_summary(
    employees: DataFrame,
    salaries: DataFrame,
    departments: DataFrame,
    group_members: DataFrame,
    entitlements: DataFrame,
    reader: Reader,
) -> DataFrame:
    """The payroll summary over only the rows the reader may see.

    Employees are filtered before they meet the salaries, so hidden
    departments are never shuffled.
    """
    visible = filter_departments(employees, group_members, entitlements, reader)
    return reports.dept_payroll_summary(enrich(visible, salaries, departments))


def secured_headcount_vs_budget(
    departments: DataFrame, enriched: DataFrame, group_members: DataFrame, entitlements: DataFrame, reader: Reader
) -> DataFrame:
    """Headcount against budget for the departments the reader may see, counts kept whole."""
    visible = filter_departments(departments, group_members, entitlements, reader)
    return reports.headcount_vs_budget(visible, enriched)


def reader_access_summary(group_members: DataFrame, entitlements: DataFrame, departments: DataFrame) -> DataFrame:
    """Per principal: HR admin, personal-data access and how many departments it can see."""
    principals = (
        group_members.select("principal")
        .unionByName(entitlements.select("principal"))
        .filter(F.col("principal").isNotNull())
        .distinct()
    )
    flags = group_members.groupBy("principal").agg(
        F.max(F.coalesce(F.col("group_name") == ADMIN_GROUP, F.lit(False))).alias("_admin"),
        F.max(F.coalesce(F.col("group_name") == PII_GROUP, F.lit(False))).alias("_pii"),
    )
    dept_ids = departments.select("department_id").distinct()
    entitled = (
        entitlements.join(dept_ids, "department_id", "left_semi")
        .select("principal", "department_id")
        .distinct()
        .groupBy("principal")
        .agg(F.count(F.lit(1)).alias("_entitled"))
    )
    all_departments = departments.select(F.count(F.lit(1))).scalar()
    joined = principals.join(flags, "principal", "left").join(entitled, "principal", "left")
    is_admin = F.coalesce(F.col("_admin"), F.lit(False))
    return joined.select(
        "principal",
        is_admin.alias("is_hr_admin"),
        F.coalesce(F.col("_pii"), F.lit(False)).alias("sees_pii"),
        F.when(is_admin, all_departments).otherwise(F.coalesce(F.col("_entitled"), F.lit(0))).cast("bigint")
        .alias("visible_departments"),
    )


def first_member(group_members: DataFrame, group: str) -> Column:
    """The smallest principal of ``group``, as a scalar subquery (a reader to show a report to)."""
    return group_members.filter(F.col("group_name") == group).select(F.min("principal")).scalar()


def first_entitled_non_admin(group_members: DataFrame, entitlements: DataFrame, pii: bool | None = None) -> Column:
    """The smallest principal with entitlements that is no HR admin (optionally with or without PII)."""
    admins = group_members.filter(F.col("group_name") == ADMIN_GROUP).select("principal")
    candidates = entitlements.filter(F.col("principal").isNotNull()).join(admins, "principal", "left_anti")
    if pii is not None:
        pii_members = group_members.filter(F.col("group_name") == PII_GROUP).select("principal")
        candidates = candidates.join(pii_members, "principal", "left_semi" if pii else "left_anti")
    return candidates.select(F.min("principal")).scalar()


_READER_PII = "(SELECT min(principal) FROM group_members WHERE group_name = 'pii_hr_access')"
_READER_ENTITLED = (
    "(SELECT min(principal) FROM row_entitlements WHERE principal IS NOT NULL AND principal NOT IN "
    "(SELECT principal FROM group_members WHERE group_name = 'hr_admin'))"
)
_READER_ENTITLED_PII = (
    "(SELECT min(principal) FROM row_entitlements WHERE principal IS NOT NULL AND principal NOT IN "
    "(SELECT principal FROM group_members WHERE group_name = 'hr_admin') AND principal IN "
    "(SELECT principal FROM group_members WHERE group_name = 'pii_hr_access'))"
)


def _visible_sql(reader: str) -> str:
    return (
        f"(EXISTS (SELECT 1 FROM group_members WHERE principal = {reader} AND group_name = 'hr_admin') "
        f"OR department_id IN (SELECT department_id FROM row_entitlements WHERE principal = {reader}))"
    )


def _pii_sql(reader: str, column: str) -> str:
    return (
        f"CASE WHEN EXISTS (SELECT 1 FROM group_members WHERE principal = {reader} "
        f"AND group_name = 'pii_hr_access') THEN {column} END AS {column}"
    )


PII_COLUMN_MASK_SQL = f"""
SELECT employee_id, {_pii_sql(_READER_PII, "full_name")}, {_pii_sql(_READER_PII, "email")},
       department_id, job_title, hire_date, employment_type, manager_id
FROM employees
"""

DEPARTMENT_ROW_FILTER_SQL = f"""
WITH enriched AS ({EMPLOYEES_ENRICHED_SQL})
SELECT * FROM enriched WHERE {_visible_sql(_READER_ENTITLED)}
"""

SECURED_ENRICHED_SQL = f"""
WITH enriched AS ({EMPLOYEES_ENRICHED_SQL})
SELECT department_id, employee_id, {_pii_sql(_READER_ENTITLED_PII, "full_name")},
       {_pii_sql(_READER_ENTITLED_PII, "email")}, job_title, hire_date, employment_type, manager_id,
       tenure_years, base_salary, bonus_pct, effective_date, total_monthly_compensation,
       department_name, location, head_count_budget
FROM enriched WHERE {_visible_sql(_READER_ENTITLED_PII)}
"""

SECURED_PAYROLL_SUMMARY_SQL = f"""
WITH enriched AS (SELECT * FROM ({EMPLOYEES_ENRICHED_SQL}) x WHERE {_visible_sql(_READER_ENTITLED)})
SELECT department_name, location, count(*) AS employee_count,
       CAST(sum(total_monthly_compensation) AS DECIMAL(38,2)) AS total_payroll,
       {reports.sql_rounded_mean("sum(total_monthly_compensation)", "count(total_monthly_compensation)")}
         AS avg_compensation
FROM enriched GROUP BY department_name, location
"""

SECURED_HEADCOUNT_VS_BUDGET_SQL = f"""
SELECT * FROM ({reports.HEADCOUNT_VS_BUDGET_SQL}) h WHERE {_visible_sql(_READER_ENTITLED)}
"""

READER_ACCESS_SUMMARY_SQL = """
WITH p AS (SELECT principal FROM group_members UNION SELECT principal FROM row_entitlements),
flags AS (
  SELECT p.principal,
         EXISTS (SELECT 1 FROM group_members g WHERE g.principal = p.principal AND g.group_name = 'hr_admin') AS a,
         EXISTS (SELECT 1 FROM group_members g WHERE g.principal = p.principal AND g.group_name = 'pii_hr_access')
           AS s
  FROM p WHERE p.principal IS NOT NULL)
SELECT principal, a AS is_hr_admin, s AS sees_pii,
       CASE WHEN a THEN (SELECT count(*) FROM departments)
            ELSE (SELECT count(DISTINCT r.department_id) FROM row_entitlements r
                  WHERE r.principal = flags.principal
                    AND r.department_id IN (SELECT department_id FROM departments)) END AS visible_departments
FROM flags
"""
