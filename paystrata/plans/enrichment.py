"""Silver enrichment: paid employees with tenure, latest pay and department.

Plan shape: salaries are reduced to one row per employee (partial top-1 in
every map task, then one shuffle on ``employee_id``); employees join that
result on the same partitioning, so the join adds only the employees
shuffle; departments are a fixed master of at most a few thousand rows and
are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.columns import tenure_years, total_compensation
from paystrata.operators.latest import latest_per_key
from paystrata.schemas import ENRICHED_COLUMNS

SALARY_COLUMNS = ["salary_id", "employee_id", "base_salary", "bonus_pct", "effective_date", "currency"]


def latest_salary(salaries: DataFrame) -> DataFrame:
    """Each employee's current salary row.

    Greatest effective date wins, future dates included and NULL dates ranked
    after every date; ties go to the greatest ``salary_id`` (the later entry).
    NULL employee ids are left out.
    """
    return latest_per_key(
        salaries.select(*SALARY_COLUMNS).filter(F.col("employee_id").isNotNull()),
        ["employee_id"],
        [F.col("effective_date").desc_nulls_last(), F.col("salary_id").desc()],
    )


def enrich(
    employees: DataFrame,
    salaries: DataFrame,
    departments: DataFrame,
    as_of: str | dt.date | None = None,
    extra_salary_columns: tuple[str, ...] = (),
) -> DataFrame:
    """One row per employees row (repeats kept) whose id has a salary record.

    Adds ``tenure_years`` at ``as_of``, the latest salary's base, bonus and
    date, ``total_monthly_compensation`` and the department's name, location
    and budget (NULL when the id matches no department exactly).
    ``extra_salary_columns`` keeps further columns of the latest salary row,
    such as ``currency``, after the standard ones.
    """
    pay = latest_salary(salaries).select(
        "employee_id", "base_salary", "bonus_pct", "effective_date", *extra_salary_columns
    )
    dept = departments.select("department_id", "department_name", "location", "head_count_budget")
    joined = (
        employees.select(
            "employee_id",
            "full_name",
            "email",
            "department_id",
            "job_title",
            F.col("hire_date").cast("date").alias("hire_date"),
            "employment_type",
            "manager_id",
        )
        .join(pay, "employee_id", "inner")
        .join(dept, "department_id", "left")
        .withColumn("tenure_years", tenure_years("hire_date", as_of))
        .withColumn("total_monthly_compensation", total_compensation("base_salary", "bonus_pct"))
    )
    return joined.select(*ENRICHED_COLUMNS, *extra_salary_columns)


# Reference SQL for the enrichment over tables named employees, salaries and
# departments, with the date fixed at 2026-07-01 (used by the tests).
EMPLOYEES_ENRICHED_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY employee_id
                                   ORDER BY effective_date DESC NULLS LAST, salary_id DESC) AS rn
    FROM salaries s WHERE employee_id IS NOT NULL) t
  WHERE rn = 1)
SELECT e.department_id, e.employee_id, e.full_name, e.email, e.job_title, e.hire_date,
       e.employment_type, e.manager_id,
       round(datediff('day', e.hire_date, DATE '2026-07-01') / 365.25, 1) AS tenure_years,
       l.base_salary, l.bonus_pct, l.effective_date,
       CAST(round(l.base_salary + l.base_salary * l.bonus_pct, 2) AS DECIMAL(18,2))
         AS total_monthly_compensation,
       d.department_name, d.location, d.head_count_budget
FROM employees e
JOIN latest l ON e.employee_id = l.employee_id
LEFT JOIN departments d ON e.department_id = d.department_id
"""

LATEST_SALARY_PER_EMPLOYEE_SQL = """
SELECT salary_id, employee_id, base_salary, bonus_pct, effective_date, currency FROM (
  SELECT s.*, row_number() OVER (PARTITION BY employee_id
                                 ORDER BY effective_date DESC NULLS LAST, salary_id DESC) AS rn
  FROM salaries s WHERE employee_id IS NOT NULL) t
WHERE rn = 1
"""

TENURE_YEARS_SQL = """
SELECT employee_id, hire_date,
       round(datediff('day', hire_date, DATE '2026-07-01') / 365.25, 1) AS tenure_years
FROM employees
"""

TOTAL_COMPENSATION_SQL = """
SELECT salary_id, employee_id,
       CAST(round(base_salary + base_salary * bonus_pct, 2) AS DECIMAL(18,2)) AS total_monthly_compensation
FROM salaries
"""
