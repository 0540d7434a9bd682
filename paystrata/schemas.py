"""Declared schemas of the raw exports, landing feeds and published tables.

Exports are always read under these schemas, never by inference: inference
costs an extra pass over the data and can change a column's type from one
file to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

EMPLOYEE_COLUMNS = [
    "employee_id",
    "full_name",
    "email",
    "department_id",
    "job_title",
    "hire_date",
    "employment_type",
    "manager_id",
]

EMPLOYEES = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("department_id", T.StringType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("hire_date", T.DateType()),
        T.StructField("employment_type", T.StringType()),
        T.StructField("manager_id", T.LongType()),
    ]
)

SALARIES = T.StructType(
    [
        T.StructField("salary_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("base_salary", T.DecimalType(12, 2)),
        T.StructField("bonus_pct", T.DecimalType(5, 4)),
        T.StructField("effective_date", T.DateType()),
        T.StructField("currency", T.StringType()),
    ]
)

DEPARTMENTS = T.StructType(
    [
        T.StructField("department_id", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("head_count_budget", T.IntegerType()),
    ]
)

LANDING_COLUMNS = [
    T.StructField("landing_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
]

EMPLOYEES_UPDATES = T.StructType(list(EMPLOYEES.fields) + LANDING_COLUMNS)

SALARY_EVENT_TEXT = T.StructType(
    [
        T.StructField("salary_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("base_salary", T.StringType()),
        T.StructField("bonus_pct", T.StringType()),
        T.StructField("effective_date", T.StringType()),
        T.StructField("currency", T.StringType()),
    ]
)

SALARY_EVENTS = T.StructType(list(SALARY_EVENT_TEXT.fields) + LANDING_COLUMNS)

GROUP_MEMBERS = T.StructType(
    [
        T.StructField("principal", T.StringType()),
        T.StructField("group_name", T.StringType()),
    ]
)

ROW_ENTITLEMENTS = T.StructType(
    [
        T.StructField("principal", T.StringType()),
        T.StructField("department_id", T.StringType()),
    ]
)

TABLES = {
    "employees": EMPLOYEES,
    "salaries": SALARIES,
    "departments": DEPARTMENTS,
    "employees_updates": EMPLOYEES_UPDATES,
    "salary_events": SALARY_EVENTS,
    "group_members": GROUP_MEMBERS,
    "row_entitlements": ROW_ENTITLEMENTS,
}

# Typed salary events as the live salary table stores them.
LIVE_SALARY = T.StructType(
    [
        T.StructField("salary_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("base_salary", T.DoubleType()),
        T.StructField("bonus_pct", T.DoubleType()),
        T.StructField("effective_date", T.TimestampType()),
        T.StructField("currency", T.StringType()),
    ]
)

ENRICHED_COLUMNS = [
    "department_id",
    "employee_id",
    "full_name",
    "email",
    "job_title",
    "hire_date",
    "employment_type",
    "manager_id",
    "tenure_years",
    "base_salary",
    "bonus_pct",
    "effective_date",
    "total_monthly_compensation",
    "department_name",
    "location",
    "head_count_budget",
]

HISTORY_COLUMNS = EMPLOYEE_COLUMNS + ["is_current", "effective_start_date", "effective_end_date"]
