"""The bronze, silver and gold steps of the HR flow, written to a :class:`Lakehouse`.

Bronze lands the exports with lineage (load time and source file) and
quarantines employee rows that fail the employment-type check; silver builds
the enriched table and the type 2 history; gold publishes the payroll and
headcount views. Every write is a new table version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.columns import employment_type_ok, total_compensation, utc_date
from paystrata.operators import changes, quality
from paystrata.operators.policy import ADMIN_GROUP, PII_COLUMNS, PII_GROUP, member_sql, register_policy_functions
from paystrata.operators.layout import zorder
from paystrata.operators.lineage import cut_lineage
from paystrata.plans import enrichment, pay, repair
from paystrata.plans.audits import feed_order
from paystrata.schemas import EMPLOYEE_COLUMNS
from paystrata.sources.lakehouse import Lakehouse, input_fingerprint

EMPLOYMENT_TYPE_CHECK = "valid_employment_type"


def run_start() -> dt.datetime:
    """The run's start time (UTC), stamped as ``_ingested_at`` on every landed row."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def with_lineage(df: DataFrame, source_file: str, ingested_at: dt.datetime) -> DataFrame:
    """Add ``_ingested_at`` (one value for the whole run) and ``_source_file``."""
    return df.withColumns(
        {"_ingested_at": F.lit(ingested_at).cast("timestamp"), "_source_file": F.lit(source_file)}
    )


def land_employees(lh: Lakehouse, employees: DataFrame, ingested_at: dt.datetime) -> int | None:
    """Land the employee export: passing rows to bronze.employees, failing rows to quarantine.

    The check splits the rows before anything is written; the quarantine is
    written first, so bronze.employees never holds a row that fails it.
    Landing the same export files again writes nothing (see ``source`` in
    :meth:`Lakehouse.commit`).
    """
    source = input_fingerprint(employees)
    tagged = with_lineage(employees.select(*EMPLOYEE_COLUMNS), "employees.csv", ingested_at)
    passing, failing = quality.split_by_check(tagged, employment_type_ok())
    lh.commit(failing, "bronze", "employees_quarantine", "WRITE (quarantine)", source=source)
    return lh.commit(passing, "bronze", "employees", f"WRITE (check {EMPLOYMENT_TYPE_CHECK})", source=source)


def land_salaries(lh: Lakehouse, salaries: DataFrame, ingested_at: dt.datetime) -> int | None:
    tagged = with_lineage(salaries, "salaries.csv", ingested_at)
    return lh.commit(tagged, "bronze", "salaries", "WRITE", source=input_fingerprint(salaries))


def land_departments(lh: Lakehouse, departments: DataFrame, ingested_at: dt.datetime) -> int | None:
    tagged = with_lineage(departments, "departments.csv", ingested_at)
    return lh.commit(tagged, "bronze", "departments", "WRITE", source=input_fingerprint(departments))


def quarantine_salary_events(lh: Lakehouse, events: DataFrame) -> int | None:
    """Keep salary change lines that hold an unreadable value in bronze.salary_events_quarantine, as they stand."""
    lost = events.where(F.size(repair.unreadable()) > 0)
    return lh.commit(lost, "bronze", "salary_events_quarantine", "WRITE (quarantine)", source=input_fingerprint(events))


def without_lineage(df: DataFrame) -> DataFrame:
    return df.drop("_ingested_at", "_source_file")


def upsert_employees(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Type 1 upsert of the change feed into the employee snapshot (latest line per id wins)."""
    return changes.upsert_latest(employees, updates, "employee_id", feed_order(), EMPLOYEE_COLUMNS)


def build_enriched(lh: Lakehouse, as_of: str | dt.date) -> int:
    """Overwrite silver.employees_enriched from the current bronze tables."""
    enriched = enrichment.enrich(
        without_lineage(lh.read("bronze", "employees")),
        without_lineage(lh.read("bronze", "salaries")),
        without_lineage(lh.read("bronze", "departments")),
        as_of=as_of,
    )
    source = lh.version_tag(("bronze", "employees"), ("bronze", "salaries"), ("bronze", "departments")) + f"|{as_of}"
    return lh.commit(enriched, "silver", "employees_enriched", "WRITE", source=source)


def seed_history(
    lh: Lakehouse, employees: DataFrame, seed_date: str | dt.date, parts: int | None = None
) -> bool:
    """Create silver.employees with one open row per employee row, only if it does not exist.

    The history is partitioned by a hash of ``employee_id`` (see
    :meth:`Lakehouse.create_keyed`), so a merge reads and rewrites only the
    partitions that its changes touch.
    """
    if lh.exists("silver", "employees"):
        return False
    seed = changes.scd2_seed(employees, EMPLOYEE_COLUMNS, seed_date)
    lh.create_keyed(seed, "silver", "employees", "CREATE (seed)", "employee_id", parts)
    return True


def merge_history(lh: Lakehouse, updates: DataFrame, apply_date: str | dt.date, operation: str = "MERGE") -> int | None:
    """Merge the change feed into silver.employees in one write.

    Only partitions with changed rows are rewritten. Nothing is written when the
    merge changes no row, as on a rerun over the same feed on the same date.
    """
    current = lh.rows_with("silver", "employees", updates)
    merged = changes.scd2_apply(
        current, updates, "employee_id", EMPLOYEE_COLUMNS, "job_title", apply_date, feed_order(), flag_changes=True
    )
    return lh.merge_parts(merged, "silver", "employees", operation, changes.CHANGED)


def replay_history(employees: DataFrame, updates: DataFrame, seed_date: str | dt.date) -> DataFrame:
    """The type 2 history after every change file took effect on the day it landed, computed in one pass.

    Equals merging one file after the other in order of arrival.
    """
    return changes.scd2_apply_in_order(
        changes.scd2_seed(employees, EMPLOYEE_COLUMNS, seed_date),
        updates.withColumn("apply_date", utc_date("landed_at")),
        "employee_id",
        EMPLOYEE_COLUMNS,
        "job_title",
        day="apply_date",
        step=["landed_at", "landing_file"],
        order=[F.col("line_no").desc()],
    )


def merge_salary_events(lh: Lakehouse, events: DataFrame, apply_date: str) -> int | None:
    """Put landed salary changes in effect on ``apply_date`` into silver.employees_enriched, a keyed table.

    Only rows whose pay is older than the change are updated, in one write
    that replaces the partitions of those rows.
    Merging the same events again changes no row and adds no version.
    """
    newest = cut_lineage(pay.effective_salary_events(events, apply_date), "salary-changes")
    base, bonus, day = (F.col(f"src_{c}") for c in ("base_salary", "bonus_pct", "effective_date"))
    merged = changes.merge_update(
        lh.rows_with("silver", "employees_enriched", newest),
        newest,
        "employee_id",
        {
            "base_salary": base,
            "bonus_pct": bonus,
            "effective_date": day,
            "total_monthly_compensation": total_compensation(base, bonus),
        },
        condition=F.col("effective_date").isNull() | (F.col("effective_date") < day),
        flag_changes=True,
    )
    return lh.merge_parts(merged, "silver", "employees_enriched", "MERGE (salary changes)", changes.CHANGED)


def compact_enriched(lh: Lakehouse, rows_per_file: int = 2_000_000) -> int:
    """Rewrite silver.employees_enriched Z-ordered on department and hire date.

    The number of files follows the number of rows.
    """
    current = lh.read("silver", "employees_enriched")
    num_files = max(8, -(-current.count() // rows_per_file))
    clustered = zorder(current, ["department_id", "hire_date"], num_files, tiebreak=["employee_id"])
    return lh.commit(clustered, "silver", "employees_enriched", "OPTIMIZE ZORDER BY (department_id, hire_date)")


def _sql_rounded_mean(total: str, count: str) -> str:
    units = f"CAST(abs({total}) * 100 AS DECIMAL(38,0))"
    q = f"({units} div {count})"
    rounded = f"({q} + CASE WHEN ({units} - {q} * {count}) * 2 >= {count} THEN 1 ELSE 0 END)"
    signed = f"(CASE WHEN {total} < 0 THEN -{rounded} ELSE {rounded} END)"
    return f"CASE WHEN {count} > 0 THEN CAST(CAST({signed} AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) END"


def publish_gold(lh: Lakehouse) -> None:
    """Publish gold.dept_payroll_summary and gold.headcount_vs_budget as views over silver and bronze."""
    enriched = lh.all_rows("silver", "employees_enriched")
    departments = lh.qualified("bronze", "departments")
    total, paid = "sum(total_monthly_compensation)", "count(total_monthly_compensation)"
    lh.publish_view(
        "gold",
        "dept_payroll_summary",
        f"SELECT department_name, location, count(1) AS employee_count, "
        f"CAST({total} AS DECIMAL(38,2)) AS total_payroll, "
        f"{_sql_rounded_mean(f'CAST({total} AS DECIMAL(38,2))', paid)} AS avg_compensation "
        f"FROM {enriched} GROUP BY department_name, location",
    )
    lh.publish_view(
        "gold",
        "headcount_vs_budget",
        f"SELECT d.department_id, d.department_name, d.location, d.head_count_budget, "
        f"CAST(coalesce(c.n, 0) AS BIGINT) AS actual_headcount, "
        f"CAST(coalesce(c.n, 0) AS BIGINT) - CAST(d.head_count_budget AS BIGINT) AS over_under_budget "
        f"FROM {departments} d LEFT JOIN (SELECT department_id, count(1) AS n FROM {enriched} "
        f"WHERE department_id IS NOT NULL GROUP BY department_id) c ON d.department_id = c.department_id",
    )


_EIGHT = "employee_id, full_name, email, department_id, job_title, hire_date, employment_type, manager_id"

_LATEST_UPDATE_SQL = f"""
SELECT {_EIGHT} FROM (
  SELECT u.*, row_number() OVER (PARTITION BY employee_id
                                 ORDER BY landed_at DESC, landing_file DESC, line_no DESC) AS rn
  FROM employees_updates u WHERE employee_id IS NOT NULL) t WHERE rn = 1
"""

# Reference SQL of the type 1 upsert over tables named employees and employees_updates.
EMPLOYEES_UPSERT_SQL = f"""
SELECT {_EIGHT} FROM employees
WHERE employee_id NOT IN (SELECT employee_id FROM employees_updates WHERE employee_id IS NOT NULL)
UNION ALL
{_LATEST_UPDATE_SQL}
"""

EMPLOYEES_VERSION_AS_OF_SQL = f"""
SELECT {_EIGHT} FROM employees
WHERE coalesce(employment_type IN ('full_time', 'part_time', 'contract'), false)
"""

CSV_ROUNDTRIP_EMPLOYEES_SQL = f"SELECT {_EIGHT} FROM employees"

ENRICHED_ZORDER_COMPACT_SQL = enrichment.EMPLOYEES_ENRICHED_SQL

_ENRICHED_COLS = (
    "department_id, employee_id, full_name, email, job_title, hire_date, employment_type, manager_id, "
    "tenure_years, base_salary, bonus_pct, effective_date, total_monthly_compensation, department_name, "
    "location, head_count_budget"
)

ENRICHED_CHANGE_FEED_SQL = f"""
WITH v1 AS ({enrichment.EMPLOYEES_ENRICHED_SQL}),
v2 AS ({enrichment.EMPLOYEES_ENRICHED_SQL.replace("FROM employees e", f"FROM ({EMPLOYEES_UPSERT_SQL}) e")}),
changed AS (
  SELECT DISTINCT employee_id FROM (
    (SELECT {_ENRICHED_COLS} FROM v1 EXCEPT ALL SELECT {_ENRICHED_COLS} FROM v2)
    UNION ALL
    (SELECT {_ENRICHED_COLS} FROM v2 EXCEPT ALL SELECT {_ENRICHED_COLS} FROM v1)) d)
SELECT CASE WHEN employee_id IN (SELECT employee_id FROM v2) THEN 'update_preimage' ELSE 'delete' END
         AS change_type, {_ENRICHED_COLS}
FROM v1 WHERE employee_id IN (SELECT employee_id FROM changed)
UNION ALL
SELECT CASE WHEN employee_id IN (SELECT employee_id FROM v1) THEN 'update_postimage' ELSE 'insert' END,
       {_ENRICHED_COLS}
FROM v2 WHERE employee_id IN (SELECT employee_id FROM changed)
"""


def land_policies(lh: Lakehouse, group_members: DataFrame, entitlements: DataFrame) -> None:
    """Land the access lists and create the policy functions over them in the silver database."""
    lh.commit(group_members, "access", "group_members", "WRITE", source=input_fingerprint(group_members))
    lh.commit(entitlements, "access", "row_entitlements", "WRITE", source=input_fingerprint(entitlements))
    lh.create_database("silver")
    register_policy_functions(
        lh.spark, lh.database("silver"), lh.qualified("access", "group_members"), lh.qualified("access", "row_entitlements")
    )


def policy_sql(lh: Lakehouse, name: str, reader: str, mask: bool, own_departments: bool) -> str:
    """What ``reader`` (a SQL expression) may see of a silver table, as a query over ``{rows}``."""
    fn, members = lh.database("silver"), lh.qualified("access", "group_members")
    sees, admin = member_sql(members, reader, PII_GROUP), member_sql(members, reader, ADMIN_GROUP)
    columns = [
        f"{fn}.mask_pii_string({c}, {sees}) AS {c}" if mask and c in PII_COLUMNS else c
        for c in lh.read("silver", name).columns
    ]
    where = f" WHERE {fn}.dept_row_filter(department_id, {reader}, {admin})" if own_departments else ""
    return f"SELECT {', '.join(columns)} FROM {{rows}}{where}"


def read_as(lh: Lakehouse, name: str, reader: str | None, mask: bool = False, own_departments: bool = False) -> DataFrame:
    """A silver table as a named reader sees it; ``None`` is a reader without any rights."""
    literal = "CAST(NULL AS STRING)" if reader is None else "'" + reader.replace("\\", "\\\\").replace("'", "\\'") + "'"
    query = policy_sql(lh, name, literal, mask, own_departments)
    return lh.spark.sql(query.format(rows=lh.all_rows("silver", name)))


def guard_silver(lh: Lakehouse) -> None:
    """Apply the policies to every catalog read of the silver tables, for whoever reads (the session's current user).

    silver.employees masks names and e-mails, silver.employees_enriched shows
    the reader's departments; the view silver.employees_enriched_secured does both.
    """
    reader = "current_user()"
    lh.guard("silver", "employees", policy_sql(lh, "employees", reader, mask=True, own_departments=False))
    both = policy_sql(lh, "employees_enriched", reader, mask=True, own_departments=True)
    lh.guard("silver", "employees_enriched", policy_sql(lh, "employees_enriched", reader, mask=False, own_departments=True))
    lh.publish_view("silver", "employees_enriched_secured", both.format(rows=lh.all_rows("silver", "employees_enriched")))
