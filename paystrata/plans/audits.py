"""Data-quality audits of the raw exports and the change feed.

Each audit is a filter, an anti or semi join, or an aggregation. Anti joins
against the salary history first reduce it to distinct employee ids, which
is a partial aggregation: the pooled contractor's share of salary rows
collapses to one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.columns import (
    KNOWN_CURRENCIES,
    department_key,
    employment_type_ok,
    event_timestamp,
    text_key,
    utc_timestamp,
)
from paystrata.operators.latest import latest_per_key
from paystrata.schemas import EMPLOYEE_COLUMNS

def feed_order() -> list:
    """Order in which a change line supersedes earlier ones: latest file, then latest line."""
    return [F.col("landed_at").desc(), F.col("landing_file").desc(), F.col("line_no").desc()]


def employment_type_violations(employees: DataFrame) -> DataFrame:
    """Rows whose employment type is not exactly an allowed value."""
    return employees.filter(~employment_type_ok()).select("employee_id", "employment_type")


def email_conflicts(employees: DataFrame) -> DataFrame:
    """E-mail keys (trimmed, lower-cased) shared by two or more employee ids."""
    pairs = (
        employees.filter(F.col("email").isNotNull())
        .select(text_key("email").alias("email_key"), "employee_id")
        .distinct()
    )
    return (
        pairs.groupBy("email_key")
        .agg(F.count(F.lit(1)).alias("employee_count"), F.sort_array(F.collect_list("employee_id")).alias("employee_ids"))
        .filter(F.col("employee_count") >= 2)
    )


def employees_without_salary(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Distinct employee ids that no salary row carries."""
    paid = salaries.select("employee_id").filter(F.col("employee_id").isNotNull()).distinct()
    return employees.select("employee_id").distinct().join(paid, "employee_id", "left_anti")


def unknown_department_employees(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Rows whose department id is NULL or no exact department id, with a near-match hint."""
    ids = departments.select("department_id").distinct()
    near = departments.select(F.col("department_id").alias("_near")).distinct()
    unmatched = employees.select("employee_id", "department_id").join(ids, "department_id", "left_anti")
    hinted = unmatched.join(near, department_key("department_id") == F.col("_near"), "left")
    reason = (
        F.when(F.col("department_id").isNull(), "missing")
        .when(F.col("_near").isNotNull(), "near_match")
        .otherwise("unknown")
    )
    return hinted.select("employee_id", "department_id", reason.alias("reason"))


def orphan_salaries(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Salary rows whose employee id is NULL or carried by no employee row."""
    known = employees.select("employee_id").distinct()
    return salaries.select("salary_id", "employee_id").join(known, "employee_id", "left_anti").select(
        "salary_id", "employee_id"
    )


def salary_anomalies(salaries: DataFrame, as_of: str = "2026-07-01") -> DataFrame:
    """Salary ids with missing, impossible or suspicious values, checks in a fixed order.

    Copies share a salary id and all values, so rows are checked first and
    only the failing ones are made distinct.
    """
    base, bonus, date, cur = (F.col(c) for c in ("base_salary", "bonus_pct", "effective_date", "currency"))
    checks = [
        ("null_employee", F.col("employee_id").isNull()),
        ("null_base", base.isNull()),
        ("non_positive_base", base <= 0),
        ("bonus_over_one", bonus > 1),
        ("null_bonus", bonus.isNull()),
        ("null_date", date.isNull()),
        ("future_date", date > F.lit(as_of).cast("date")),
        ("bad_currency", cur.isNull() | ~cur.isin(*KNOWN_CURRENCIES)),
    ]
    issues = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return (
        salaries.select("salary_id", issues.alias("issues"))
        .filter(F.size("issues") > 0)
        .distinct()
    )


def duplicate_employee_ids(employees: DataFrame) -> DataFrame:
    """Employee ids on two or more rows, split into exact copies and conflicting rows.

    Copies are counted before the shuffle, so an id that fills much of the
    export sends one row for each distinct record and task.
    """
    distinct_rows = employees.groupBy(*EMPLOYEE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = distinct_rows.groupBy("employee_id").agg(
        F.sum("_copies").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id.filter(F.col("row_count") >= 2).withColumn(
        "kind", F.when(F.col("distinct_rows") == 1, "exact").otherwise("conflicting")
    )


def update_feed_resends(updates: DataFrame) -> DataFrame:
    """Change-feed lines sent two or more times (all eight columns equal, NULLs equal)."""
    arrival = F.struct("landed_at", "landing_file", "line_no")
    return (
        updates.groupBy(*EMPLOYEE_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(arrival).getField("landing_file").alias("first_file"),
            F.max(arrival).getField("landing_file").alias("last_file"),
        )
        .filter(F.col("copies") >= 2)
    )


def latest_update_per_employee(updates: DataFrame) -> DataFrame:
    """The winning change line per non-NULL employee id: latest file, then latest line."""
    return latest_per_key(updates.filter(F.col("employee_id").isNotNull()), ["employee_id"], feed_order())


def new_hires_from_updates(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Ids in the change feed that no employee row has, with their latest line's values."""
    known = employees.select("employee_id").distinct()
    return (
        latest_update_per_employee(updates)
        .join(known, "employee_id", "left_anti")
        .select(*EMPLOYEE_COLUMNS)
    )


def title_changes_from_updates(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Feed lines with a title that no employee row of that known id carries exactly."""
    known = employees.select("employee_id").distinct()
    titles = employees.filter(F.col("job_title").isNotNull()).select("employee_id", "job_title").distinct()
    lines = updates.filter(F.col("employee_id").isNotNull() & F.col("job_title").isNotNull()).select(
        "employee_id", "job_title", "landing_file", "line_no"
    )
    return (
        lines.join(known, "employee_id", "left_semi")
        .join(titles, ["employee_id", "job_title"], "left_anti")
        .select("employee_id", F.col("job_title").alias("new_title"), "landing_file", "line_no")
    )


def manager_span_of_control(employees: DataFrame) -> DataFrame:
    """Direct reports per manager id, and whether that manager is an employee."""
    links = employees.filter(F.col("manager_id").isNotNull()).select("manager_id", "employee_id")
    spans = links.groupBy("manager_id").agg(
        F.countDistinct(F.when(F.col("employee_id") != F.col("manager_id"), F.col("employee_id"))).alias(
            "direct_reports"
        )
    )
    known = employees.select(F.col("employee_id").alias("manager_id")).distinct().withColumn("_known", F.lit(True))
    return spans.join(known, "manager_id", "left").select(
        "manager_id", "direct_reports", F.coalesce("_known", F.lit(False)).alias("manager_known")
    )


def manager_reference_check(employees: DataFrame) -> DataFrame:
    """Distinct links that point at the employee itself or at an id that is no employee."""
    links = employees.filter(F.col("manager_id").isNotNull()).select("employee_id", "manager_id").distinct()
    known = employees.select(F.col("employee_id").alias("_known")).distinct()
    flagged = links.join(known, F.col("manager_id") == F.col("_known"), "left")
    issue = (
        F.when(F.col("manager_id") == F.col("employee_id"), "self")
        .when(F.col("_known").isNull(), "missing")
    )
    return flagged.select("employee_id", "manager_id", issue.alias("issue")).filter(F.col("issue").isNotNull())


def late_salary_events(events: DataFrame) -> DataFrame:
    """Events taking effect more than a day before their file arrived, with the lag in days."""
    ts = event_timestamp("effective_date")
    typed = events.select("salary_id", "employee_id", "landing_file", "line_no", "landed_at", ts.alias("effective_date"))
    lag_seconds = F.unix_timestamp("landed_at") - F.unix_timestamp("effective_date")
    return typed.filter(F.col("effective_date") < F.col("landed_at") - F.expr("INTERVAL 1 DAY")).withColumn(
        "lag_days", F.floor(lag_seconds / 86400).cast("int")
    )


def landing_inventory(updates: DataFrame, events: DataFrame, last_run: str = "2026-08-15 00:00:00") -> DataFrame:
    """Every landed file of both feeds: line count, arrival time and whether the last run took it."""
    def files(df: DataFrame, feed: str) -> DataFrame:
        return df.groupBy("landing_file").agg(
            F.count(F.lit(1)).alias("line_count"), F.min("landed_at").alias("landed_at")
        ).select(F.lit(feed).alias("feed"), "landing_file", "line_count", "landed_at")

    both = files(updates, "employees").unionByName(files(events, "salaries"))
    cutoff = utc_timestamp(last_run)
    return both.withColumn("status", F.when(F.col("landed_at") < cutoff, "ingested").otherwise("pending"))


def salary_as_of_date(employees: DataFrame, salaries: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """For each employee id, the salary row in force on ``as_of`` (NULLs when none)."""
    in_force = latest_per_key(
        salaries.filter(F.col("employee_id").isNotNull() & (F.col("effective_date") <= F.lit(as_of).cast("date"))),
        ["employee_id"],
        [F.col("effective_date").desc(), F.col("salary_id").desc()],
    ).select("employee_id", "salary_id", "base_salary", "bonus_pct", "effective_date")
    return employees.select("employee_id").distinct().join(in_force, "employee_id", "left")


EMPLOYMENT_TYPE_VIOLATIONS_SQL = """
SELECT employee_id, employment_type FROM employees
WHERE NOT coalesce(employment_type IN ('full_time', 'part_time', 'contract'), false)
"""

EMAIL_CONFLICTS_SQL = """
SELECT email_key, count(*) AS employee_count, list_sort(list(employee_id)) AS employee_ids
FROM (SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key, employee_id
      FROM employees WHERE email IS NOT NULL) p
GROUP BY email_key HAVING count(*) >= 2
"""

EMPLOYEES_WITHOUT_SALARY_SQL = """
SELECT DISTINCT employee_id FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM salaries s WHERE s.employee_id = e.employee_id)
"""

UNKNOWN_DEPARTMENT_EMPLOYEES_SQL = """
SELECT e.employee_id, e.department_id,
       CASE WHEN e.department_id IS NULL THEN 'missing'
            WHEN upper(regexp_replace(e.department_id, '^\\s+|\\s+$', '', 'g'))
                 IN (SELECT department_id FROM departments) THEN 'near_match'
            ELSE 'unknown' END AS reason
FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = e.department_id)
"""

ORPHAN_SALARIES_SQL = """
SELECT salary_id, employee_id FROM salaries s
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = s.employee_id)
"""

SALARY_ANOMALIES_SQL = """
SELECT salary_id, issues FROM (
  SELECT DISTINCT salary_id, list_filter([
    CASE WHEN employee_id IS NULL THEN 'null_employee' END,
    CASE WHEN base_salary IS NULL THEN 'null_base' END,
    CASE WHEN base_salary <= 0 THEN 'non_positive_base' END,
    CASE WHEN bonus_pct > 1 THEN 'bonus_over_one' END,
    CASE WHEN bonus_pct IS NULL THEN 'null_bonus' END,
    CASE WHEN effective_date IS NULL THEN 'null_date' END,
    CASE WHEN effective_date > DATE '2026-07-01' THEN 'future_date' END,
    CASE WHEN currency IS NULL OR currency NOT IN ('USD', 'EUR', 'GBP', 'INR') THEN 'bad_currency' END
  ], lambda x: x IS NOT NULL) AS issues
  FROM salaries) t
WHERE len(issues) > 0
"""

DUPLICATE_EMPLOYEE_IDS_SQL = """
SELECT employee_id, sum(c) AS row_count, count(*) AS distinct_rows,
       CASE WHEN count(*) = 1 THEN 'exact' ELSE 'conflicting' END AS kind
FROM (SELECT employee_id, full_name, email, department_id, job_title, hire_date, employment_type,
             manager_id, count(*) AS c
      FROM employees GROUP BY ALL) r
GROUP BY employee_id HAVING sum(c) >= 2
"""

UPDATE_FEED_RESENDS_SQL = """
SELECT employee_id, full_name, email, department_id, job_title, hire_date, employment_type, manager_id,
       count(*) AS copies,
       arg_min(landing_file, (landed_at, landing_file, line_no)) AS first_file,
       arg_max(landing_file, (landed_at, landing_file, line_no)) AS last_file
FROM employees_updates
GROUP BY employee_id, full_name, email, department_id, job_title, hire_date, employment_type, manager_id
HAVING count(*) >= 2
"""

_LATEST_UPDATE = """
SELECT * FROM (
  SELECT u.*, row_number() OVER (PARTITION BY employee_id
                                 ORDER BY landed_at DESC, landing_file DESC, line_no DESC) AS rn
  FROM employees_updates u WHERE employee_id IS NOT NULL) t WHERE rn = 1
"""

NEW_HIRES_FROM_UPDATES_SQL = f"""
SELECT employee_id, full_name, email, department_id, job_title, hire_date, employment_type, manager_id
FROM ({_LATEST_UPDATE}) l
WHERE employee_id NOT IN (SELECT employee_id FROM employees)
"""

TITLE_CHANGES_FROM_UPDATES_SQL = """
SELECT u.employee_id, u.job_title AS new_title, u.landing_file, u.line_no
FROM employees_updates u
WHERE u.employee_id IS NOT NULL AND u.job_title IS NOT NULL
  AND EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = u.employee_id)
  AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = u.employee_id AND e.job_title = u.job_title)
"""

MANAGER_SPAN_OF_CONTROL_SQL = """
SELECT m.manager_id,
       count(DISTINCT CASE WHEN m.employee_id <> m.manager_id THEN m.employee_id END) AS direct_reports,
       bool_or(k.employee_id IS NOT NULL) AS manager_known
FROM employees m
LEFT JOIN (SELECT DISTINCT employee_id FROM employees) k ON k.employee_id = m.manager_id
WHERE m.manager_id IS NOT NULL
GROUP BY m.manager_id
"""

MANAGER_REFERENCE_CHECK_SQL = """
SELECT employee_id, manager_id,
       CASE WHEN manager_id = employee_id THEN 'self' ELSE 'missing' END AS issue
FROM (SELECT DISTINCT employee_id, manager_id FROM employees WHERE manager_id IS NOT NULL) l
WHERE manager_id = employee_id
   OR manager_id NOT IN (SELECT employee_id FROM employees)
"""

_EVENT_TS = """CASE
  WHEN regexp_full_match(trim(effective_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN CAST(try_strptime(trim(effective_date), '%Y-%m-%d') AS TIMESTAMP)
  WHEN regexp_full_match(trim(effective_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN CAST(try_strptime(trim(effective_date), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
END"""

LATE_SALARY_EVENTS_SQL = f"""
SELECT salary_id, employee_id, landing_file, line_no, landed_at, ts AS effective_date,
       CAST(floor((epoch(CAST(landed_at AS TIMESTAMP)) - epoch(ts)) / 86400) AS INTEGER) AS lag_days
FROM (SELECT *, {_EVENT_TS} AS ts FROM salary_events) t
WHERE ts < CAST(landed_at AS TIMESTAMP) - INTERVAL 1 DAY
"""

LANDING_INVENTORY_SQL = """
SELECT feed, landing_file, count(*) AS line_count, min(landed_at) AS landed_at,
       CASE WHEN min(landed_at) < TIMESTAMPTZ '2026-08-15 00:00:00+00' THEN 'ingested' ELSE 'pending' END AS status
FROM (SELECT 'employees' AS feed, landing_file, landed_at FROM employees_updates
      UNION ALL SELECT 'salaries', landing_file, landed_at FROM salary_events) f
GROUP BY feed, landing_file
"""

SALARY_AS_OF_DATE_SQL = """
WITH pick AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, salary_id DESC) AS rn
    FROM salaries s WHERE employee_id IS NOT NULL AND effective_date <= DATE '2026-01-01') t WHERE rn = 1)
SELECT e.employee_id, p.salary_id, p.base_salary, p.bonus_pct, p.effective_date
FROM (SELECT DISTINCT employee_id FROM employees) e LEFT JOIN pick p ON p.employee_id = e.employee_id
"""


def salary_raise_history(salaries: DataFrame) -> DataFrame:
    """Each salary change with the previous base salary of the same employee and the raise in percent.

    Exact copies count once; rows without employee or date are left out.
    Rows are ordered per employee by effective date, then salary id.
    """
    from paystrata.operators.sequence import previous_in_key

    dated = salaries.filter(F.col("employee_id").isNotNull() & F.col("effective_date").isNotNull())
    linked = previous_in_key(
        dated, "employee_id", ["effective_date", "salary_id"], ["base_salary"], drop_copies=True
    ).filter(F.col("has_prev"))
    base, prev = F.col("base_salary"), F.col("prev_base_salary")
    raise_pct = F.when(prev != 0, (base - prev).cast("double") / prev.cast("double") * 100)
    return linked.select(
        "employee_id",
        "salary_id",
        F.col("prev_salary_id").alias("prev_salary_id"),
        "effective_date",
        "prev_base_salary",
        "base_salary",
        raise_pct.alias("raise_pct"),
    )


SALARY_RAISE_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM salaries WHERE employee_id IS NOT NULL AND effective_date IS NOT NULL),
l AS (SELECT employee_id, salary_id, effective_date, base_salary,
             lag(salary_id) OVER w AS prev_salary_id, lag(base_salary) OVER w AS prev_base_salary,
             row_number() OVER w AS pos
      FROM s WINDOW w AS (PARTITION BY employee_id ORDER BY effective_date, salary_id))
SELECT employee_id, salary_id, prev_salary_id, effective_date, prev_base_salary, base_salary,
       CASE WHEN prev_base_salary <> 0
            THEN CAST(base_salary - prev_base_salary AS DOUBLE) / CAST(prev_base_salary AS DOUBLE) * 100 END
         AS raise_pct
FROM l WHERE pos > 1
"""


def stale_salary_records(
    employees: DataFrame, salaries: DataFrame, as_of: str = "2026-07-01", months: int = 18
) -> DataFrame:
    """Paid employees whose current salary took effect more than ``months`` months before ``as_of``.

    The current record is the latest one in force: records that take effect
    after ``as_of`` or have no date are not current pay. ``months_since_change`` counts whole calendar months from the
    effective date to ``as_of`` (a month is complete once its day of month
    is reached again).
    """
    from paystrata.plans.enrichment import latest_salary

    day = F.lit(as_of).cast("date")
    in_force = salaries.filter(F.col("effective_date") <= day)
    current = latest_salary(in_force).join(employees.select("employee_id").distinct(), "employee_id", "left_semi")
    stale = current.filter(F.col("effective_date") < F.add_months(day, -months))
    eff = F.col("effective_date")
    whole_months = (
        (F.year(day) - F.year(eff)) * 12
        + (F.month(day) - F.month(eff))
        - F.when(F.dayofmonth(eff) > F.dayofmonth(day), 1).otherwise(0)
    )
    return stale.select("employee_id", "salary_id", "effective_date", whole_months.cast("int").alias("months_since_change"))


STALE_SALARY_RECORDS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY employee_id
                                   ORDER BY effective_date DESC NULLS LAST, salary_id DESC) AS rn
    FROM salaries s WHERE employee_id IS NOT NULL AND effective_date <= DATE '2026-07-01') t WHERE rn = 1)
SELECT employee_id, salary_id, effective_date,
       CAST(datediff('month', effective_date, DATE '2026-07-01')
            - CASE WHEN day(effective_date) > day(DATE '2026-07-01') THEN 1 ELSE 0 END AS INTEGER)
         AS months_since_change
FROM latest
WHERE employee_id IN (SELECT employee_id FROM employees)
  AND effective_date < DATE '2026-07-01' - INTERVAL 18 MONTH
"""
