"""Pay over time: monthly payroll cost, back pay, and landed salary changes that take effect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.columns import date_lit, total_compensation, utc_date
from paystrata.operators.latest import latest_per_key
from paystrata.plans.audits import _EVENT_TS
from paystrata.plans.enrichment import EMPLOYEES_ENRICHED_SQL
from paystrata.streaming.jobs import typed_salary_events

DAY_MICROS = 86_400_000_000


def first_lines(events: DataFrame) -> DataFrame:
    """The first line of every salary id by arrival, file and line; lines without an id are all kept."""
    order = [F.col(c).asc() for c in ("landed_at", "landing_file", "line_no")]
    known = latest_per_key(events.filter(F.col("salary_id").isNotNull()), ["salary_id"], order)
    return known.unionByName(events.filter(F.col("salary_id").isNull()))


def pay_day_from(micros: Column) -> Column:
    """The first day of a month that begins at or after a time given in microseconds (UTC)."""
    day = F.date_from_unix_date(F.floor(micros / DAY_MICROS).cast("int"))
    month = F.trunc(day, "MM")
    return F.when(F.unix_date(month).cast("long") * DAY_MICROS == micros, month).otherwise(F.add_months(month, 1))


def effective_salary_events(events: DataFrame, apply_date: str) -> DataFrame:
    """Each employee's newest landed salary change in effect on ``apply_date``, in the types of the pay tables.

    Re-sent lines do not count, nor do changes whose amounts are unreadable or
    too large for the table.
    """
    typed = typed_salary_events(first_lines(events)).select(
        "employee_id",
        utc_date("effective_date").alias("effective_date"),
        F.col("base_salary").try_cast("decimal(12,2)").alias("base_salary"),
        F.col("bonus_pct").try_cast("decimal(5,4)").alias("bonus_pct"),
        "landed_at",
        "landing_file",
        "line_no",
    )
    usable = typed.filter(F.col("effective_date") <= date_lit(apply_date)).dropna(
        subset=["employee_id", "base_salary", "bonus_pct"]
    )
    order = [F.col(c).desc() for c in ("effective_date", "landed_at", "landing_file", "line_no")]
    newest = latest_per_key(usable, ["employee_id"], order)
    return newest.select("employee_id", "base_salary", "bonus_pct", "effective_date")


def payroll_cost_by_month(employees: DataFrame, salaries: DataFrame, until: str) -> DataFrame:
    """Paid employees and payroll of every department on the first of every month up to ``until``.

    A salary record matters from the first month it is in force, so each one
    adds only its difference to the previous record there; running totals per
    department then give all months. No row is made for an employee and month.
    """
    last = date_lit(until)
    home = employees.groupBy("employee_id").agg(F.min("department_id").alias("department_id"))
    records = salaries.select(
        "employee_id",
        pay_day_from(F.unix_date("effective_date").cast("long") * DAY_MICROS).alias("pay_month"),
        "effective_date",
        "salary_id",
        total_compensation().alias("pay"),
    ).filter(F.col("employee_id").isNotNull() & (F.col("pay_month") <= last))
    newest = [F.col("effective_date").desc(), F.col("salary_id").desc()]
    steps = latest_per_key(records, ["employee_id", "pay_month"], newest)
    per_employee = Window.partitionBy("employee_id").orderBy("pay_month")
    before, nothing = F.lag("pay").over(per_employee), F.lit(0)
    steps = steps.select(
        "employee_id",
        "pay_month",
        F.when(F.row_number().over(per_employee) == 1, 1).otherwise(0).alias("people"),
        (F.col("pay").isNotNull().cast("int") - before.isNotNull().cast("int")).alias("known"),
        (F.coalesce("pay", nothing) - F.coalesce(before, nothing)).alias("pay"),
    )
    totals = steps.join(home, "employee_id").groupBy("department_id", "pay_month").agg(
        *[F.sum(c).alias(c) for c in ("people", "known", "pay")]
    )
    so_far = Window.partitionBy("department_id").orderBy("pay_month")
    spans = totals.select(
        "department_id",
        "pay_month",
        F.coalesce(F.add_months(F.lead("pay_month").over(so_far), -1), F.trunc(last, "MM")).alias("_to"),
        *[F.sum(c).over(so_far).alias(c) for c in ("people", "known", "pay")],
    )
    return spans.select(
        "department_id",
        F.explode(F.sequence("pay_month", "_to", F.expr("INTERVAL 1 MONTH"))).alias("pay_month"),
        F.col("people").cast("bigint").alias("paid_employees"),
        F.when(F.col("known") > 0, F.col("pay")).cast("decimal(38,2)").alias("payroll"),
    )


def pay_records(salaries: DataFrame, events: DataFrame) -> DataFrame:
    """Salary records and landed salary changes together, as ``employee_id``, ``_from``, ``landed_at`` and ``record``.

    ``_from`` is the time in microseconds from which a record is in force. Of an
    employee's records, the greatest ``record`` in force counts; ``landed_at`` is
    NULL for records that were always known. Lines without an id, a date or a
    readable base salary are left out, and so are re-sent lines.
    """
    arrival = [F.col("landed_at"), F.col("landing_file"), F.col("line_no")]
    none = [F.lit(None).cast(t).alias(n) for t, n in (("timestamp", "landed_at"), ("string", "landing_file"), ("int", "line_no"))]
    old = salaries.select(
        "employee_id", (F.unix_date("effective_date").cast("long") * DAY_MICROS).alias("_from"),
        F.lit(0).alias("_event"), *none, "salary_id", F.col("base_salary").cast("decimal(20,2)").alias("base"),
    )
    landed = typed_salary_events(first_lines(events)).select(
        "employee_id", F.unix_micros("effective_date").alias("_from"),
        F.lit(1).alias("_event"), *arrival, "salary_id", F.col("base_salary").try_cast("decimal(20,2)").alias("base"),
    )
    return old.unionByName(landed).dropna(subset=["employee_id", "_from", "base"]).select(
        "employee_id", "_from", "landed_at", F.struct("_from", "_event", *arrival, "salary_id", "base").alias("record")
    )


def retroactive_pay_due(salaries: DataFrame, events: DataFrame, until: str) -> DataFrame:
    """Back pay of every employee whose salary changes landed after the pay days they apply to.

    Pay days are the first of every month up to ``until``. A record is due from
    the first pay day it is in force, and paid from the first one by which it
    is also known. Both are the greatest record so far in pay-day order, so one
    pass over each employee's few distinct pay days gives every difference.
    """
    last = date_lit(until)
    dated = pay_records(salaries, events).select(
        "employee_id",
        pay_day_from(F.col("_from")).alias("due_from"),
        pay_day_from(F.unix_micros("landed_at")).alias("known_from"),
        "record",
    ).withColumn("paid_from", F.greatest("due_from", "known_from"))
    days = (
        dated.withColumn("day", F.explode(F.array_distinct(F.array("due_from", "paid_from"))))
        .filter(F.col("day") <= last)
        .groupBy("employee_id", "day")
        .agg(
            F.max(F.when(F.col("day") == F.col("due_from"), F.col("record"))).alias("due"),
            F.max(F.when(F.col("day") == F.col("paid_from"), F.col("record"))).alias("paid"),
        )
    )
    so_far = Window.partitionBy("employee_id").orderBy("day")
    next_day = F.coalesce(F.lead("day").over(so_far), F.add_months(F.trunc(last, "MM"), 1))
    spans = days.select(
        "employee_id",
        F.months_between(next_day, "day").cast("long").alias("pay_days"),
        (F.max("due").over(so_far)["base"] - F.max("paid").over(so_far)["base"]).alias("owed"),
    )
    return spans.filter("owed <> 0").groupBy("employee_id").agg(
        F.sum("pay_days").alias("pay_days"), F.sum(F.col("owed") * F.col("pay_days")).cast("decimal(38,2)").alias("back_pay")
    )


def _number_sql(column: str) -> str:
    plain = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
    return f"CASE WHEN regexp_full_match(trim({column}), {plain}) THEN CAST(trim({column}) AS DECIMAL(30,8)) END"


# First lines of salary_events, typed.
_FIRST_EVENTS_SQL = f"""
SELECT salary_id, employee_id, {_number_sql("base_salary")} AS base_salary, {_number_sql("bonus_pct")} AS bonus_pct,
       {_EVENT_TS} AS ts, landing_file, line_no, CAST(landed_at AS TIMESTAMP) AS landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY salary_id ORDER BY landed_at, landing_file, line_no) AS first_line
      FROM salary_events) f
WHERE first_line = 1 OR salary_id IS NULL
"""

# Reference SQL of the merge on 2026-10-01.
ENRICHED_SALARY_MERGE_SQL = f"""
WITH newest AS (
  SELECT * FROM (
    SELECT employee_id, CAST(ts AS DATE) AS day, CAST(round(base_salary, 2) AS DECIMAL(12,2)) AS base,
           CAST(round(bonus_pct, 4) AS DECIMAL(5,4)) AS bonus,
           row_number() OVER (PARTITION BY employee_id
                              ORDER BY CAST(ts AS DATE) DESC, landed_at DESC, landing_file DESC, line_no DESC) AS rn
    FROM ({_FIRST_EVENTS_SQL}) e
    WHERE employee_id IS NOT NULL AND CAST(ts AS DATE) <= DATE '2026-10-01'
      AND abs(round(base_salary, 2)) < 10000000000 AND abs(round(bonus_pct, 4)) < 10) t WHERE rn = 1),
enriched AS ({EMPLOYEES_ENRICHED_SQL}),
merged AS (
  SELECT e.*, n.base, n.bonus, n.day,
         n.day IS NOT NULL AND (e.effective_date IS NULL OR e.effective_date < n.day) AS newer
  FROM enriched e LEFT JOIN newest n ON e.employee_id = n.employee_id)
SELECT department_id, employee_id, full_name, email, job_title, hire_date, employment_type, manager_id, tenure_years,
       CASE WHEN newer THEN base ELSE base_salary END AS base_salary,
       CASE WHEN newer THEN bonus ELSE bonus_pct END AS bonus_pct,
       CASE WHEN newer THEN day ELSE effective_date END AS effective_date,
       CASE WHEN newer THEN CAST(round(base + base * bonus, 2) AS DECIMAL(18,2)) ELSE total_monthly_compensation END
         AS total_monthly_compensation,
       department_name, location, head_count_budget
FROM merged
"""

PAYROLL_COST_BY_MONTH_SQL = """
WITH months AS (
  SELECT CAST(unnest(generate_series(DATE '1900-01-01', DATE '2026-07-01', INTERVAL 1 MONTH)) AS DATE) AS pay_month),
home AS (SELECT employee_id, min(department_id) AS department_id FROM employees GROUP BY employee_id),
in_force AS (
  SELECT m.pay_month, s.employee_id,
         arg_max({'pay': CAST(round(s.base_salary + s.base_salary * s.bonus_pct, 2) AS DECIMAL(18,2))},
                 (s.effective_date, s.salary_id)).pay AS pay
  FROM months m JOIN salaries s ON s.effective_date <= m.pay_month
  GROUP BY m.pay_month, s.employee_id)
SELECT h.department_id, f.pay_month, count(*) AS paid_employees, CAST(sum(f.pay) AS DECIMAL(38,2)) AS payroll
FROM in_force f JOIN home h ON h.employee_id = f.employee_id
GROUP BY h.department_id, f.pay_month
"""

RETROACTIVE_PAY_DUE_SQL = f"""
WITH pay_days AS (
  SELECT CAST(unnest(generate_series(DATE '1900-01-01', DATE '2026-10-01', INTERVAL 1 MONTH)) AS TIMESTAMP) AS day),
records AS (
  SELECT employee_id, CAST(effective_date AS TIMESTAMP) AS ts, 0 AS event, TIMESTAMP '1900-01-01' AS landed_at,
         '' AS landing_file, 0 AS line_no, salary_id, CAST(base_salary AS DECIMAL(20,2)) AS base
  FROM salaries
  UNION ALL
  SELECT employee_id, ts, 1, landed_at, landing_file, line_no, coalesce(salary_id, 0),
         CAST(round(base_salary, 2) AS DECIMAL(20,2)) FROM ({_FIRST_EVENTS_SQL}) e),
in_force AS (
  SELECT d.day, r.employee_id,
         arg_max(base, (ts, event, landed_at, landing_file, line_no, salary_id)) AS due,
         arg_max(base, (ts, event, landed_at, landing_file, line_no, salary_id))
           FILTER (WHERE event = 0 OR landed_at <= d.day) AS paid
  FROM pay_days d JOIN records r ON r.ts <= d.day
  WHERE r.employee_id IS NOT NULL AND r.base IS NOT NULL
    AND r.employee_id IN (SELECT employee_id FROM salary_events)
  GROUP BY d.day, r.employee_id)
SELECT employee_id, count(*) AS pay_days, CAST(sum(due - paid) AS DECIMAL(38,2)) AS back_pay
FROM in_force WHERE due <> paid GROUP BY employee_id
"""
