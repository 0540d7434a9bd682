"""Reports over the type 2 employee history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.columns import utc_date
from paystrata.operators.latest import latest_per_key


def employee_history_report(history: DataFrame) -> DataFrame:
    """The history ordered by employee, then validity start."""
    return history.orderBy("employee_id", "effective_start_date")


def scd2_integrity_check(history: DataFrame) -> DataFrame:
    """Employees with other than one current row, or rows whose interval or flag is wrong."""
    bad = (F.col("effective_end_date") < F.col("effective_start_date")) | (
        F.coalesce(F.col("is_current"), F.lit(False)) != F.col("effective_end_date").isNull()
    )
    per_key = history.groupBy("employee_id").agg(
        F.sum(F.when(F.col("is_current"), 1).otherwise(0)).cast("bigint").alias("current_rows"),
        F.sum(F.when(F.coalesce(bad, F.lit(False)), 1).otherwise(0)).cast("bigint").alias("bad_rows"),
    )
    return per_key.filter((F.col("current_rows") != 1) | (F.col("bad_rows") > 0))


def headcount_as_of_dates(history: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Distinct employees per department valid on each date (start <= d < end).

    The dates are attached to every row with an ``explode`` of a literal
    array, so all dates are answered in one scan of the history.
    """
    day = F.col("as_of_date")
    valid = (F.col("effective_start_date") <= day) & (
        F.col("effective_end_date").isNull() | (day < F.col("effective_end_date"))
    )
    return (
        history.select(
            "employee_id",
            "department_id",
            "effective_start_date",
            "effective_end_date",
            F.explode(F.array(*[F.lit(d).cast("date") for d in dates])).alias("as_of_date"),
        )
        .filter(valid)
        .groupBy("as_of_date", "department_id")
        .agg(F.countDistinct("employee_id").alias("headcount"))
    )


def title_change_counts(history: DataFrame) -> DataFrame:
    """Moves between consecutive titles of each employee, counted per (from, to) pair.

    Rows of an employee are ordered by validity start, closed rows before
    current ones, then title (NULL first); a move is a pair of neighbours
    whose titles differ (NULLs equal).
    """
    order = Window.partitionBy("employee_id").orderBy(
        "effective_start_date", F.col("is_current").asc_nulls_first(), F.col("job_title").asc_nulls_first()
    )
    steps = history.select(
        "employee_id",
        F.lag("job_title").over(order).alias("from_title"),
        F.col("job_title").alias("to_title"),
        F.row_number().over(order).alias("_pos"),
    )
    moves = steps.filter((F.col("_pos") > 1) & ~F.col("from_title").eqNullSafe(F.col("to_title")))
    return moves.groupBy("from_title", "to_title").agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("employee_id").alias("employees")
    )


def turnover_by_month(history: DataFrame, seed_date: str) -> DataFrame:
    """Hires and closed history rows per department and month, each employee counted once.

    A hire is an employee whose history begins after ``seed_date``; successors
    after a title change are none.
    """
    first = history.groupBy("employee_id").agg(F.min("effective_start_date").alias("effective_start_date"))
    first = first.filter(F.col("effective_start_date") > F.lit(seed_date).cast("date"))
    hired = history.join(first, ["employee_id", "effective_start_date"]).select(
        "department_id", "employee_id", F.col("effective_start_date").alias("day"), F.lit(True).alias("hire")
    )
    closed = history.filter(F.col("effective_end_date").isNotNull()).select(
        "department_id", "employee_id", F.col("effective_end_date").alias("day"), F.lit(False).alias("hire")
    )
    events = hired.unionByName(closed).select(
        "department_id", F.trunc("day", "MM").alias("turnover_month"), "employee_id", "hire"
    )
    return events.distinct().groupBy("department_id", "turnover_month").agg(
        F.count_if("hire").alias("hires"), F.count_if(~F.col("hire")).alias("closings")
    )


def positions_by_time(history: DataFrame) -> DataFrame:
    """``employee_id``, ``job_title`` and ``department_id`` for spans of days that never overlap.

    Where several history rows hold at once, the latest start wins, then the
    latest hire date, the first title and the first department. ``span_end``
    is exclusive and NULL for the present; days without a valid row have no span.
    """
    starts = history.select("employee_id", F.col("effective_start_date").alias("span_start"))
    ends = history.select("employee_id", F.col("effective_end_date").alias("span_start"))
    edges = starts.unionByName(ends).dropna().distinct()
    by_day = Window.partitionBy("employee_id").orderBy("span_start")
    spans = edges.withColumn("span_end", F.lead("span_start").over(by_day))
    start, end = F.col("effective_start_date"), F.col("effective_end_date")
    valid = spans.join(history, "employee_id").filter(
        (start <= F.col("span_start")) & (end.isNull() | (end > F.col("span_start")))
    )
    order = [
        start.desc(),
        F.col("hire_date").desc_nulls_last(),
        F.col("job_title").asc_nulls_last(),
        F.col("department_id").asc_nulls_last(),
    ]
    return latest_per_key(valid, ["employee_id", "span_start"], order).select(
        "employee_id", "span_start", "span_end", "job_title", "department_id"
    )


def salary_events_with_history(events: DataFrame, history: DataFrame) -> DataFrame:
    """Every landed salary change with the title and department its employee had on the day it took effect.

    ``events`` are typed. The history is first cut into spans that do not
    overlap, so an event meets one span at most and no later choice is needed.
    """
    spans = positions_by_time(history).withColumnRenamed("employee_id", "_id")
    day = utc_date("effective_date")
    held = (
        (F.col("employee_id") == F.col("_id"))
        & (day >= F.col("span_start"))
        & (F.col("span_end").isNull() | (day < F.col("span_end")))
    )
    return events.join(spans, held, "left").select(
        "landing_file", "line_no", "salary_id", "employee_id", "effective_date", "base_salary", "job_title", "department_id"
    )


_EIGHT = "employee_id, full_name, email, department_id, job_title, hire_date, employment_type, manager_id"

# Reference SQL of the seed on 2026-07-01 over a table named employees.
SCD2_SEED_SQL = f"""
SELECT {_EIGHT}, true AS is_current, DATE '2026-07-01' AS effective_start_date,
       CAST(NULL AS DATE) AS effective_end_date
FROM employees
"""

# Reference SQL of the merge on 2026-10-01 of employees_updates into that seed.
SCD2_APPLY_UPDATES_SQL = f"""
WITH seed AS ({SCD2_SEED_SQL}),
w AS (
  SELECT {_EIGHT} FROM (
    SELECT u.*, row_number() OVER (PARTITION BY employee_id
                                   ORDER BY landed_at DESC, landing_file DESC, line_no DESC) AS rn
    FROM employees_updates u WHERE employee_id IS NOT NULL) t WHERE rn = 1),
h AS (
  SELECT s.*, coalesce(s.is_current AND w.job_title IS NOT NULL AND s.job_title IS NOT NULL
                       AND s.job_title <> w.job_title, false) AS closes
  FROM seed s LEFT JOIN w ON s.employee_id = w.employee_id)
SELECT employee_id, full_name, email, department_id, job_title, hire_date, employment_type, manager_id,
       CASE WHEN closes THEN false ELSE is_current END AS is_current, effective_start_date,
       CASE WHEN closes THEN DATE '2026-10-01' ELSE effective_end_date END AS effective_end_date
FROM h
UNION ALL
SELECT {_EIGHT}, true, DATE '2026-10-01', CAST(NULL AS DATE)
FROM w
WHERE employee_id IN (SELECT employee_id FROM h WHERE closes)
   OR employee_id NOT IN (SELECT employee_id FROM seed)
"""

EMPLOYEE_HISTORY_REPORT_SQL = f"SELECT * FROM ({SCD2_APPLY_UPDATES_SQL}) x ORDER BY employee_id, effective_start_date"

SCD2_INTEGRITY_CHECK_SQL = f"""
SELECT employee_id,
       CAST(sum(CASE WHEN is_current THEN 1 ELSE 0 END) AS BIGINT) AS current_rows,
       CAST(sum(CASE WHEN effective_end_date < effective_start_date
                      OR is_current <> (effective_end_date IS NULL) THEN 1 ELSE 0 END) AS BIGINT) AS bad_rows
FROM ({SCD2_APPLY_UPDATES_SQL}) h
GROUP BY employee_id
HAVING sum(CASE WHEN is_current THEN 1 ELSE 0 END) <> 1
    OR sum(CASE WHEN effective_end_date < effective_start_date
                 OR is_current <> (effective_end_date IS NULL) THEN 1 ELSE 0 END) > 0
"""

HEADCOUNT_AS_OF_DATE_SQL = f"""
SELECT d.as_of_date, h.department_id, count(DISTINCT h.employee_id) AS headcount
FROM ({SCD2_APPLY_UPDATES_SQL}) h,
     (VALUES (DATE '2026-07-01'), (DATE '2026-10-01')) d(as_of_date)
WHERE h.effective_start_date <= d.as_of_date
  AND (h.effective_end_date IS NULL OR d.as_of_date < h.effective_end_date)
GROUP BY d.as_of_date, h.department_id
"""
