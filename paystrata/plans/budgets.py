"""Headcount against budget over time, as the employee change feed arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.operators.latest import latest_per_key


def headcount_steps(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """By how many people each department's headcount changes at each arrival of changes.

    ``landed_at`` is NULL for the staff list before any change. From an
    employee's first change on, the newest change alone says where they work, so
    each stay in a department adds one person where it begins and takes one away
    where the next begins. Nobody is repeated for every arrival.
    """
    newest = [F.col("landing_file").desc(), F.col("line_no").desc()]
    moves = latest_per_key(updates.where("employee_id IS NOT NULL"), ["employee_id", "landed_at"], newest)
    following = Window.partitionBy("employee_id").orderBy("landed_at")
    moved = moves.select("employee_id", "department_id", "landed_at", F.lead("landed_at").over(following).alias("_until"))
    first = moves.groupBy("employee_id").agg(F.min("landed_at").alias("_until"))
    listed = employees.select("employee_id", "department_id").distinct().join(first, "employee_id", "left")
    stays = moved.unionByName(listed.withColumn("landed_at", F.lit(None).cast("timestamp"))).where("department_id IS NOT NULL")
    begins = stays.select("department_id", "landed_at", F.lit(1).alias("people"))
    ends = stays.where("_until IS NOT NULL").select("department_id", F.col("_until").alias("landed_at"), F.lit(-1).alias("people"))
    return begins.unionByName(ends).groupBy("department_id", "landed_at").agg(F.sum("people").alias("people"))


def overrun_periods(departments: DataFrame, employees: DataFrame, updates: DataFrame) -> DataFrame:
    """When each department's headcount was above its budget, for how long and how far.

    ``over_from`` is NULL for a department over budget before any change landed,
    ``over_until`` for one that is so to the end.
    """
    budgets = departments.where("head_count_budget IS NOT NULL").select("department_id", "head_count_budget")
    known = headcount_steps(employees, updates).join(budgets, "department_id")
    start = budgets.withColumns({"landed_at": F.lit(None).cast("timestamp"), "people": F.lit(0).cast("long")})
    steps = known.unionByName(start).groupBy("department_id", "head_count_budget", "landed_at").agg(F.sum("people").alias("people"))
    in_time = Window.partitionBy("department_id").orderBy(F.col("landed_at").asc_nulls_first())
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    sizes = steps.withColumn("headcount", F.sum("people").over(so_far))
    sizes = sizes.withColumn("over", F.col("headcount") > F.col("head_count_budget"))
    begins = F.col("over") & ~F.lag("over", 1, False).over(in_time)
    runs = sizes.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(so_far))
    return (
        runs.where("run > 0")
        .groupBy("department_id", "head_count_budget", "run")
        .agg(
            # A struct keeps the NULL of the first staff list as the least value.
            F.min(F.when(F.col("over"), F.struct("landed_at")))["landed_at"].alias("over_from"),
            F.min(F.when(~F.col("over"), F.col("landed_at"))).alias("over_until"),
            F.max(F.when(F.col("over"), F.col("headcount"))).alias("peak_headcount"),
        )
        .select("department_id", "head_count_budget", "over_from", "over_until", "peak_headcount")
    )


# Reference SQL: every staff list is built anew.
BUDGET_OVERRUN_PERIODS_SQL = """
WITH lists AS (SELECT 0 AS k, NULL::TIMESTAMPTZ AS t
               UNION ALL SELECT row_number() OVER (ORDER BY landed_at), landed_at FROM (SELECT DISTINCT landed_at FROM employees_updates) x),
newest AS (
  SELECT l.k, u.employee_id, arg_max({'d': u.department_id}, (u.landed_at, u.landing_file, u.line_no)).d AS department_id
  FROM lists l JOIN employees_updates u ON u.landed_at <= l.t WHERE u.employee_id IS NOT NULL GROUP BY ALL),
staff AS (
  SELECT * FROM newest
  UNION ALL
  SELECT l.k, e.employee_id, e.department_id FROM lists l, employees e
  WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.k = l.k AND n.employee_id = e.employee_id)),
sizes AS (
  SELECT d.department_id, d.head_count_budget, l.k, l.t, count(DISTINCT s.employee_id) AS headcount
  FROM lists l CROSS JOIN departments d LEFT JOIN staff s ON s.k = l.k AND s.department_id = d.department_id
  GROUP BY ALL),
over_budget AS (
  SELECT *, k - row_number() OVER (PARTITION BY department_id ORDER BY k) AS run FROM sizes WHERE headcount > head_count_budget)
SELECT o.department_id, o.head_count_budget, arg_min({'t': o.t}, o.k).t AS over_from,
       (SELECT t FROM lists WHERE k = max(o.k) + 1) AS over_until, max(o.headcount) AS peak_headcount
FROM over_budget o GROUP BY o.department_id, o.head_count_budget, o.run
"""
