"""Gold reports over the enriched employee table.

Every report aggregates with Spark's partial/final hash aggregation, so a
department holding a large share of all rows is combined inside each map
task before anything is shuffled. Joins against the department master use
a broadcast of that bounded table; joins against aggregates of the enriched
table are left to adaptive execution, which broadcasts a side only after
measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.columns import rounded_mean
from paystrata.operators.latest import top_k_with_ties
from paystrata.operators.lineage import cut_lineage
from paystrata.plans.enrichment import EMPLOYEES_ENRICHED_SQL


def sql_rounded_mean(total: str, count: str) -> str:
    """SQL text of the exact half-up mean to cents, for the reference queries."""
    cents = f"CAST(abs({total}) * 100 AS HUGEINT)"
    units = f"sign({total}) * ((2 * {cents} + {count}) // (2 * {count}))"
    return (
        f"CASE WHEN {count} > 0 THEN CAST(CAST({units} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))"
        f" AS DECIMAL(38,2)) END"
    )


def dept_payroll_summary(enriched: DataFrame) -> DataFrame:
    """Headcount, total and mean monthly pay per department name and location.

    Groups by name and location as written (NULL a group of its own), so two
    department ids with the same name and site share a row and unknown
    departments form the NULL/NULL row.
    """
    agg = enriched.groupBy("department_name", "location").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.sum("total_monthly_compensation").cast("decimal(38,2)").alias("total_payroll"),
        F.count("total_monthly_compensation").alias("_paid"),
    )
    return agg.select(
        "department_name",
        "location",
        "employee_count",
        "total_payroll",
        rounded_mean("total_payroll", "_paid").alias("avg_compensation"),
    )


def order_by_payroll(summary: DataFrame) -> DataFrame:
    """The payroll report as published: largest total payroll first."""
    return summary.orderBy(F.col("total_payroll").desc_nulls_last())


def headcount_vs_budget(departments: DataFrame, enriched: DataFrame) -> DataFrame:
    """Every department with its enriched headcount (0 if none) and the gap to budget.

    Enriched rows are counted per department id before the join, so the join
    sees one row per id instead of every employee row.
    """
    counts = (
        enriched.filter(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = departments.select(
        "department_id", "department_name", "location", "head_count_budget"
    ).join(counts, "department_id", "left")
    actual = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select(
        "department_id",
        "department_name",
        "location",
        "head_count_budget",
        actual.alias("actual_headcount"),
        (actual - F.col("head_count_budget").cast("bigint")).alias("over_under_budget"),
    )


def budget_status(headcount: DataFrame) -> DataFrame:
    """Label departments OVER BUDGET (gap above 0) or WITHIN BUDGET, largest overrun first."""
    return headcount.withColumn(
        "budget_status",
        F.when(F.col("over_under_budget") > 0, "OVER BUDGET").otherwise("WITHIN BUDGET"),
    ).orderBy(F.col("over_under_budget").desc_nulls_last())


def payroll_by_currency(enriched_with_currency: DataFrame) -> DataFrame:
    """Total payroll per department id and pay currency as written; nothing converted."""
    return enriched_with_currency.groupBy("department_id", "currency").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.sum("total_monthly_compensation").cast("decimal(38,2)").alias("total_payroll"),
    )


def headcount_by_employment_type(enriched: DataFrame) -> DataFrame:
    """Paid employee rows per department id and employment type as written."""
    return enriched.groupBy("department_id", "employment_type").agg(
        F.count(F.lit(1)).alias("headcount")
    )


def location_budget_rollup(headcount: DataFrame) -> DataFrame:
    """Departments, budget and headcount per location plus one grand-total row.

    A single ``rollup`` pass; ``grouping`` tells the total row apart from the
    group of departments whose location is NULL.
    """
    return headcount.rollup("location").agg(
        F.grouping("location").alias("_g"),
        F.count(F.lit(1)).alias("departments"),
        F.sum(F.col("head_count_budget").cast("bigint")).alias("total_budget"),
        F.sum("actual_headcount").cast("bigint").alias("actual_headcount"),
    ).select(
        "location",
        (F.col("_g") == 1).alias("is_total"),
        "departments",
        "total_budget",
        "actual_headcount",
    )


def tenure_band(tenure: str = "tenure_years"):
    t = F.col(tenure)
    return (
        F.when(t.isNull(), "unknown")
        .when(t < 0, "future")
        .when(t < 1, "0-1")
        .when(t < 3, "1-3")
        .when(t < 5, "3-5")
        .when(t < 10, "5-10")
        .when(t < 20, "10-20")
        .otherwise("20+")
    )


def tenure_band_distribution(enriched: DataFrame) -> DataFrame:
    """Headcount and exact mean pay per department id and tenure band."""
    agg = (
        enriched.withColumn("tenure_band", tenure_band())
        .groupBy("department_id", "tenure_band")
        .agg(
            F.count(F.lit(1)).alias("headcount"),
            F.sum("total_monthly_compensation").alias("_total"),
            F.count("total_monthly_compensation").alias("_paid"),
        )
    )
    return agg.select(
        "department_id", "tenure_band", "headcount", rounded_mean("_total", "_paid").alias("avg_compensation")
    )


def top_paid_per_department(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-paid rows of each department id, ties kept."""
    paid = enriched.filter(F.col("total_monthly_compensation").isNotNull()).select(
        "department_id", "employee_id", "full_name", "total_monthly_compensation"
    )
    ranked = top_k_with_ties(
        paid, ["department_id"], [F.col("total_monthly_compensation").desc()], k, rank_name="pay_rank"
    )
    return ranked.withColumn("pay_rank", F.col("pay_rank").cast("int"))


def compensation_vs_department_avg(enriched: DataFrame) -> DataFrame:
    """Each enriched row's pay beside its department's exact mean pay.

    The means are one row per department id, joined back null-safely so the
    NULL department compares with its own mean. The three needed columns are
    written once, so the enrichment (and its salary shuffle) runs once for
    both the means and the rows. A window over the department would instead
    put a whole department, however large, into one task.
    """
    enriched = cut_lineage(
        enriched.select("employee_id", "department_id", "total_monthly_compensation"), "department-pay"
    )
    means = (
        enriched.groupBy("department_id")
        .agg(
            F.sum("total_monthly_compensation").alias("_total"),
            F.count("total_monthly_compensation").alias("_paid"),
        )
        .select(F.col("department_id").alias("_dept"), rounded_mean("_total", "_paid").alias("dept_avg"))
    )
    joined = enriched.join(means, enriched["department_id"].eqNullSafe(means["_dept"]), "left")
    return joined.select(
        "employee_id",
        "department_id",
        "total_monthly_compensation",
        "dept_avg",
        (F.col("total_monthly_compensation") - F.col("dept_avg")).cast("decimal(38,2)").alias("diff_from_avg"),
    )


def hires_by_month(employees: DataFrame) -> DataFrame:
    """Distinct employee ids hired per department id and calendar month."""
    return (
        employees.select("department_id", F.trunc("hire_date", "month").alias("hire_month"), "employee_id")
        .groupBy("department_id", "hire_month")
        .agg(F.countDistinct("employee_id").alias("hires"))
    )


_ENRICHED = f"WITH enriched AS ({EMPLOYEES_ENRICHED_SQL})"

DEPT_PAYROLL_SUMMARY_SQL = f"""{_ENRICHED}
SELECT department_name, location, count(*) AS employee_count,
       CAST(sum(total_monthly_compensation) AS DECIMAL(38,2)) AS total_payroll,
       {sql_rounded_mean("sum(total_monthly_compensation)", "count(total_monthly_compensation)")}
         AS avg_compensation
FROM enriched GROUP BY department_name, location
"""

HEADCOUNT_VS_BUDGET_SQL = f"""{_ENRICHED}
SELECT d.department_id, d.department_name, d.location, d.head_count_budget,
       count(e.employee_id) AS actual_headcount,
       count(e.employee_id) - d.head_count_budget AS over_under_budget
FROM departments d LEFT JOIN enriched e ON d.department_id = e.department_id
GROUP BY d.department_id, d.department_name, d.location, d.head_count_budget
"""

BUDGET_STATUS_SQL = f"""
SELECT *, CASE WHEN over_under_budget > 0 THEN 'OVER BUDGET' ELSE 'WITHIN BUDGET' END AS budget_status
FROM ({HEADCOUNT_VS_BUDGET_SQL}) h
ORDER BY over_under_budget DESC NULLS LAST
"""

PAYROLL_BY_CURRENCY_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY employee_id
                                   ORDER BY effective_date DESC NULLS LAST, salary_id DESC) AS rn
    FROM salaries s WHERE employee_id IS NOT NULL) t WHERE rn = 1)
SELECT e.department_id, l.currency, count(*) AS employee_count,
       CAST(sum(round(l.base_salary + l.base_salary * l.bonus_pct, 2)) AS DECIMAL(38,2)) AS total_payroll
FROM employees e JOIN latest l ON e.employee_id = l.employee_id
GROUP BY e.department_id, l.currency
"""

HEADCOUNT_BY_EMPLOYMENT_TYPE_SQL = f"""{_ENRICHED}
SELECT department_id, employment_type, count(*) AS headcount
FROM enriched GROUP BY department_id, employment_type
"""

LOCATION_BUDGET_ROLLUP_SQL = f"""
WITH h AS ({HEADCOUNT_VS_BUDGET_SQL})
SELECT location, false AS is_total, count(*) AS departments,
       CAST(sum(head_count_budget) AS BIGINT) AS total_budget,
       CAST(sum(actual_headcount) AS BIGINT) AS actual_headcount
FROM h GROUP BY location
UNION ALL
SELECT NULL, true, count(*), CAST(sum(head_count_budget) AS BIGINT), CAST(sum(actual_headcount) AS BIGINT) FROM h
"""

TENURE_BAND_DISTRIBUTION_SQL = f"""{_ENRICHED}
SELECT department_id, tenure_band, count(*) AS headcount,
       {sql_rounded_mean("sum(total_monthly_compensation)", "count(total_monthly_compensation)")}
         AS avg_compensation
FROM (SELECT *, CASE WHEN tenure_years IS NULL THEN 'unknown' WHEN tenure_years < 0 THEN 'future'
                     WHEN tenure_years < 1 THEN '0-1' WHEN tenure_years < 3 THEN '1-3'
                     WHEN tenure_years < 5 THEN '3-5' WHEN tenure_years < 10 THEN '5-10'
                     WHEN tenure_years < 20 THEN '10-20' ELSE '20+' END AS tenure_band
      FROM enriched) b
GROUP BY department_id, tenure_band
"""

TOP_PAID_PER_DEPARTMENT_SQL = f"""{_ENRICHED}
SELECT * FROM (
  SELECT department_id, employee_id, full_name, total_monthly_compensation,
         CAST(rank() OVER (PARTITION BY department_id ORDER BY total_monthly_compensation DESC) AS INTEGER)
           AS pay_rank
  FROM enriched WHERE total_monthly_compensation IS NOT NULL) r
WHERE pay_rank <= 5
"""

COMPENSATION_VS_DEPARTMENT_AVG_SQL = f"""{_ENRICHED},
means AS (
  SELECT department_id,
         {sql_rounded_mean("sum(total_monthly_compensation)", "count(total_monthly_compensation)")} AS dept_avg
  FROM enriched GROUP BY department_id)
SELECT e.employee_id, e.department_id, e.total_monthly_compensation, m.dept_avg,
       CAST(e.total_monthly_compensation - m.dept_avg AS DECIMAL(38,2)) AS diff_from_avg
FROM enriched e LEFT JOIN means m ON e.department_id IS NOT DISTINCT FROM m.department_id
"""

HIRES_BY_MONTH_SQL = """
SELECT department_id, CAST(date_trunc('month', hire_date) AS DATE) AS hire_month,
       count(DISTINCT employee_id) AS hires
FROM employees GROUP BY department_id, CAST(date_trunc('month', hire_date) AS DATE)
"""
