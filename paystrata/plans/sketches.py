"""Approximate aggregates for very large exports.

Both estimators are mergeable sketches that Spark builds per map task and
combines after the shuffle, so a department holding a large share of rows
sends one small sketch per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.columns import text_key

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_employees_by_department(employees: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct employee ids per department id (HyperLogLog++)."""
    return employees.groupBy("department_id").agg(
        F.approx_count_distinct("employee_id", rsd=rsd).cast("double").alias("approx_employees")
    )


def approx_salary_quantiles_by_department(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of monthly pay per department id."""
    q = F.percentile_approx(
        F.col("total_monthly_compensation").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        enriched.filter(F.col("total_monthly_compensation").isNotNull())
        .groupBy("department_id")
        .agg(q.alias("_q"))
        .select("department_id", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def top_job_titles(employees: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent job titles, compared without case or surrounding spaces.

    Counts are exact: titles are few compared with rows, so the partial
    aggregation leaves one row per title per task and the final ranking is
    a top-k over those counts; an exact count is within any error bound.
    """
    counts = (
        employees.filter(F.col("job_title").isNotNull())
        .select(text_key("job_title").alias("title_key"))
        .groupBy("title_key")
        .agg(F.count(F.lit(1)).cast("double").alias("approx_count"))
    )
    return counts.orderBy(F.col("approx_count").desc(), F.col("title_key")).limit(k)
