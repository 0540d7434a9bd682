"""Payroll of the coming months, from the payroll of the months so far."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.columns import date_lit
from paystrata.plans.pay import payroll_cost_by_month


def payroll_forecast(
    employees: DataFrame, salaries: DataFrame, cutoff: str, months: int = 6, learned_months: int = 6, own_weight: int = 2000
) -> DataFrame:
    """Each department's expected payroll in the ``months`` after ``cutoff``, a first of a month.

    Payroll is expected to go on growing at the monthly rate of the
    ``learned_months`` before the cutoff. That rate is the company's, moved
    towards the department's own the more people it pays: at ``own_weight`` people both count
    the same, because small departments jump with every hire. Nothing that takes effect
    after the cutoff is read.
    """
    last, first = date_lit(cutoff), F.add_months(date_lit(cutoff), -learned_months)
    by_month = payroll_cost_by_month(employees, salaries, until=cutoff).where(F.col("pay_month").isin(last, first))
    now, then = F.col("pay_month") == last, F.col("pay_month") == first
    ends = by_month.groupBy("department_id").agg(
        F.max(now).alias("_paid_now"),
        F.max(F.when(now, F.col("payroll"))).alias("last_payroll"),
        F.max(F.when(now, F.col("paid_employees"))).alias("_people"),
        F.max(F.when(then, F.col("payroll"))).cast("double").alias("_then"),
    )
    amount = F.col("last_payroll").cast("double")

    def monthly(total_now, total_then):
        return F.when((total_now > 0) & (total_then > 0), F.pow(total_now / total_then, F.lit(1 / learned_months)) - 1)

    company = F.coalesce(ends.select(monthly(F.sum(amount), F.sum("_then"))).scalar(), F.lit(0.0))
    share = F.col("_people") / (F.col("_people") + own_weight)
    own = F.coalesce(monthly(amount, F.col("_then")), company)
    # A department at most doubles or halves in the learned months as far as the forecast is concerned.
    most = 2 ** (1 / learned_months)
    rate = company + share * (F.least(F.greatest(own, F.lit(1 / most - 1)), F.lit(most - 1)) - company)
    return ends.where("_paid_now").select(
        "department_id", "last_payroll", F.coalesce(amount, F.lit(0.0)).alias("_amount"), (1 + rate).alias("_growth"),
        F.explode(F.sequence(F.lit(1), F.lit(months))).alias("_ahead"),
    ).select(
        "department_id",
        F.add_months(last, F.col("_ahead")).alias("pay_month"),
        "last_payroll",
        (F.col("_amount") * F.pow("_growth", "_ahead")).alias("forecast_payroll"),
    )
