"""One timeline per employee from the job history and the salary history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.plans.history import positions_by_time
from paystrata.plans.pay import DAY_MICROS, pay_records


def pay_timeline(history: DataFrame, salaries: DataFrame, events: DataFrame) -> DataFrame:
    """Every period of an employee with one title, department and base salary.

    Periods never overlap; ``valid_to`` is the day after the last one, NULL
    where it never ends. Days without a valid history row are left out.

    Both histories are reduced to the days on which something changes, at most
    one row for an employee and day. In order of days, the last known position
    and salary fill each row, and rows that repeat the one before are dropped.
    One shuffle on the employee serves all of it.
    """
    held = positions_by_time(history)
    begins = held.select("employee_id", F.col("span_start").alias("day"), F.struct(F.lit(True).alias("valid"), "job_title", "department_id").alias("position"))
    nothing = F.lit(None).cast("string")
    ends = held.where("span_end IS NOT NULL").select(
        "employee_id", F.col("span_end").alias("day"),
        F.struct(F.lit(False).alias("valid"), nothing.alias("job_title"), nothing.alias("department_id")).alias("position"),
    )
    full_day = F.ceil(F.col("_from") / DAY_MICROS).cast("int")  # a salary counts on days that begin when it is in force
    paid = pay_records(salaries, events).select("employee_id", F.date_from_unix_date(full_day).alias("day"), "record")
    changes = begins.unionByName(ends).unionByName(paid, allowMissingColumns=True)
    days = changes.groupBy("employee_id", "day").agg(F.max("position").alias("position"), F.max("record").alias("record"))

    in_time = Window.partitionBy("employee_id").orderBy("day")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    filled = days.select(
        "employee_id", "day",
        F.last("position", ignorenulls=True).over(so_far).alias("position"),
        F.last("record", ignorenulls=True).over(so_far)["base"].alias("base_salary"),
    )
    state = F.struct("position", "base_salary")
    before = F.lag(state).over(in_time)
    turns = filled.withColumn("_new", before.isNull() | ~before.eqNullSafe(state)).where("_new")
    return turns.withColumn("valid_to", F.lead("day").over(in_time)).where("position.valid").select(
        "employee_id", F.col("day").alias("valid_from"), "valid_to", "position.job_title", "position.department_id",
        F.col("base_salary").cast("decimal(38,2)").alias("base_salary"),
    )
