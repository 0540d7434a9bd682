"""Row-level pay for everyone: details are hidden until enough people share them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.lineage import cut_lineage
from paystrata.plans.enrichment import EMPLOYEES_ENRICHED_SQL


def release_in_levels(rows: DataFrame, person: str, shown: Sequence[str], least: int) -> DataFrame:
    """The rows that may be shown, with ``detail``: how many of the ``shown`` columns each keeps.

    The finest level comes first. There, and at each coarser one, the rows still
    held back are grouped by the columns shown; groups of at least ``least``
    different persons are released. Columns not shown become NULL, and rows that
    no level releases are left out. Each level reads only what the one before
    held back; groups are counted before they meet the rows.
    """
    held, released = rows, []
    for detail in range(len(shown), 0, -1):
        keys = shown[:detail]
        crowds = held.groupBy(*[F.col(c).alias(f"_{c}") for c in keys]).agg(F.count_distinct(person).alias("_people"))
        crowds = crowds.where(F.col("_people") >= least)
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])
        hidden = {c: F.lit(None).cast(rows.schema[c].dataType) for c in shown[detail:]}
        released.append(held.join(crowds, same, "left_semi").withColumns({"detail": F.lit(detail), **hidden}))
        held = cut_lineage(held.join(crowds, same, "left_anti"), "held-back")
    hidden = {c: F.lit(None).cast(rows.schema[c].dataType) for c in shown}
    enough = held.select(F.count_distinct(person) >= least).scalar()
    released.append(held.where(enough).withColumns({"detail": F.lit(0), **hidden}))
    return reduce(DataFrame.unionByName, released)


def anonymous_pay(enriched: DataFrame, least: int = 10) -> DataFrame:
    """Monthly pay by department, title and year of hire, without names or ids.

    Every published combination of those columns is shared by at least ``least``
    employees. Equal rows of the enriched table count once.
    """
    shown = ["department_id", "job_title", "hire_year"]
    rows = enriched.distinct().select(
        "employee_id", "department_id", "job_title", F.year("hire_date").alias("hire_year"), "total_monthly_compensation"
    )
    return release_in_levels(cut_lineage(rows, "pay-rows"), "employee_id", shown, least).select(
        "detail", *shown, "total_monthly_compensation"
    )


# Reference SQL with at least ten employees a group.
ANONYMOUS_PAY_RELEASE_SQL = f"""
WITH pay AS MATERIALIZED (
  SELECT employee_id AS e, department_id AS d, job_title AS t, CAST(year(hire_date) AS INTEGER) AS y, total_monthly_compensation AS pay
  FROM (SELECT DISTINCT * FROM ({EMPLOYEES_ENRICHED_SQL}) x) u),
three AS MATERIALIZED (
  SELECT p.*, (SELECT count(DISTINCT e) FROM pay q WHERE q.d IS NOT DISTINCT FROM p.d AND q.t IS NOT DISTINCT FROM p.t
                                                    AND q.y IS NOT DISTINCT FROM p.y) >= 10 AS ok FROM pay p),
two AS MATERIALIZED (
  SELECT p.* EXCLUDE (ok), (SELECT count(DISTINCT e) FROM three q WHERE NOT ok AND q.d IS NOT DISTINCT FROM p.d
                                                                  AND q.t IS NOT DISTINCT FROM p.t) >= 10 AS ok
  FROM three p WHERE NOT ok),
one AS MATERIALIZED (
  SELECT p.* EXCLUDE (ok), (SELECT count(DISTINCT e) FROM two q WHERE NOT ok AND q.d IS NOT DISTINCT FROM p.d) >= 10 AS ok
  FROM two p WHERE NOT ok)
SELECT 3 AS detail, d AS department_id, t AS job_title, y AS hire_year, pay AS total_monthly_compensation FROM three WHERE ok
UNION ALL SELECT 2, d, t, NULL, pay FROM two WHERE ok
UNION ALL SELECT 1, d, NULL, NULL, pay FROM one WHERE ok
UNION ALL SELECT 0, NULL, NULL, NULL, pay FROM one WHERE NOT ok AND (SELECT count(DISTINCT e) FROM one WHERE NOT ok) >= 10
"""
