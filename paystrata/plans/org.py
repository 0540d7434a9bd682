"""The management hierarchy: chain depth, cycles, and rollups of headcount and payroll.

Links are the distinct (employee, manager) pairs with a manager; an employee
with several managers on different rows uses the smallest manager id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.columns import total_compensation
from paystrata.operators import hierarchy
from paystrata.plans.enrichment import latest_salary


def manager_links(employees: DataFrame) -> DataFrame:
    """``(node, parent)``: one link per employee id that names a manager."""
    return (
        employees.filter(F.col("manager_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.min("manager_id").alias("parent"))
        .select(F.col("employee_id").alias("node"), "parent")
    )


def _employee_nodes(employees: DataFrame) -> DataFrame:
    return employees.select(F.col("employee_id").alias("node")).distinct()


def org_chain_depth(employees: DataFrame) -> DataFrame:
    """Depth of every employee under its top manager, and that top manager.

    Employees without a manager, or whose manager is no employee, are tops
    (depth 0, themselves); employees on or behind a cycle get NULLs.
    """
    roots = hierarchy.chain_roots(_employee_nodes(employees), manager_links(employees))
    return roots.select(F.col("node").alias("employee_id"), "depth", F.col("top").alias("top_id"))


def manager_cycles(employees: DataFrame) -> DataFrame:
    """Employees on a cycle of manager links (self links included) with the cycle's length."""
    links = manager_links(employees)
    roots = hierarchy.chain_roots(_employee_nodes(employees), links)
    stuck = roots.filter(F.col("depth").isNull()).select("node")
    return hierarchy.cycles(links, stuck).select(F.col("node").alias("employee_id"), "cycle_length")


def _direct_reports(links: DataFrame) -> DataFrame:
    return (
        links.filter(F.col("node") != F.col("parent"))
        .groupBy(F.col("parent").alias("manager_id"))
        .agg(F.count(F.lit(1)).alias("direct_reports"))
    )


def org_rollup_headcount(employees: DataFrame) -> DataFrame:
    """Direct and total (all levels) reports of every manager id with someone below it."""
    links = manager_links(employees)
    nodes = _employee_nodes(employees).withColumn("one", F.lit(1).cast("bigint"))
    below = hierarchy.subtree_totals(nodes, links, ["one"])
    own = nodes.select("node", F.col("one").alias("_own"))
    totals = below.join(own, "node", "left").select(
        F.col("node").alias("manager_id"),
        (F.col("one_below") - F.coalesce(F.col("_own"), F.lit(0))).alias("total_reports"),
    )
    return (
        totals.filter(F.col("total_reports") > 0)
        .join(_direct_reports(links), "manager_id", "left")
        .select(
            "manager_id",
            F.coalesce(F.col("direct_reports"), F.lit(0)).cast("bigint").alias("direct_reports"),
            F.col("total_reports").cast("bigint").alias("total_reports"),
        )
    )


def org_rollup_payroll(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Size and monthly payroll of everything below each manager id, all levels.

    Each employee's pay is the total compensation of its latest salary row;
    employees without one add to the size but not to the payroll.
    """
    links = manager_links(employees)
    pay = latest_salary(salaries).select(
        F.col("employee_id").alias("node"), total_compensation().cast("decimal(38,2)").alias("_pay")
    )
    nodes = (
        _employee_nodes(employees)
        .join(pay, "node", "left")
        .select(
            "node",
            F.lit(1).cast("bigint").alias("one"),
            F.coalesce(F.col("_pay"), F.lit(0).cast("decimal(38,2)")).alias("pay"),
            F.when(F.col("_pay").isNotNull(), 1).otherwise(0).cast("bigint").alias("paid"),
        )
    )
    below = hierarchy.subtree_totals(nodes, links, ["one", "pay", "paid"])
    own = nodes.select("node", F.col("one").alias("_one"), F.col("pay").alias("_pay"), F.col("paid").alias("_paid"))
    joined = below.join(own, "node", "left")
    size = F.col("one_below") - F.coalesce(F.col("_one"), F.lit(0))
    paid = F.col("paid_below") - F.coalesce(F.col("_paid"), F.lit(0))
    payroll = F.col("pay_below") - F.coalesce(F.col("_pay"), F.lit(0))
    return joined.filter(size > 0).select(
        F.col("node").alias("manager_id"),
        size.cast("bigint").alias("team_size"),
        F.when(paid > 0, payroll).cast("decimal(38,2)").alias("team_payroll"),
    )
