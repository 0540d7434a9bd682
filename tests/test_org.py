"""Management hierarchy queries against a plain walk of the manager links."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from paystrata import jobs
from paystrata.plans import org


def _links(emp: pd.DataFrame) -> dict:
    m = emp[emp.manager_id.notna()][["employee_id", "manager_id"]].drop_duplicates()
    return {int(k): int(v) for k, v in m.groupby("employee_id").manager_id.min().items()}


def _walk(start: int, links: dict, nodes: set):
    """Chain from ``start`` upward; returns (path, ends_on_cycle)."""
    path, seen = [start], {start}
    cur = start
    while cur in links and links[cur] in nodes:
        cur = links[cur]
        if cur in seen:
            return path, True
        path.append(cur)
        seen.add(cur)
    return path, False


def brute_depths(emp: pd.DataFrame) -> dict:
    links = _links(emp)
    nodes = set(int(x) for x in emp.employee_id.unique())
    out = {}
    for e in nodes:
        path, loops = _walk(e, links, nodes)
        out[e] = (None, None) if loops else (len(path) - 1, path[-1])
    return out


def brute_cycles(emp: pd.DataFrame) -> dict:
    links = _links(emp)
    nodes = set(int(x) for x in emp.employee_id.unique())
    out = {}
    for e in nodes:
        cur, steps = e, 0
        seen = {}
        while cur in links and links[cur] in nodes and cur not in seen:
            seen[cur] = steps
            cur = links[cur]
            steps += 1
        if cur == e and steps > 0:
            out[e] = steps
    return out


def brute_below(emp: pd.DataFrame) -> dict:
    """manager -> set of employees below it (following links upward from each employee)."""
    links = _links(emp)
    below: dict = {}
    for e in set(int(x) for x in emp.employee_id.unique()):
        cur, seen = e, {e}
        while cur in links:
            cur = links[cur]
            if cur != e:
                below.setdefault(cur, set()).add(e)
            if cur in seen:
                break
            seen.add(cur)
    return below


@pytest.fixture(scope="module")
def emp(sf01):
    return pd.read_parquet(f"{sf01}/employees.parquet")


def test_chain_depth(spark, sf01, emp):
    got = {r.employee_id: (r.depth, r.top_id) for r in jobs.org_chain_depth(spark, sf01).collect()}
    assert got == brute_depths(emp)


def test_manager_cycles(spark, sf01, emp):
    got = {r.employee_id: r.cycle_length for r in jobs.manager_cycles(spark, sf01).collect()}
    assert got == brute_cycles(emp)


def test_rollup_headcount(spark, sf01, emp):
    below = brute_below(emp)
    links = _links(emp)
    direct: dict = {}
    for e, m in links.items():
        if e != m:
            direct[m] = direct.get(m, 0) + 1
    want = {m: (direct.get(m, 0), len(s)) for m, s in below.items() if s}
    got = {r.manager_id: (r.direct_reports, r.total_reports) for r in jobs.org_rollup_headcount(spark, sf01).collect()}
    assert got == want


def test_rollup_payroll(spark, sf01, emp):
    sal = pd.read_parquet(f"{sf01}/salaries.parquet")
    sal = sal[sal.employee_id.notna()].copy()
    sal["dated"] = sal.effective_date.notna()
    sal = sal.sort_values(["employee_id", "dated", "effective_date", "salary_id"], na_position="first")
    latest = sal.groupby("employee_id").tail(1)
    pay = {}
    for r in latest.itertuples():
        if r.base_salary is None or r.bonus_pct is None or pd.isna(r.base_salary) or pd.isna(r.bonus_pct):
            continue
        b, p = Decimal(str(r.base_salary)), Decimal(str(r.bonus_pct))
        pay[int(r.employee_id)] = (b + b * p).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    want = {}
    for m, s in brute_below(emp).items():
        if s:
            paid = [pay[e] for e in s if e in pay]
            want[m] = (len(s), sum(paid) if paid else None)
    got = {r.manager_id: (r.team_size, r.team_payroll) for r in jobs.org_rollup_payroll(spark, sf01).collect()}
    assert got == want


def test_small_graph_with_cycles_and_deep_chain(spark):
    # Made-up org: a 40-deep chain, a self link, a two-cycle with a tail, a manager that is no employee.
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 41)]
    rows += [(100, 100), (101, 100)]
    rows += [(200, 201), (201, 200), (202, 200), (203, 202)]
    rows += [(300, 999), (301, 300)]
    emp = spark.createDataFrame([(e, m) for e, m in rows], "employee_id long, manager_id long")
    depths = {r.employee_id: (r.depth, r.top_id) for r in org.org_chain_depth(emp).collect()}
    assert depths[40] == (39, 1) and depths[1] == (0, 1)
    assert depths[100] == (None, None) and depths[101] == (None, None) and depths[203] == (None, None)
    assert depths[300] == (0, 300) and depths[301] == (1, 300)
    cyc = {r.employee_id: r.cycle_length for r in org.manager_cycles(emp).collect()}
    assert cyc == {100: 1, 200: 2, 201: 2}
    roll = {r.manager_id: (r.direct_reports, r.total_reports) for r in org.org_rollup_headcount(emp).collect()}
    assert roll[1] == (1, 39) and roll[39] == (1, 1)
    assert roll[100] == (1, 1)
    assert roll[200] == (2, 3) and roll[201] == (1, 3) and roll[202] == (1, 1)
    assert roll[999] == (1, 2) and roll[300] == (1, 1)
    assert 40 not in roll
