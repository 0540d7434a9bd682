"""Repaired salary lines, anonymous pay, budget overruns, pay timelines and forecasts."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from row_checks import assert_same_rows, data_root, duck_views
from paystrata import jobs
from paystrata.plans import budgets, forecast, pay, release, repair

DAY = dt.date
CASES = [
    ("salary_events_repaired", repair.SALARY_EVENTS_REPAIRED_SQL),
    ("anonymous_pay_release", release.ANONYMOUS_PAY_RELEASE_SQL),
    ("budget_overrun_periods", budgets.BUDGET_OVERRUN_PERIODS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(getattr(jobs, name)(spark, path), duck_views(path), sql)


def test_badly_written_values_are_read(spark):
    # Made up: salary, bonus and date as people write them, then what they mean.
    cases = [
        ("8250", "0.1", "2026-07-31", "8250.00", "0.1000", DAY(2026, 7, 31)),
        (" USD 8,250.005 ", "10%", "31/07/2026", "8250.01", "0.1000", DAY(2026, 7, 31)),
        ("-1,234,567.5", "12,345%", "2026-07-31 23:59:59", "-1234567.50", "0.1235", DAY(2026, 7, 31)),
        ("82,50", "0,00005", "31/02/2026", None, "0.0001", None),
        ("12345678901", "1000%", "2026-07-31 24:00:00", None, None, None),
        ("USD", "ten", "n/a", None, None, None),
        ("8250\n.", "0.1.2", "2026-7-1", None, None, None),
        (".5", "+.5", "29/02/2024 00:00:00", "0.50", "0.5000", DAY(2024, 2, 29)),
        ("9999999999.995", "9.99995", "0", None, None, None),
    ]
    names = ["base_salary", "bonus_pct", "effective_date"]
    rows = [("f", k, k, k, *case[:3], " usd ") for k, case in enumerate(cases)] + [("f", 99, None, None, None, " ", "", None)]
    events = spark.createDataFrame(rows, "landing_file string, line_no int, salary_id long, employee_id long, base_salary string, bonus_pct string, effective_date string, currency string")
    found = {r["line_no"]: r for r in repair.repair_salary_events(events).collect()}
    for k, case in enumerate(cases):
        want = [None if v is None else Decimal(v) for v in case[3:5]] + [case[5]]
        assert [found[k][n] for n in names] == want, case
        assert found[k]["unreadable"] == [n for n, v in zip(names, want) if v is None]
        assert found[k]["currency"] == "USD"
    assert [found[99][n] for n in (*names, "currency", "unreadable")] == [None, None, None, None, []]


def test_rows_are_held_back_until_enough_people_share_them(spark):
    # Made-up people: 1 to 3 share everything, 4 to 6 a department, 7 to 9 nothing; 9 has three rows.
    rows = [(k, "A", "x") for k in (1, 2, 3)] + [(k, "A", f"t{k}") for k in (4, 5, 6)] + [(7, "B", None), (8, None, None)] + [(9, "C", "x")] * 3
    people = spark.createDataFrame(rows, "id long, a string, b string")
    found = release.release_in_levels(people, "id", ["a", "b"], 3).orderBy("id").collect()
    assert [(r["id"], r["detail"], r["a"], r["b"]) for r in found] == (
        [(k, 2, "A", "x") for k in (1, 2, 3)] + [(k, 1, "A", None) for k in (4, 5, 6)] + [(k, 0, None, None) for k in (7, 8, 9, 9, 9)]
    )
    assert release.release_in_levels(people.where("id > 7"), "id", ["a", "b"], 3).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_timeline_equals_looking_up_every_day_of_change(spark, folder):
    path = os.path.join(data_root(), folder)
    salaries, events = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("salaries", "salary_events"))
    jobs_of, pay_of = defaultdict(list), defaultdict(list)
    for r in jobs._replayed_history(spark, path).collect():
        jobs_of[r["employee_id"]].append(r)
    one_day = dt.timedelta(days=1)
    for r in pay.pay_records(salaries, events).collect():
        start = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r["_from"])
        first = start.date() if start.time() == dt.time() else start.date() + one_day
        order = tuple((v is not None, v) for v in tuple(r["record"])[:-1])
        pay_of[r["employee_id"]].append((first, order, r["record"]["base"]))

    def text(value):
        return (value is None, value or "")

    want = set()
    for employee, held in jobs_of.items():
        paid = sorted(pay_of[employee])
        days = {r["effective_start_date"] for r in held} | {r["effective_end_date"] for r in held} | {p[0] for p in paid}
        before, begun = None, None
        for day in sorted(days - {None}):
            valid = [r for r in held if r["effective_start_date"] <= day and (r["effective_end_date"] or DAY.max) > day]
            state = None
            if valid:
                best = min(valid, key=lambda r: (-r["effective_start_date"].toordinal(), -(r["hire_date"] or DAY.min).toordinal(), text(r["job_title"]), text(r["department_id"])))
                known = [p for p in paid if p[0] <= day]
                state = (best["job_title"], best["department_id"], max(known, key=lambda p: p[1])[2] if known else None)
            if state != before:
                if before is not None:
                    want.add((employee, begun, day, *before))
                before, begun = state, day
        if before is not None:
            want.add((employee, begun, None, *before))
    found = [tuple(r) for r in jobs.employee_pay_timeline(spark, path).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_forecast_beats_standing_still_and_reads_no_later_record(spark, sf01):
    employees, salaries = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("employees", "salaries"))
    found = {(r["department_id"], r["pay_month"]): r for r in jobs.payroll_forecast(spark, sf01).collect()}
    actual = {(r["department_id"], r["pay_month"]): float(r["payroll"] or 0) for r in jobs.payroll_cost_by_month(spark, sf01).collect()}
    assert {k[1] for k in found} == {DAY(2026, m, 1) for m in range(2, 8)}
    assert {k[0] for k in found} == {k[0] for k in actual if k[1] == DAY(2026, 1, 1)}
    missed = sum(abs(r["forecast_payroll"] - actual.get(k, 0)) for k, r in found.items())
    standing = sum(abs(float(r["last_payroll"] or 0) - actual.get(k, 0)) for k, r in found.items())
    assert missed <= 0.8 * standing
    early = forecast.payroll_forecast(employees, salaries.where("effective_date <= '2026-01-01'"), cutoff="2026-01-01")
    assert {(r["department_id"], r["pay_month"]): r["forecast_payroll"] for r in early.collect()} == pytest.approx(
        {k: r["forecast_payroll"] for k, r in found.items()}
    )


def test_forecast_without_history_stays_level(spark):
    employees = spark.createDataFrame([(1, "A"), (2, None)], "employee_id long, department_id string")
    salaries = spark.createDataFrame(
        [(1, 1, Decimal(100), Decimal(0), DAY(2025, 12, 5)), (2, 2, None, None, DAY(2025, 1, 1))],
        "salary_id long, employee_id long, base_salary decimal(12,2), bonus_pct decimal(5,4), effective_date date",
    )
    found = forecast.payroll_forecast(employees, salaries, cutoff="2026-01-01")
    assert {(r["department_id"], r["forecast_payroll"]) for r in found.collect()} == {("A", 100.0), (None, 0.0)}
    assert forecast.payroll_forecast(employees.limit(0), salaries, cutoff="2026-01-01").count() == 0
