"""Pay over time, salary merges and identities against reference SQL and small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from row_checks import assert_same_rows
from paystrata import jobs
from paystrata.operators.components import connected_components
from paystrata.plans import history, identity, layers, pay
from paystrata.schemas import HISTORY_COLUMNS
from paystrata.session import fresh_folder
from paystrata.sources.lakehouse import Lakehouse

DAY = dt.date
CASES = [
    ("enriched_salary_merge", pay.ENRICHED_SALARY_MERGE_SQL),
    ("payroll_cost_by_month", pay.PAYROLL_COST_BY_MONTH_SQL),
    ("retroactive_pay_due", pay.RETROACTIVE_PAY_DUE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, duck, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf01), duck, sql)


def test_merging_salary_changes_again_adds_no_version(spark, sf01):
    lh = Lakehouse(spark, fresh_folder(spark, "merge"))
    lh.create_keyed(jobs._enriched(spark, sf01), "silver", "employees_enriched", "WRITE", "employee_id")
    events = spark.read.parquet(f"{sf01}/salary_events.parquet")
    assert layers.merge_salary_events(lh, events, "2026-10-01") == 1
    assert layers.merge_salary_events(lh, events, "2026-10-01") is None


def _plain_groups(rows) -> set[tuple]:
    """Identity groups by relabelling until nothing changes."""
    label = {r[0]: r[0] for r in rows}
    while True:
        least: dict = {}
        keys = {r: [] for r in range(len(rows))}
        for k, (i, email, name, day) in enumerate(rows):
            clean = [" ".join((t or "").lower().split()) for t in (email, name)]
            keys[k] = [x for x in ((clean[0],), (clean[1], day)) if x[0] and x[-1]]
            for key in keys[k]:
                least[key] = min(least.get(key, i), label[i])
        new = dict(label)
        for k, row in enumerate(rows):
            new[row[0]] = min([new[row[0]], *(least[key] for key in keys[k])])
        if new == label:
            break
        label = new
    sizes: dict = {}
    for person in label.values():
        sizes[person] = sizes.get(person, 0) + 1
    return {(i, p, sizes[p]) for i, p in label.items() if sizes[p] > 1}


def test_identity_groups_match_plain_relabelling(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/employees.parquet").select("employee_id", "email", "full_name", "hire_date").collect()]
    assert {tuple(r) for r in jobs.employee_identity_groups(spark, sf01).collect()} == _plain_groups(rows)
    # Made-up people: 1-2 by e-mail, 2-3 by name and day, 4 and 5 share nothing but empty values.
    day = DAY(2020, 1, 1)
    made_up = [(3, " ", "B  Bo", day), (2, "A@x ", "b bo", day), (1, "a@x", None, day), (4, "", "C", None), (5, "", "C", None), (5, None, "", day)]
    people = spark.createDataFrame(made_up, "employee_id long, email string, full_name string, hire_date date")
    assert {tuple(r) for r in identity.identity_groups(people).collect()} == {(1, 1, 3), (2, 1, 3), (3, 1, 3)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(300)] + [(500, 400), (400, 400), (7, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(1, 301)}, 500: 400}


def _history(spark):
    """(employee, title, department, hire date, start, end), made up for the tests."""
    seed, later = DAY(2026, 7, 1), DAY(2026, 8, 10)
    rows = [
        (1, "A", "D1", seed, seed, later), (1, "B", "D2", seed, later, None),
        (2, "A", "D1", DAY(2001, 1, 1), seed, None), (2, "Z", None, DAY(2002, 1, 1), seed, None),
        (3, "N", None, seed, later, None), (3, "N", None, seed, later, None),
        (4, "X", "D1", None, seed, DAY(2026, 7, 5)),
    ]
    kinds = ["long", "string", "string", "string", "string", "date", "string", "long", "boolean", "date", "date"]
    full = [(i, None, None, d, t, h, None, None, e is None, s, e) for i, t, d, h, s, e in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} {k}" for c, k in zip(HISTORY_COLUMNS, kinds)))


def test_turnover_counts_hires_and_closings(spark):
    found = {tuple(r) for r in history.turnover_by_month(_history(spark), "2026-07-01").collect()}
    assert found == {("D1", DAY(2026, 7, 1), 0, 1), ("D1", DAY(2026, 8, 1), 0, 1), (None, DAY(2026, 8, 1), 1, 0)}


def test_salary_events_meet_the_position_of_their_day(spark):
    cases = [
        (1, "2026-08-09", "A", "D1"), (1, "2026-08-10", "B", "D2"), (1, "2026-06-30", None, None), (2, "2026-07-01", "Z", None),
        (3, "2026-09-01", "N", None), (4, "2026-07-05", None, None), (9, "2026-08-01", None, None), (1, None, None, None), (None, "2026-08-01", None, None),
    ]
    rows = [("f", k, k, e, day) for k, (e, day, *_) in enumerate(cases)]
    events = spark.createDataFrame(rows, "landing_file string, line_no int, salary_id long, employee_id long, day string")
    events = events.selectExpr("*", "to_timestamp(day || ' 12:00:00') AS effective_date", "1.0D AS base_salary")
    found = sorted(map(tuple, history.salary_events_with_history(events, _history(spark)).select("line_no", "job_title", "department_id").collect()))
    assert found == [(k, *case[2:]) for k, case in enumerate(cases)]
