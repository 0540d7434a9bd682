"""Current pay, tenure at the time of a record, and daily event totals on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from paystrata import jobs
from paystrata.plans import audits, models
from paystrata.session import fresh_folder
from paystrata.sources.lakehouse import Lakehouse
from paystrata.streaming import jobs as streams

DAY = dt.date
EMPLOYEE = "employee_id long, hire_date date, job_title string, department_id string, employment_type string"
SALARY = "salary_id long, employee_id long, base_salary decimal(12,2), bonus_pct decimal(5,4), effective_date date, currency string"


def salaries(spark, rows):
    return spark.createDataFrame([(k, e, None, None, day, "USD") for k, e, day in rows], SALARY)


def test_a_future_raise_is_not_current_pay(spark):
    people = spark.createDataFrame([(k, None, "t", "D", "full_time") for k in (1, 2, 3)], EMPLOYEE)
    pay = salaries(spark, [(1, 1, DAY(2024, 1, 1)), (2, 1, DAY(2026, 9, 1)), (3, 2, DAY(2026, 1, 1)), (4, 3, None)])
    found = audits.stale_salary_records(people, pay).collect()
    assert [(r["employee_id"], r["salary_id"], r["months_since_change"]) for r in found] == [(1, 1, 30)]


def test_tenure_counts_to_the_record(spark):
    people = spark.createDataFrame([(1, DAY(2010, 1, 1), "t", "D", "full_time")], EMPLOYEE)
    pay = salaries(spark, [(1, 1, DAY(2012, 1, 1)), (2, 1, DAY(2020, 1, 1))])
    found = {r["salary_id"]: r["tenure_years"] for r in models.salary_features(people, pay, "2026-07-01").collect()}
    assert found == {1: 2.0, 2: 10.0}


@pytest.mark.parametrize("max_files", [1, 1000])
def test_late_events_count_for_their_day(spark, tmp_path, max_files):
    landing = tmp_path / "landing"
    landing.mkdir()
    header = "salary_id,employee_id,base_salary,bonus_pct,effective_date,currency,line_no\n"
    days = [["2026-07-01", "2026-09-01"], ["2026-07-01", "2026-07-02", "n/a"], ["2026-07-02", "2026-08-31"]]
    for k, own in enumerate(days):
        lines = [f"{k}{n},1,100,0.1,{day},USD,{n + 1}\n" for n, day in enumerate(own)]
        (landing / f"f{k}.csv").write_text(header + "".join(lines))
        os.utime(landing / f"f{k}.csv", (1_780_000_000 + k, 1_780_000_000 + k))
    lh = Lakehouse(spark, fresh_folder(spark, "daily"))
    streams.stream_daily_salary_windows(spark, str(landing), lh, fresh_folder(spark, "checkpoint"), max_files)
    found = {str(r["event_day"]): (r["events"], r["total_base_salary"]) for r in lh.read("gold", "salary_events_daily").collect()}
    assert found == {"2026-07-01": (2, 200.0), "2026-07-02": (2, 200.0)}


def test_a_named_reader_decides_what_is_shown(spark, sf01):
    members = spark.read.parquet(f"{sf01}/group_members.parquet")
    sees = members.where("group_name = 'pii_hr_access'").select("principal").first()[0]
    assert jobs.pii_column_mask(spark, sf01, reader=sees).where("full_name LIKE '%*%'").isEmpty()
    shown = jobs.pii_column_mask(spark, sf01, reader="nobody@example.com")
    clear = spark.read.parquet(f"{sf01}/employees.parquet").select("full_name").distinct()
    assert shown.where("full_name IS NOT NULL").join(clear, "full_name").isEmpty()


@pytest.mark.parametrize("max_files", [1, 1000])
def test_first_line_of_a_salary_id_stays(spark, tmp_path, max_files):
    landing = tmp_path / "landing"
    landing.mkdir()
    header = "salary_id,employee_id,base_salary,bonus_pct,effective_date,currency,line_no\n"
    lh, checkpoint = Lakehouse(spark, fresh_folder(spark, "dedup")), fresh_folder(spark, "checkpoint")
    for k, own in enumerate([[1, 2, 1], [2, 3], [3, 1, 4]]):
        lines = [f"{i},1,{k}{n},0.1,2026-07-01,USD,{n + 1}\n" for n, i in enumerate(own)]
        (landing / f"f{k}.csv").write_text(header + "".join(lines))
        os.utime(landing / f"f{k}.csv", (1_780_000_000 + k, 1_780_000_000 + k))
        if k != 1:  # the second run takes two files and meets ids of the first
            streams.stream_deduplicated_salary_events(spark, str(landing), lh, checkpoint, max_files)
    found = sorted((r["salary_id"], r["base_salary"]) for r in lh.read("silver", "salary_events_dedup").collect())
    assert found == [(1, "00"), (2, "01"), (3, "11"), (4, "22")]
