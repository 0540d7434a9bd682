"""Column functions and enrichment rules on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paystrata.functions.columns import rounded_mean, tenure_years, total_compensation
from paystrata.plans.enrichment import latest_salary
from paystrata.schemas import EMPLOYEES, SALARIES
from paystrata.session import fresh_folder
from paystrata.sources.datasets import read_export, write_csv


def test_latest_salary_breaks_ties_by_salary_id_and_ranks_null_dates_last(spark):
    d = dt.date
    rows = [
        (1, 10, Decimal("100.00"), Decimal("0.1000"), d(2024, 1, 1), "USD"),
        (2, 10, Decimal("200.00"), Decimal("0.1000"), d(2024, 1, 1), "USD"),  # same date, later entry wins
        (3, 10, Decimal("300.00"), Decimal("0.1000"), None, "USD"),           # NULL date ranks last
        (4, 20, Decimal("400.00"), None, None, "EUR"),                        # only NULL dates: still picked
        (5, None, Decimal("500.00"), Decimal("0.1000"), d(2030, 1, 1), "USD"),  # no employee: dropped
        (6, 30, Decimal("600.00"), Decimal("0.1000"), d(2030, 1, 1), "GBP"),  # future date wins
        (7, 30, Decimal("700.00"), Decimal("0.1000"), d(2020, 1, 1), "GBP"),
    ]
    got = {r.employee_id: r.salary_id for r in latest_salary(spark.createDataFrame(rows, SALARIES)).collect()}
    assert got == {10: 2, 20: 4, 30: 6}


def test_total_compensation_rounds_half_away_from_zero_exactly(spark):
    rows = [(Decimal("100.05"), Decimal("0.0500")), (Decimal("-100.10"), Decimal("0.0500")),
            (Decimal("1.00"), Decimal("0.0050")), (None, Decimal("0.1000")), (Decimal("10.00"), None)]
    df = spark.createDataFrame(rows, "b decimal(12,2), p decimal(5,4)")
    got = [r.c for r in df.select(total_compensation("b", "p").alias("c")).collect()]
    assert got == [Decimal("105.05"), Decimal("-105.11"), Decimal("1.01"), None, None]


def test_rounded_mean_is_exact_for_large_groups(spark):
    # 20,001 values whose exact mean is 0.004999..., which a six-place average would round up to 0.01.
    n = 20_001
    df = spark.createDataFrame([(Decimal("0.01"),)] * (n // 2) + [(Decimal("0.00"),)] * (n - n // 2), "v decimal(18,2)")
    got = df.agg(F.sum("v").alias("t"), F.count("v").alias("n")).select(rounded_mean("t", "n").alias("m")).first().m
    assert got == Decimal("0.00")


def test_tenure_is_negative_for_future_hires_and_null_without_a_date(spark):
    df = spark.createDataFrame([(dt.date(2027, 7, 1),), (dt.date(2016, 7, 1),), (None,)], "h date")
    got = [r.t for r in df.select(tenure_years("h", "2026-07-01").alias("t")).collect()]
    assert got == [-1.0, 10.0, None]


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up employee rows with awkward text for the test.
    rows = [
        (1, "", " lead space", "D1", "trailing  ", dt.date(2020, 1, 1), "full_time", None),
        (2, None, "a,b@x", "D2", 'say "hi"', None, "", 9_223_372_036_854_775_807),
        (3, "Zoë Ñúñez", "line\nbreak@x", None, "x" * 5000, dt.date(1900, 1, 1), None, 1),
    ]
    df = spark.createDataFrame(rows, EMPLOYEES)
    folder = fresh_folder(spark, "test-csv")
    write_csv(df, folder)
    back = read_export(spark, folder, EMPLOYEES, fmt="csv")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
