"""Learned views: held-out accuracy of the pay model and a plain rebuild of the title clusters."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from paystrata import jobs
from paystrata.plans import models


def test_pay_model_beats_the_mean_on_held_out_rows(spark, sf01):
    employees = spark.read.parquet(f"{sf01}/employees.parquet")
    salaries = spark.read.parquet(f"{sf01}/salaries.parquet")
    features = models.salary_features(employees, salaries, "2026-07-01")
    train, test = features.randomSplit([0.8, 0.2], seed=11)
    model = models.fit_pay_model(train)
    scored = model.transform(models._prepared(test)).filter(F.col("log_pay").isNotNull())
    mean = train.select(F.avg(F.log(F.col("base_salary").cast("double")))).filter("true").collect()[0][0]
    row = scored.select(
        F.avg((F.col("log_pay") - F.col("prediction")) ** 2).alias("model"),
        F.avg((F.col("log_pay") - F.lit(mean)) ** 2).alias("baseline"),
    ).collect()[0]
    assert row.model < 0.8 * row.baseline


def test_outliers_catch_planted_records(spark, sf01):
    employees = spark.read.parquet(f"{sf01}/employees.parquet")
    salaries = spark.read.parquet(f"{sf01}/salaries.parquet")
    # Made-up records for the test: two employees' pay multiplied by 50.
    some = salaries.filter(F.col("base_salary") > 1000).orderBy("salary_id").limit(2)
    planted = some.withColumn("salary_id", F.col("salary_id") + 10**12).withColumn(
        "base_salary", (F.col("base_salary") * 50).cast("decimal(12,2)")
    )
    features = models.salary_features(employees, salaries.unionByName(planted), "2026-07-01")
    flagged = models.salary_outliers(features).filter("is_outlier").select("salary_id")
    ids = {r.salary_id for r in planted.select("salary_id").collect()}
    assert ids <= {r.salary_id for r in flagged.collect()}
    total = features.count()
    assert flagged.count() < 0.1 * total


def test_records_of_a_frequent_employee_stay_spread(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    day = F.lit("2020-01-01").cast("date")
    staff = spark.range(50).select(
        F.col("id").alias("employee_id"), F.lit("Clerk").alias("job_title"), F.lit("D1").alias("department_id"),
        F.lit("contract").alias("employment_type"), day.alias("hire_date"),
    )
    # Half of the records belong to one pool account, some to nobody, some to unknown ids.
    owner = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 101 != 0, F.col("id") % 60)
    pay = spark.range(0, 8000, 1, 8).select(
        F.col("id").alias("salary_id"), owner.cast("long").alias("employee_id"), F.lit(100).alias("base_salary"), day.alias("effective_date")
    )
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        features = models.salary_features(staff, pay, "2026-07-01")
        pool = features.filter(F.col("employee_id") == 7)
        assert pool.select(F.spark_partition_id()).distinct().count() > 1
        got = {r.salary_id: (r.employee_id, r.title_key) for r in features.collect()}
    finally:
        spark.conf.set(limit, before)
    want = {r.salary_id: (r.employee_id, "clerk" if r.employee_id is not None and r.employee_id < 50 else None) for r in pay.collect()}
    assert got == want and features.count() == 8000


def test_title_clusters_match_plain_fingerprints(spark, sf01):
    df = jobs.title_normalization_clusters(spark, sf01).toPandas()
    emp = pd.read_parquet(f"{sf01}/employees.parquet")
    upd = pd.read_parquet(f"{sf01}/employees_updates.parquet")
    titles = pd.concat([emp.job_title, upd.job_title]).dropna()
    counts = titles.value_counts()
    want = {}
    for title, n in counts.items():
        want.setdefault(models.fingerprint_text(title), []).append((title, n))
    assert set(df.title_key) == set(want)
    for key, items in want.items():
        canonical = sorted(items, key=lambda t: (-t[1], t[0]))[0][0]
        rows = df[df.title_key == key]
        assert set(rows.canonical_title) == {canonical}
        assert int(rows.cluster_rows.iloc[0]) == sum(n for _, n in items)
    assert models.fingerprint_text("  Senior  DÉVELOPER ") == models.fingerprint_text("developer senior")
