"""Versioned tables, ingest, type 1 and type 2 merges, change feed and Z-order."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows, rows_of_spark
from paystrata import jobs
from paystrata.operators import changes, layout
from paystrata.operators.quality import ConstraintViolation, enforce
from paystrata.plans import history, layers
from paystrata.schemas import EMPLOYEE_COLUMNS, HISTORY_COLUMNS
from paystrata.session import fresh_folder
from paystrata.sources.lakehouse import Lakehouse, input_files, part_of

CASES = [
    ("employees_upsert", layers.EMPLOYEES_UPSERT_SQL),
    ("employees_version_as_of", layers.EMPLOYEES_VERSION_AS_OF_SQL),
    ("csv_roundtrip_employees", layers.CSV_ROUNDTRIP_EMPLOYEES_SQL),
    ("enriched_zorder_compact", layers.ENRICHED_ZORDER_COMPACT_SQL),
    ("enriched_change_feed", layers.ENRICHED_CHANGE_FEED_SQL),
    ("scd2_seed", history.SCD2_SEED_SQL),
    ("scd2_apply_updates", history.SCD2_APPLY_UPDATES_SQL),
    ("scd2_integrity_check", history.SCD2_INTEGRITY_CHECK_SQL),
    ("headcount_as_of_date", history.HEADCOUNT_AS_OF_DATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, duck, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf01), duck, sql)


def test_history_report_is_ordered(spark, sf01, duck):
    assert_same_rows(jobs.employee_history_report(spark, sf01), duck, history.EMPLOYEE_HISTORY_REPORT_SQL)
    keys = [(r.employee_id, r.effective_start_date) for r in jobs.employee_history_report(spark, sf01).collect()]
    assert keys == sorted(keys)


def test_bronze_ingest_lineage_and_quarantine(spark, sf01):
    lh = Lakehouse(spark, fresh_folder(spark, "test-lake"))
    employees = spark.read.parquet(f"{sf01}/employees.parquet")
    layers.land_employees(lh, employees, layers.run_start())
    bronze = lh.read("bronze", "employees")
    quarantine = lh.read("bronze", "employees_quarantine")
    assert bronze.count() + quarantine.count() == employees.count()
    assert bronze.select("_ingested_at").distinct().count() == 1
    assert bronze.filter(F.col("_source_file") != "employees.csv").isEmpty()
    assert bronze.filter(~F.col("employment_type").isin("full_time", "part_time", "contract")).isEmpty()
    merged = bronze.select(*EMPLOYEE_COLUMNS).unionByName(quarantine.select(*EMPLOYEE_COLUMNS))
    assert merged.exceptAll(employees).isEmpty() and employees.exceptAll(merged).isEmpty()


def test_version_zero_survives_overwrite(spark):
    lh = Lakehouse(spark, fresh_folder(spark, "test-lake"))
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    second = spark.createDataFrame([(3, "c")], "k long, v string")
    assert lh.commit(first, "bronze", "t", "WRITE") == 0
    assert lh.commit(second, "bronze", "t", "WRITE") == 1
    assert sorted(rows_of_spark(lh.read("bronze", "t", version=0))) == [(1, "a"), (2, "b")]
    assert rows_of_spark(lh.read("bronze", "t")) == [(3, "c")]
    hist = rows_of_spark(lh.history("bronze", "t").select("version", "operation", "num_rows"))
    assert hist == [(0, "WRITE", 2), (1, "WRITE", 1)]
    times = [r.written_at for r in lh.history("bronze", "t").collect()]
    assert all(t is not None for t in times) and times == sorted(times)
    assert rows_of_spark(spark.table("bronze.t")) == [(3, "c")]
    with pytest.raises(LookupError):
        lh.read("bronze", "missing")


def test_constraint_refuses_bad_rows_before_writing(spark):
    df = spark.createDataFrame([("full_time",), (None,)], "employment_type string")
    with pytest.raises(ConstraintViolation):
        enforce(df, F.col("employment_type").isin("full_time"), "valid_employment_type")


def _history_rows(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        HISTORY_COLUMNS,
        ["long", "string", "string", "string", "string", "date", "string", "long", "boolean", "date", "date"],
    )))


def test_scd2_apply_rules_and_idempotence(spark):
    d0 = dt.date(2026, 7, 1)
    seed = _history_rows(spark, [
        (1, "A", "a@x", "D1", "Engineer", d0, "full_time", None, True, d0, None),
        (1, "A", "a@x", "D1", "Engineer", d0, "full_time", None, True, d0, None),  # repeated seed row
        (2, "B", "b@x", "D1", None, d0, "full_time", None, True, d0, None),  # NULL title never closes
        (3, "C", "c@x", "D2", "Analyst", d0, "contract", None, True, d0, None),
        (4, "D", "d@x", "D2", "Clerk", d0, "contract", None, True, d0, None),
    ])
    updates = spark.createDataFrame([
        (1, "A", "a@x", "D1", "Lead", d0, "full_time", None),      # title change: both rows close
        (2, "B", "b@x", "D1", "Lead", d0, "full_time", None),      # from NULL: ignored
        (3, "C", "new@x", "D3", "Analyst", d0, "contract", None),  # other columns only: ignored
        (4, "D", "d@x", "D2", None, d0, "contract", None),         # to NULL: ignored
        (5, "E", "e@x", "D9", "Intern", d0, "part_time", None),    # new key
    ], ", ".join(f"{c} {t}" for c, t in zip(EMPLOYEE_COLUMNS, ["long", "string", "string", "string", "string", "date", "string", "long"])))
    apply = dt.date(2026, 10, 1)
    args = ("employee_id", EMPLOYEE_COLUMNS, "job_title", apply)
    once = changes.scd2_apply(seed, updates, *args)
    rows = sorted(rows_of_spark(once.select("employee_id", "job_title", "is_current", "effective_end_date")), key=str)
    assert rows == sorted([
        (1, "Engineer", False, "2026-10-01"), (1, "Engineer", False, "2026-10-01"), (1, "Lead", True, None),
        (2, None, True, None), (3, "Analyst", True, None), (4, "Clerk", True, None), (5, "Intern", True, None),
    ], key=str)
    twice = changes.scd2_apply(once, updates, *args)
    assert twice.exceptAll(once).isEmpty() and once.exceptAll(twice).isEmpty()
    assert changes.scd2_apply(once, updates, *args, flag_changes=True).filter("_changed").isEmpty()


def test_change_feed_replays_old_into_new(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None)], "k long, v string")
    after = spark.createDataFrame([(1, "a"), (2, "B"), (4, None), (5, "e")], "k long, v string")
    feed = changes.change_feed(before, after, "k")
    got = sorted(rows_of_spark(feed), key=str)
    assert got == sorted([
        ("update_preimage", 1, "a"), ("update_preimage", 1, "a"), ("update_postimage", 1, "a"),
        ("update_preimage", 2, "b"), ("update_postimage", 2, "B"),
        ("delete", 3, "c"), ("insert", 5, "e"),
    ], key=str)
    removed = feed.filter(F.col("change_type").isin("delete", "update_preimage")).drop("change_type")
    added = feed.filter(F.col("change_type").isin("insert", "update_postimage")).drop("change_type")
    replayed = before.exceptAll(removed).unionByName(added)
    assert replayed.exceptAll(after).isEmpty() and after.exceptAll(replayed).isEmpty()


def test_seed_only_when_absent(spark, sf01):
    lh = Lakehouse(spark, fresh_folder(spark, "test-lake"))
    employees = spark.read.parquet(f"{sf01}/employees.parquet")
    assert layers.seed_history(lh, employees, "2026-07-01")
    assert not layers.seed_history(lh, employees.limit(3), "2026-07-02")
    assert lh.read("silver", "employees").count() == employees.count()


def test_merge_update_assigns_only_matching_rows(spark):
    target = spark.createDataFrame([(1, "a", True), (2, "b", True), (3, "c", True)], "k long, v string, live boolean")
    source = spark.createDataFrame([(1, "A"), (2, "b"), (9, "z")], "k long, v string")
    out = changes.merge_update(
        target, source, "k", {"live": F.lit(False), "v": F.col("src_v")}, condition=F.col("v") != F.col("src_v")
    )
    assert sorted(rows_of_spark(out)) == [(1, "A", False), (2, "b", True), (3, "c", True)]
    with pytest.raises(ValueError):
        changes.merge_update(target, source.unionByName(source), "k", {"live": F.lit(False)})


def test_input_fingerprint_follows_file_changes(spark, tmp_path):
    from paystrata.sources.lakehouse import input_fingerprint

    folder = str(tmp_path / "export")
    spark.createDataFrame([(1,), (2,)], "k long").write.parquet(folder)
    first = input_fingerprint(spark.read.parquet(folder))
    assert first == input_fingerprint(spark.read.parquet(folder))
    spark.createDataFrame([(1,), (2,), (3,)], "k long").write.mode("overwrite").parquet(folder)
    assert input_fingerprint(spark.read.parquet(folder)) != first
    assert input_fingerprint(spark.createDataFrame([(1,)], "k long")) is None


def test_merge_leaves_files_of_other_partitions_untouched(spark):
    lh = Lakehouse(spark, fresh_folder(spark, "test-lake"))
    base = spark.createDataFrame([(k, f"v{k}") for k in range(40)] + [(None, "no key")], "k long, v string")
    lh.create_keyed(base, "silver", "b", "WRITE", "k", parts=8)
    before = input_files(lh.read("silver", "b"))
    parts = lh.parts_with("silver", "b", spark.createDataFrame([(3,)], "k long"))
    current = lh.read("silver", "b", parts=parts)
    assert {r.k for r in current.collect()} == {r.k for r in base.filter(part_of("k", 8).isin(parts)).collect()}
    changed = current.withColumn("v", F.when(F.col("k") == 3, "new").otherwise(F.col("v"))).withColumn("hit", F.col("k").eqNullSafe(3))
    assert lh.merge_parts(changed, "silver", "b", "MERGE", "hit") == 1
    want = {k: f"v{k}" for k in range(40)} | {3: "new", None: "no key"}
    assert {r.k: r.v for r in lh.read("silver", "b").collect()} == want == {r.k: r.v for r in spark.table("silver.b").collect()}
    after = input_files(lh.read("silver", "b"))
    replaced = set(before.items()) ^ set(after.items())
    assert {name.rsplit("/", 2)[1] for name, _ in replaced} == {f"_part={parts[0]}"}
    assert lh.merge_parts(lh.read("silver", "b").withColumn("hit", F.lit(False)), "silver", "b", "MERGE", "hit") is None
    assert [r.num_rows for r in lh.history("silver", "b").collect()] == [41, 41]
    with pytest.raises(LookupError):
        lh.read("silver", "b", version=0)


def test_merge_of_a_few_keys_stores_only_their_rows(spark):
    lh = Lakehouse(spark, fresh_folder(spark, "test-lake"))
    base = spark.createDataFrame([(k % 50, f"v{k}") for k in range(100)] + [(None, "no key")], "k long, v string")
    lh.create_keyed(base, "silver", "few", "WRITE", "k")
    spark.sparkContext.setJobGroup("versions", "looking a version up")
    try:
        assert lh.latest_version("silver", "few") == 0 and lh.exists("silver", "few")
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("versions")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    own = lh.rows_with("silver", "few", spark.createDataFrame([(3,), (None,), (3,)], "k long"))
    assert sorted(map(tuple, own.collect())) == [(3, "v3"), (3, "v53")]
    once = spark.createDataFrame([(3, "new", True), (50, "added", True)], "k long, v string, hit boolean")
    for version in (1, 2):
        assert lh.merge_parts(once, "silver", "few", "MERGE", "hit") == version
        want = [tuple(r) for r in base.collect() if r.k != 3] + [(3, "new"), (50, "added")]
        assert sorted(map(tuple, lh.read("silver", "few").collect()), key=str) == sorted(want, key=str)


def test_large_partition_is_written_by_several_tasks(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    lh = Lakehouse(spark, fresh_folder(spark, "test-lake"))
    spark.conf.set(size, "100k")
    try:
        lh.create_keyed(spark.range(0, 200_000, 1, 8).withColumn("v", F.sha2(F.col("id").cast("string"), 256)), "silver", "large", "WRITE", "id")
    finally:
        spark.conf.unset(size)
    assert len(input_files(lh.read("silver", "large"))) > 4
    assert lh.read("silver", "large").distinct().count() == 200_000


def test_partitioned_history_merge_matches_reference_sql(spark, sf01, duck):
    lh = Lakehouse(spark, fresh_folder(spark, "test-lake"))
    employees = spark.read.parquet(f"{sf01}/employees.parquet")
    updates = spark.read.parquet(f"{sf01}/employees_updates.parquet")
    layers.seed_history(lh, employees, "2026-07-01", parts=8)
    assert layers.merge_history(lh, updates, "2026-10-01") == 1
    assert_same_rows(lh.read("silver", "employees"), duck, history.SCD2_APPLY_UPDATES_SQL)
    assert layers.merge_history(lh, updates, "2026-10-01") is None


def test_many_change_files_in_one_pass_equal_one_merge_after_the_other(spark):
    # Made-up histories and changes: few titles and ids, so that every order of events occurs.
    rng = random.Random(5)
    titles = ["Clerk", "Lead", "Lead ", None]
    kinds = "employee_id long, job_title string, is_current boolean, effective_start_date date, effective_end_date date"
    day = dt.date(2026, 7, 1)
    old = [(rng.randrange(120), rng.choice(titles), rng.random() < 0.8, day, None) for _ in range(150)]
    lines = [
        (rng.choice([None, *range(160)]), rng.choice(titles), f"f{file}", line, day + dt.timedelta(days=file // 2))
        for file in range(1, 7) for line in range(80)
    ]
    history_rows = spark.createDataFrame(old, kinds)
    feed = spark.createDataFrame(lines, "employee_id long, job_title string, landing_file string, line_no int, day date")
    order, columns = [F.col("line_no").desc()], ["employee_id", "job_title"]
    once = changes.scd2_apply_in_order(history_rows, feed, "employee_id", columns, "job_title", "day", ["landing_file"], order)
    replayed = history_rows
    for file in range(1, 7):
        own = feed.where(F.col("landing_file") == f"f{file}")
        replayed = changes.scd2_apply(replayed, own, "employee_id", columns, "job_title", day + dt.timedelta(days=file // 2), order)
        replayed = spark.createDataFrame(replayed.collect(), kinds)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, replayed.collect()), key=str)
    assert changes.scd2_apply_in_order(history_rows, feed.limit(0), "employee_id", columns, "job_title", "day", ["landing_file"], order).count() == 150


def test_zorder_ranks_texts_over_all_ranges(spark):
    rows = spark.range(400).select(F.format_string("k%03d", F.col("id") % 100).alias("k"), F.col("id").alias("n"))
    rows = rows.unionByName(spark.createDataFrame([(None, 7)], "k string, n long"))
    ranked, rank = layout._distinct_rank(rows, "k", 8)
    got = {r["k"]: r["rank"] for r in ranked.select("k", rank.alias("rank")).collect()}
    assert got == {k: place * 256 // 101 for place, k in enumerate([None] + [f"k{k:03d}" for k in range(100)])}
    assert sorted(map(tuple, layout.zorder(rows, ["k", "n"], 5).collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_first_merge_into_an_empty_table(spark):
    lh = Lakehouse(spark, fresh_folder(spark, "test-lake"))
    rows = spark.createDataFrame([(1, "a")], "k long, v string")
    lh.create_keyed(rows.limit(0), "silver", "empty", "WRITE", "k")
    assert lh.read("silver", "empty").count() == 0 == spark.table("silver.empty").count()
    lh.merge_parts(rows.withColumn("hit", F.lit(True)), "silver", "empty", "MERGE", "hit")
    assert [tuple(r) for r in spark.table("silver.empty").collect()] == [(1, "a")]
