"""SQL policy functions agree with the DataFrame policies, plain reads are guarded; folder inventory."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from row_checks import rows_of_spark
from paystrata.operators.policy import filter_departments, mask_columns, member_sql
from paystrata.plans import enrichment, layers
from paystrata.session import fresh_folder
from paystrata.sources.lakehouse import Lakehouse


def _reader(spark, folder):
    def read(name):
        return spark.read.parquet(f"{folder}/{name}.parquet")

    return read


def _sorted(df):
    return sorted(rows_of_spark(df), key=str)


def test_sql_functions_match_dataframe_policies(spark, sf01):
    lh = Lakehouse(spark, fresh_folder(spark, "test-lake"))
    read = _reader(spark, sf01)
    members, entitlements = read("group_members"), read("row_entitlements")
    layers.land_policies(lh, members, entitlements)
    enriched = enrichment.enrich(read("employees"), read("salaries"), read("departments"), as_of="2026-07-01")
    lh.commit(enriched, "silver", "employees_enriched", "WRITE")
    # "nobody@example.org" is a made-up reader that no access list names.
    readers = [r.principal for r in members.select("principal").distinct().collect()] + ["nobody@example.org"]
    for reader in readers:
        admin = member_sql("access.group_members", f"'{reader}'", "hr_admin")
        sees = member_sql("access.group_members", f"'{reader}'", "pii_hr_access")
        via_sql = spark.sql(
            f"SELECT * FROM silver.employees_enriched WHERE silver.dept_row_filter(department_id, '{reader}', {admin})"
        )
        via_df = filter_departments(lh.read("silver", "employees_enriched"), members, entitlements, reader)
        assert _sorted(via_sql) == _sorted(via_df), reader
        masked_sql = spark.sql(
            f"SELECT employee_id, silver.mask_pii_string(full_name, {sees}) AS full_name "
            f"FROM silver.employees_enriched"
        )
        masked_df = mask_columns(lh.read("silver", "employees_enriched").select("employee_id", "full_name"),
                                 members, reader, ["full_name"])
        assert _sorted(masked_sql) == _sorted(masked_df), reader


@pytest.fixture()
def guarded(spark, sf01):
    """Silver tables in databases of their own, guarded after the access lists named the current user."""
    lh = Lakehouse(spark, fresh_folder(spark, "test-lake"), database_prefix="guarded_")
    read = _reader(spark, sf01)
    enriched = enrichment.enrich(read("employees"), read("salaries"), read("departments"), as_of="2026-07-01")
    lh.commit(enriched, "silver", "employees_enriched", "WRITE")
    layers.seed_history(lh, read("employees"), "2026-07-01")

    def guard(groups=(), departments=()):
        me = spark.sql("SELECT current_user()").first()[0]
        members = spark.createDataFrame([(me, g) for g in groups], "principal string, group_name string")
        own = spark.createDataFrame([(me, d) for d in departments], "principal string, department_id string")
        layers.land_policies(lh, members, own)
        layers.guard_silver(lh)
        return lh

    yield guard
    lh.drop_databases()


def test_plain_reads_are_guarded(spark, guarded):
    lh = guarded()
    people, enriched = "guarded_silver.employees", "guarded_silver.employees_enriched"
    total = lh.read("silver", "employees_enriched").count()
    assert spark.table(enriched).isEmpty() and spark.table(f"{enriched}_secured").isEmpty()
    assert spark.table(people).filter("full_name IS NOT NULL OR email IS NOT NULL").isEmpty()
    assert spark.table(people).count() == lh.read("silver", "employees").count()
    guarded(departments=["D0007"])
    assert {r[0] for r in spark.table(enriched).select("department_id").distinct().collect()} == {"D0007"}
    guarded(groups=["hr_admin", "pii_hr_access"])
    assert spark.table(enriched).count() == total
    assert not spark.table(people).filter("full_name IS NOT NULL").isEmpty()


def test_a_new_version_stays_guarded_and_gold_counts_all_rows(spark, guarded):
    lh = guarded()
    current = lh.read("silver", "employees_enriched")
    lh.commit(current, "silver", "employees_enriched", "WRITE")
    assert spark.table("guarded_silver.employees_enriched").isEmpty()
    layers.land_departments(lh, current.select("department_id", "department_name", "location", "head_count_budget").distinct(), layers.run_start())
    layers.publish_gold(lh)
    counted = spark.table("guarded_gold.dept_payroll_summary").agg(F.sum("employee_count")).first()[0]
    assert counted == current.count()


def test_a_reader_without_a_name_has_no_rights(spark, guarded):
    lh = guarded(groups=["hr_admin"])
    assert layers.read_as(lh, "employees_enriched", None, own_departments=True).isEmpty()
    assert layers.read_as(lh, "employees", None, mask=True).filter("full_name IS NOT NULL").isEmpty()


def test_reads_list_only_current_folders(spark):
    lh = Lakehouse(spark, fresh_folder(spark, "test-lake"), register=False)
    for k in range(4):
        lh.commit(spark.range(k, k + 1), "bronze", "t", "WRITE")
    folders = {f.rsplit("/", 2)[1] for f in lh.read("bronze", "t").inputFiles()}
    assert folders == {"_version=3"}
    assert sorted(r.id for r in lh.read("bronze", "t").collect()) == [3]
