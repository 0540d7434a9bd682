"""Batch jobs over a dataset folder.

Each job takes a session and the folder holding the HR tables (one
``<table>.parquet`` per table), reads what it needs under the declared
schemas and returns the result as a lazy DataFrame. Jobs that publish tables
write them to a fresh lakehouse under the session's shared checkpoint
folder, so repeated runs never overwrite each other's files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.operators import changes
from paystrata.plans import (
    audits, budgets, enrichment, forecast, history, identity, layers, models, org, pay, release, repair, reports, secured, sketches, timeline,
)
from paystrata.schemas import EMPLOYEE_COLUMNS, EMPLOYEES
from paystrata.session import fresh_folder
from paystrata.sources.datasets import read_export, read_table, write_csv
from paystrata.sources.lakehouse import Lakehouse
from paystrata.streaming.jobs import typed_salary_events

# The date the HR data describes; reports are computed as of this day.
AS_OF = "2026-07-01"

# Stands for a reader that was not given; an empty or NULL name is a reader without rights.
ANY_READER = object()


def _enriched(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return enrichment.enrich(
        read_table(spark, data_dir, "employees"),
        read_table(spark, data_dir, "salaries"),
        read_table(spark, data_dir, "departments"),
        as_of=AS_OF,
        **kw,
    )


@contextmanager
def _own_catalog(spark: SparkSession) -> Iterator[Lakehouse]:
    """A fresh lakehouse with catalog databases of its own, which go once the report is planned.

    A report never re-points the shared bronze, silver and gold views.
    """
    lh = Lakehouse(spark, fresh_folder(spark, "lakehouse"), database_prefix=f"report_{uuid.uuid4().hex[:12]}_")
    try:
        yield lh
    finally:
        lh.drop_databases()


def _gold_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A published gold view over silver.employees_enriched written from the exports."""
    with _own_catalog(spark) as lh:
        lh.commit(_enriched(spark, data_dir), "silver", "employees_enriched", "WRITE")
        layers.land_departments(lh, read_table(spark, data_dir, "departments"), layers.run_start())
        layers.publish_gold(lh)
        return spark.table(lh.qualified("gold", name))


def employees_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver table rows: paid employees with tenure, latest salary, total compensation and department."""
    lh = new_lakehouse(spark)
    lh.commit(_enriched(spark, data_dir), "silver", "employees_enriched", "WRITE")
    return lh.read("silver", "employees_enriched")


def latest_salary_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee id's current salary record from the effective-dated history."""
    return enrichment.latest_salary(read_table(spark, data_dir, "salaries"))


def tenure_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee row's tenure in years at the report date."""
    from paystrata.functions.columns import tenure_years as tenure

    emp = read_table(spark, data_dir, "employees")
    return emp.select("employee_id", "hire_date", tenure("hire_date", AS_OF).alias("tenure_years"))


def total_compensation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly total compensation (base plus bonus) of every salary record."""
    from paystrata.functions.columns import total_compensation as comp

    sal = read_table(spark, data_dir, "salaries")
    return sal.select("salary_id", "employee_id", comp().alias("total_monthly_compensation"))


def dept_payroll_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, total and mean monthly pay per department name and location, largest payroll first.

    Read from the published view gold.dept_payroll_summary.
    """
    return reports.order_by_payroll(_gold_view(spark, data_dir, "dept_payroll_summary"))


def headcount_vs_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every department's headcount against its budgeted headcount, read from the published view."""
    return _gold_view(spark, data_dir, "headcount_vs_budget")


def budget_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments labelled over or within budget, largest overrun first."""
    return reports.budget_status(headcount_vs_budget(spark, data_dir))


def payroll_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total payroll per department and pay currency, unconverted."""
    return reports.payroll_by_currency(_enriched(spark, data_dir, extra_salary_columns=("currency",)))


def headcount_by_employment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid employees per department and employment type."""
    return reports.headcount_by_employment_type(_enriched(spark, data_dir))


def location_budget_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments, budget and headcount per location plus a grand total."""
    return reports.location_budget_rollup(
        reports.headcount_vs_budget(read_table(spark, data_dir, "departments"), _enriched(spark, data_dir))
    )


def tenure_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and mean pay per department and tenure band."""
    return reports.tenure_band_distribution(_enriched(spark, data_dir))


def top_paid_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-paid employee rows of each department, ties kept."""
    return reports.top_paid_per_department(_enriched(spark, data_dir))


def compensation_vs_department_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each paid row's compensation beside its department's mean."""
    return reports.compensation_vs_department_avg(_enriched(spark, data_dir))


def hires_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct employees hired per department and calendar month."""
    return reports.hires_by_month(read_table(spark, data_dir, "employees"))


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def employment_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows whose employment type fails the allowed-values check."""
    return audits.employment_type_violations(read_table(spark, data_dir, "employees"))


def email_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses shared by different employees, ignoring case and outer spaces."""
    return audits.email_conflicts(read_table(spark, data_dir, "employees"))


def employees_without_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with no salary record, who drop out of payroll and headcount."""
    return audits.employees_without_salary(*_t(spark, data_dir, "employees", "salaries"))


def unknown_department_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows with a missing or unknown department, hinting near matches."""
    return audits.unknown_department_employees(*_t(spark, data_dir, "employees", "departments"))


def orphan_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary records that point at no known employee."""
    return audits.orphan_salaries(*_t(spark, data_dir, "employees", "salaries"))


def salary_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary records with missing, impossible or suspicious values."""
    return audits.salary_anomalies(read_table(spark, data_dir, "salaries"), as_of=AS_OF)


def duplicate_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee ids on several rows, as exact copies or conflicting rows."""
    return audits.duplicate_employee_ids(read_table(spark, data_dir, "employees"))


def update_feed_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-feed lines sent more than once, with their first and last file."""
    return audits.update_feed_resends(read_table(spark, data_dir, "employees_updates"))


def new_hires_from_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees in the change feed that the export does not have."""
    return audits.new_hires_from_updates(*_t(spark, data_dir, "employees", "employees_updates"))


def title_changes_from_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-feed lines carrying a new job title for a known employee."""
    return audits.title_changes_from_updates(*_t(spark, data_dir, "employees", "employees_updates"))


def manager_span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct reports per manager and whether the manager is an employee."""
    return audits.manager_span_of_control(read_table(spark, data_dir, "employees"))


def manager_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-managed employees and managers that are not employees."""
    return audits.manager_reference_check(read_table(spark, data_dir, "employees"))


def late_salary_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary events taking effect more than a day before their file arrived."""
    return audits.late_salary_events(read_table(spark, data_dir, "salary_events"))


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file of both feeds with line count, arrival and status."""
    return audits.landing_inventory(*_t(spark, data_dir, "employees_updates", "salary_events"))


def salary_as_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's salary record in force on 2026-01-01."""
    return audits.salary_as_of_date(*_t(spark, data_dir, "employees", "salaries"), as_of="2026-01-01")


def _reader_sql(lh: Lakehouse, pii: bool | None) -> str:
    """SQL for the reader shown a report: the smallest principal of the wanted kind."""
    members, entitled = lh.qualified("access", "group_members"), lh.qualified("access", "row_entitlements")
    if pii is None:
        return f"(SELECT min(principal) FROM {members} WHERE group_name = 'pii_hr_access')"
    admins = f"(SELECT principal FROM {members} WHERE group_name = 'hr_admin')"
    pii_filter = f" AND principal IN (SELECT principal FROM {members} WHERE group_name = 'pii_hr_access')" if pii else ""
    return (
        f"(SELECT min(principal) FROM {entitled} WHERE principal IS NOT NULL "
        f"AND principal NOT IN {admins}{pii_filter})"
    )


def _seen_by(spark: SparkSession, data_dir: str, name: str, reader: str | None | object, pii: bool | None, **policy: bool) -> DataFrame:
    """A guarded silver table as ``reader`` sees it, by default the smallest principal of the wanted kind."""
    with _own_catalog(spark) as lh:
        layers.land_policies(lh, *_t(spark, data_dir, "group_members", "row_entitlements"))
        if name == "employees":
            layers.seed_history(lh, read_table(spark, data_dir, "employees"), AS_OF)
        else:
            lh.commit(_enriched(spark, data_dir), "silver", name, "WRITE")
        if reader is ANY_READER:
            reader = spark.sql(f"SELECT {_reader_sql(lh, pii)}").first()[0]
        return layers.read_as(lh, name, reader, **policy)


def pii_column_mask(spark: SparkSession, data_dir: str, reader: str | None | object = ANY_READER) -> DataFrame:
    """Employee rows with names and e-mails hidden from readers without personal-data rights.

    For ``reader`` or else the smallest principal holding personal-data rights.
    """
    return _seen_by(spark, data_dir, "employees", reader, None, mask=True).select(*EMPLOYEE_COLUMNS)


def department_row_filter(spark: SparkSession, data_dir: str, reader: str | None | object = ANY_READER) -> DataFrame:
    """Enriched rows limited to one reader's departments (all for HR admins).

    For ``reader`` or else the smallest entitled principal that is no HR admin.
    """
    return _seen_by(spark, data_dir, "employees_enriched", reader, False, own_departments=True)


def secured_enriched(spark: SparkSession, data_dir: str, reader: str | None | object = ANY_READER) -> DataFrame:
    """Enriched rows under both the department filter and the personal-data mask.

    For ``reader`` or else the smallest entitled principal with personal-data
    rights that is no HR admin.
    """
    return _seen_by(spark, data_dir, "employees_enriched", reader, True, mask=True, own_departments=True)


def secured_payroll_summary(spark: SparkSession, data_dir: str, reader: str | None | object = ANY_READER) -> DataFrame:
    """The payroll summary over only the rows a reader may see."""
    tables = _t(spark, data_dir, "employees", "salaries", "departments", "group_members", "row_entitlements")
    reader = secured.first_entitled_non_admin(*tables[3:]) if reader is ANY_READER else F.lit(reader).cast("string")
    return secured.secured_payroll_summary(*tables, reader)


def secured_headcount_vs_budget(spark: SparkSession, data_dir: str, reader: str | None | object = ANY_READER) -> DataFrame:
    """Headcount against budget for the departments a reader may see."""
    members, entitlements, departments = _t(spark, data_dir, "group_members", "row_entitlements", "departments")
    reader = secured.first_entitled_non_admin(members, entitlements) if reader is ANY_READER else F.lit(reader).cast("string")
    enriched = _enriched(spark, data_dir)
    return secured.secured_headcount_vs_budget(departments, enriched, members, entitlements, reader)


def reader_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per principal: admin rights, personal-data rights and visible departments."""
    return secured.reader_access_summary(*_t(spark, data_dir, "group_members", "row_entitlements", "departments"))


# -- jobs that write versioned tables ----------------------------------------------

# The date the change feed is merged into the type 2 history.
APPLY_DATE = "2026-10-01"


def new_lakehouse(spark: SparkSession, label: str = "lakehouse") -> Lakehouse:
    """A fresh lakehouse under the shared checkpoint folder, without catalog entries."""
    return Lakehouse(spark, fresh_folder(spark, label), register=False)


def bronze_employees_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the employee export in bronze with lineage, quarantining failed rows."""
    lh = new_lakehouse(spark)
    layers.land_employees(lh, read_table(spark, data_dir, "employees"), layers.run_start())
    return lh.read("bronze", "employees")


def bronze_salaries_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the salary export in bronze with lineage."""
    lh = new_lakehouse(spark)
    layers.land_salaries(lh, read_table(spark, data_dir, "salaries"), layers.run_start())
    return lh.read("bronze", "salaries")


def bronze_departments_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the department master in bronze with lineage."""
    lh = new_lakehouse(spark)
    layers.land_departments(lh, read_table(spark, data_dir, "departments"), layers.run_start())
    return lh.read("bronze", "departments")


def employees_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 1 upsert of the change feed into the employee snapshot."""
    employees, updates = _t(spark, data_dir, "employees", "employees_updates")
    lh = new_lakehouse(spark)
    lh.commit(employees.select(*EMPLOYEE_COLUMNS), "silver", "employee_snapshot", "WRITE")
    merged = layers.upsert_employees(lh.read("silver", "employee_snapshot"), updates)
    lh.commit(merged, "silver", "employee_snapshot", "MERGE (upsert)")
    return lh.read("silver", "employee_snapshot")


def _bronze_employees_twice(spark: SparkSession, data_dir: str) -> Lakehouse:
    """bronze.employees written at version 0 from the export and version 1 from the upserted snapshot."""
    employees, updates = _t(spark, data_dir, "employees", "employees_updates")
    lh = new_lakehouse(spark)
    layers.land_employees(lh, employees, layers.run_start())
    layers.land_employees(lh, layers.upsert_employees(employees, updates), layers.run_start())
    return lh


def employees_version_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """bronze.employees read at version 0 after a later overwrite."""
    lh = _bronze_employees_twice(spark, data_dir)
    return lh.read("bronze", "employees", version=0).select(*EMPLOYEE_COLUMNS)


def employees_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions of bronze.employees with time, operation and rows."""
    return _bronze_employees_twice(spark, data_dir).history("bronze", "employees")


def csv_roundtrip_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee table written as CSV and read back under its schema."""
    folder = fresh_folder(spark, "csv-export")
    write_csv(read_table(spark, data_dir, "employees"), folder)
    return read_export(spark, folder, EMPLOYEES, fmt="csv")


def scd2_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 2 employee history seeded with one open row per employee row."""
    lh = new_lakehouse(spark)
    layers.seed_history(lh, read_table(spark, data_dir, "employees"), AS_OF)
    return lh.read("silver", "employees")


def _merged_history(spark: SparkSession, data_dir: str) -> Lakehouse:
    employees, updates = _t(spark, data_dir, "employees", "employees_updates")
    lh = new_lakehouse(spark)
    layers.seed_history(lh, employees, AS_OF)
    layers.merge_history(lh, updates, APPLY_DATE)
    return lh


def scd2_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 2 history after merging the change feed on 2026-10-01."""
    return _merged_history(spark, data_dir).read("silver", "employees")


def employee_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 2 history ordered by employee and validity start."""
    return history.employee_history_report(_merged_history(spark, data_dir).read("silver", "employees"))


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose type 2 history breaks the current-row or interval rules."""
    return history.scd2_integrity_check(_merged_history(spark, data_dir).read("silver", "employees"))


def headcount_as_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount per department on 2026-07-01 and 2026-10-01 from the history."""
    merged = _merged_history(spark, data_dir).read("silver", "employees")
    return history.headcount_as_of_dates(merged, [AS_OF, APPLY_DATE])


def _replayed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 2 history with every change file in effect from the day it landed."""
    return layers.replay_history(*_t(spark, data_dir, "employees", "employees_updates"), seed_date=AS_OF)


def title_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from one job title to another, counted over the history of all change files."""
    return history.title_change_counts(_replayed_history(spark, data_dir))


def employee_turnover_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires and closed rows per department and month of the history of all change files."""
    return history.turnover_by_month(_replayed_history(spark, data_dir), AS_OF)


def salary_events_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every salary event with the employee's title and department on its day."""
    events = typed_salary_events(read_table(spark, data_dir, "salary_events"))
    return history.salary_events_with_history(events, _replayed_history(spark, data_dir))


def enriched_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row changes of the enriched table between before and after the updates."""
    employees, updates, salaries, departments = _t(
        spark, data_dir, "employees", "employees_updates", "salaries", "departments"
    )
    lh = new_lakehouse(spark)
    before = lh.commit(enrichment.enrich(employees, salaries, departments, as_of=AS_OF), "silver", "employees_enriched", "WRITE")
    upserted = layers.upsert_employees(employees, updates)
    after = lh.commit(enrichment.enrich(upserted, salaries, departments, as_of=AS_OF), "silver", "employees_enriched", "WRITE")
    return changes.change_feed(
        lh.read("silver", "employees_enriched", version=before),
        lh.read("silver", "employees_enriched", version=after),
        "employee_id",
    )


def enriched_zorder_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched table after a Z-order rewrite on department and hire date."""
    lh = new_lakehouse(spark)
    lh.commit(_enriched(spark, data_dir), "silver", "employees_enriched", "WRITE")
    layers.compact_enriched(lh)
    return lh.read("silver", "employees_enriched")


# -- management hierarchy -----------------------------------------------------------

def org_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee's depth under its top manager, and that top manager."""
    return org.org_chain_depth(read_table(spark, data_dir, "employees"))


def manager_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose management chain loops back, with the loop's length."""
    return org.manager_cycles(read_table(spark, data_dir, "employees"))


def org_rollup_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct and all-level reports of every manager."""
    return org.org_rollup_headcount(read_table(spark, data_dir, "employees"))


def org_rollup_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and monthly payroll of each manager's whole organisation."""
    return org.org_rollup_payroll(*_t(spark, data_dir, "employees", "salaries"))


def salary_raise_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each salary change with the previous base salary and the raise in percent."""
    return audits.salary_raise_history(read_table(spark, data_dir, "salaries"))


# -- approximate aggregates ----------------------------------------------------------

def approx_distinct_employees_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct employees per department (HyperLogLog++)."""
    return sketches.approx_distinct_employees_by_department(read_table(spark, data_dir, "employees"))


def approx_salary_quantiles_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile pay per department."""
    return sketches.approx_salary_quantiles_by_department(_enriched(spark, data_dir))


def approx_top_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent job titles, ignoring case and outer spaces."""
    return sketches.top_job_titles(read_table(spark, data_dir, "employees"))


# -- learned views ----------------------------------------------------------------------

def salary_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary records with expected pay from a learned model and an outlier flag."""
    employees, salaries = _t(spark, data_dir, "employees", "salaries")
    return models.salary_outliers(models.salary_features(employees, salaries, AS_OF))


def title_normalization_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job-title spelling variants grouped under canonical titles."""
    return models.title_clusters(*_t(spark, data_dir, "employees", "employees_updates"))


def stale_salary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid employees whose current salary is more than 18 months old at the report date."""
    return audits.stale_salary_records(*_t(spark, data_dir, "employees", "salaries"), as_of=AS_OF)


# -- pay over time and identities --------------------------------------------------------

def employee_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """People listed under several employee ids, found by shared e-mail addresses or name and hire date."""
    return identity.identity_groups(read_table(spark, data_dir, "employees"))


def enriched_salary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched table after merging the landed salary changes in effect on 2026-10-01."""
    lh = new_lakehouse(spark)
    lh.create_keyed(_enriched(spark, data_dir), "silver", "employees_enriched", "WRITE", "employee_id")
    layers.merge_salary_events(lh, read_table(spark, data_dir, "salary_events"), APPLY_DATE)
    return lh.read("silver", "employees_enriched")


def payroll_cost_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's paid employees and payroll on the first of every month."""
    return pay.payroll_cost_by_month(*_t(spark, data_dir, "employees", "salaries"), until=AS_OF)


def retroactive_pay_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back pay owed because salary changes landed after the months they apply to."""
    return pay.retroactive_pay_due(*_t(spark, data_dir, "salaries", "salary_events"), until=APPLY_DATE)


def employee_pay_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee's periods of one title, department and base salary."""
    return timeline.pay_timeline(_replayed_history(spark, data_dir), *_t(spark, data_dir, "salaries", "salary_events"))


def budget_overrun_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each department went over its headcount budget while the employee changes landed."""
    return budgets.overrun_periods(*_t(spark, data_dir, "departments", "employees", "employees_updates"))


def anonymous_pay_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level pay with only such details as at least ten employees share."""
    return release.anonymous_pay(_enriched(spark, data_dir))


def payroll_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's expected payroll in the six months after January 2026."""
    return forecast.payroll_forecast(*_t(spark, data_dir, "employees", "salaries"), cutoff="2026-01-01")


def salary_events_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed salary changes read from badly written text; lines that stay unreadable go to quarantine as they stand."""
    lh = new_lakehouse(spark)
    layers.quarantine_salary_events(lh, read_table(spark, data_dir, "salary_events"))
    return repair.repair_salary_events(read_table(spark, data_dir, "salary_events"))
