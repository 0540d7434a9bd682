"""The scheduled daily run of the whole HR flow, and a census of its tables.

Order: the three bronze ingests; both landing streams until every landed
file is taken (and awaited); enrichment from bronze.employees, so only rows
passing the employment-type check; the type 2 history seeded if absent and
merged with the lines of the change feed that are new; when access lists are given, the policies on the
silver tables; and the gold views, which count all rows. Rerunning with no new files
changes no table's rows: the ingests overwrite with the same rows, the
streams find no new file, and the history merge no new line.
"""

from __future__ import annotations

import datetime as dt
import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.plans import layers, reports
from paystrata.sources.lakehouse import Lakehouse
from paystrata.streaming import jobs as streams


@dataclass
class RefreshInputs:
    """Where one run reads from: the three exports and the two landing folders."""

    employees: DataFrame
    salaries: DataFrame
    departments: DataFrame
    employee_landing: str
    salary_landing: str
    group_members: DataFrame | None = None
    row_entitlements: DataFrame | None = None


def daily_refresh(
    lh: Lakehouse,
    inputs: RefreshInputs,
    checkpoints: str,
    as_of: str | dt.date,
    apply_date: str | dt.date,
) -> DataFrame:
    """Run the flow into ``lh`` and return the budget status report over its enrichment."""
    spark = lh.spark
    started = layers.run_start()
    layers.land_employees(lh, inputs.employees, started)
    layers.land_salaries(lh, inputs.salaries, started)
    layers.land_departments(lh, inputs.departments, started)
    streams.ingest_employee_updates(spark, inputs.employee_landing, lh, f"{checkpoints}/bronze_employees_updates")
    streams.stream_live_salaries(spark, inputs.salary_landing, lh, f"{checkpoints}/gold_live_salary_updates")
    layers.build_enriched(lh, as_of)
    bronze_employees = layers.without_lineage(lh.read("bronze", "employees"))
    layers.seed_history(lh, bronze_employees, as_of)
    merge_new_updates(lh, f"{checkpoints}/silver_employees", apply_date)
    if inputs.group_members is not None and inputs.row_entitlements is not None:
        layers.land_policies(lh, inputs.group_members, inputs.row_entitlements)
        layers.guard_silver(lh)
    layers.publish_gold(lh)
    return reports.budget_status(spark.table(lh.qualified("gold", "headcount_vs_budget")))


def merge_new_updates(lh: Lakehouse, checkpoint: str, apply_date: str | dt.date) -> None:
    """Merge the lines that bronze.employees_updates gained since the last run into the history, all at once."""
    source = lh.read("bronze", "employees_updates")
    lines = lh.spark.readStream.schema(source.schema).parquet(lh.table_dir("bronze", "employees_updates"))
    feed = lines.withColumnsRenamed({"_source_file": "landing_file", "_landed_at": "landed_at", "_line_no": "line_no"})

    def merge(batch: DataFrame, batch_id: int) -> None:
        layers.merge_history(lh, batch, apply_date)

    writer = feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


LAYERS = ("bronze", "silver", "gold")


def layer_census(lh: Lakehouse) -> DataFrame:
    """Row count of every table and report that the catalog holds in the bronze, silver and gold layers.

    Guarded tables are counted with all their rows. The counts are combined
    with ``unionByName``, so the whole census is one job.
    """
    spark = lh.spark
    parts = [
        spark.table(lh.all_rows(layer, name)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer in LAYERS
        for name in lh.tables(layer)
    ]
    return functools.reduce(DataFrame.unionByName, parts)
