"""Streaming jobs over the landing folders.

Every job drains what has landed and stops (``availableNow``), and waits
for the stop, so a scheduled run leaves its tables complete. Tables that only
grow are written by Spark's streaming file sink, which writes every row exactly
once; such a table belongs to one checkpoint. Tables that are merged go through
``foreachBatch`` with merges that can be repeated, so a micro-batch replayed
after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystrata.functions.columns import event_timestamp, plain_number, utc_date
from paystrata.operators import changes
from paystrata.operators.latest import latest_per_key
from paystrata.plans import layers
from paystrata.plans.enrichment import latest_salary
from paystrata.operators.lineage import cut_lineage
from paystrata.schemas import EMPLOYEE_COLUMNS, EMPLOYEES, SALARY_EVENT_TEXT
from paystrata.sources.lakehouse import Lakehouse
from paystrata.streaming.sources import csv_landing_stream

LINE_NO = T.StructField("line_no", T.IntegerType())

# Landed employee change files: the eight employee columns and the line number.
EMPLOYEE_FEED = T.StructType(list(EMPLOYEES.fields) + [LINE_NO])

# Landed salary change files: six columns kept as text (ids as numbers) and the line number.
SALARY_FEED = T.StructType(list(SALARY_EVENT_TEXT.fields) + [LINE_NO])

WATERMARK_DELAY = "1 day"

# Files one micro-batch takes when the result does not depend on batch
# boundaries; bounds the size of a batch after a long outage.
FILES_PER_BATCH = 1000


def _drain(stream_writer, lh: Lakehouse, layer: str, name: str) -> None:
    """Take every available file, wait for the stop, then point the catalog view at the result."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if lh.exists(layer, name):
        lh.publish(layer, name)


def _append(rows: DataFrame, lh: Lakehouse, layer: str, name: str, checkpoint: str) -> None:
    """Append every available row to a streamed table through Spark's file sink."""
    lh.create_streamed(rows.schema, layer, name)
    writer = rows.writeStream.format("parquet").option("path", lh.table_dir(layer, name))
    _drain(writer.option("checkpointLocation", checkpoint), lh, layer, name)


def _feed_columns(df: DataFrame) -> DataFrame:
    """Rename the source lineage to the feed's own names: landing_file and landed_at."""
    return df.withColumnRenamed("_source_file", "landing_file").withColumnRenamed("_landed_at", "landed_at")


# -- bronze.employees_updates ----------------------------------------------------

def ingest_employee_updates(
    spark: SparkSession, landing_dir: str, lh: Lakehouse, checkpoint: str, max_files: int | None = FILES_PER_BATCH
) -> None:
    """Append every landed employee change line to bronze.employees_updates with lineage.

    Lineage: ``_ingested_at`` (micro-batch time), ``_source_file`` (file
    name), ``_landed_at`` (file arrival) and ``_line_no`` (line in the file),
    the last two so later merges can order the lines. Nothing is validated,
    dropped, trimmed or deduplicated: a line sent twice is stored twice.
    """
    stream = csv_landing_stream(spark, landing_dir, EMPLOYEE_FEED, checkpoint, max_files).select(
        *EMPLOYEE_COLUMNS, "_ingested_at", "_source_file", "_landed_at", F.col("line_no").alias("_line_no")
    )

    _append(stream, lh, "bronze", "employees_updates", checkpoint)


# -- gold.live_salary_updates ------------------------------------------------------

def typed_salary_events(raw: DataFrame) -> DataFrame:
    """Salary event text typed: plain numbers as doubles, ISO dates as UTC timestamps, else NULL."""
    return raw.withColumns(
        {
            "base_salary": plain_number("base_salary"),
            "bonus_pct": plain_number("bonus_pct"),
            "effective_date": event_timestamp("effective_date"),
        }
    )


LIVE_COLUMNS = ["salary_id", "employee_id", "base_salary", "bonus_pct", "effective_date", "currency"]


def stream_live_salaries(
    spark: SparkSession, landing_dir: str, lh: Lakehouse, checkpoint: str, max_files: int | None = FILES_PER_BATCH
) -> None:
    """Append typed salary events to gold.live_salary_updates under a one-day event-time watermark.

    No stateful operator follows the watermark, so it removes no row: late
    events, re-sent lines and unreadable values are all kept.
    """
    stream = (
        typed_salary_events(csv_landing_stream(spark, landing_dir, SALARY_FEED, checkpoint, max_files))
        .withWatermark("effective_date", WATERMARK_DELAY)
        .select(*LIVE_COLUMNS)
    )

    _append(stream, lh, "gold", "live_salary_updates", checkpoint)


def stream_untyped_salaries(
    spark: SparkSession, landing_dir: str, lh: Lakehouse, checkpoint: str, max_files: int | None = FILES_PER_BATCH
) -> None:
    """Append salary files to bronze.salary_feed under the column types of the first delivery.

    No schema is declared: the files that arrive first decide the types, and
    restarts keep them. A later value that does not fit becomes NULL in its
    column and is kept, as it stands, in ``_rescued``.
    """
    _append(csv_landing_stream(spark, landing_dir, None, checkpoint, max_files), lh, "bronze", "salary_feed", checkpoint)


def rescued_values(feed: DataFrame) -> DataFrame:
    """One row per value of a streamed table that did not fit its column, with its file and line."""
    rescued = feed.select(F.col("_source_file").alias("landing_file"), "line_no", F.inline("_rescued"))
    return rescued.select("landing_file", F.col("line_no").cast("int").alias("line_no"), "column_name", "value")


# -- deduplicated salary events ------------------------------------------------------

DEDUP_COLUMNS = [
    "salary_id", "employee_id", "base_salary", "bonus_pct", "effective_date", "currency",
    "landing_file", "line_no", "landed_at",
]


def stream_deduplicated_salary_events(
    spark: SparkSession, landing_dir: str, lh: Lakehouse, checkpoint: str, max_files: int | None = FILES_PER_BATCH
) -> None:
    """Append each salary id's first line (by arrival, file, line) once, across all files and restarts.

    The state store inside the checkpoint keeps the first line of every id,
    with no watermark, so it never expires. A micro-batch reports the ids it
    met; those first seen in this very batch are new and are appended. Files
    are taken oldest first, so the result does not depend on how they fall
    into batches.
    """
    stream = _feed_columns(csv_landing_stream(spark, landing_dir, SALARY_FEED, checkpoint, max_files))
    others = [c for c in DEDUP_COLUMNS if c not in ("landed_at", "landing_file", "line_no")]
    met = stream.groupBy("salary_id").agg(
        F.min(F.struct("landed_at", "landing_file", "line_no", *others)).alias("line"),
        F.min("_ingested_at").alias("first_seen"),
        F.max("_ingested_at").alias("last_seen"),
    )

    lh.create_streamed(stream.select(*DEDUP_COLUMNS).schema, "silver", "salary_events_dedup")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter("first_seen = last_seen").select("line.*").select(*DEDUP_COLUMNS)
        lh.append_batch(new, "silver", "salary_events_dedup", batch_id)

    _drain(met.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint), lh, "silver", "salary_events_dedup")


# -- latest salary event per employee (upsert) ---------------------------------------------

def _event_order():
    return [
        F.col("effective_date").desc_nulls_last(),
        F.col("landed_at").desc(),
        F.col("landing_file").desc(),
        F.col("line_no").desc(),
    ]


LATEST_EVENT_COLUMNS = ["employee_id", "salary_id", "base_salary", "bonus_pct", "effective_date", "landed_at"]


def stream_latest_salary(
    spark: SparkSession, landing_dir: str, lh: Lakehouse, checkpoint: str, max_files: int | None = FILES_PER_BATCH
) -> None:
    """Keep gold.live_latest_salary: each employee's newest event, upserted per micro-batch.

    Newest is the greatest effective date (NULL dates last), then the latest
    file and line. Each micro-batch is reduced to one row per employee, then
    merged with the table's current rows for the same keys.
    """
    stream = typed_salary_events(
        _feed_columns(csv_landing_stream(spark, landing_dir, SALARY_FEED, checkpoint, max_files))
    ).filter(F.col("employee_id").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        ranked = batch.select(*LATEST_EVENT_COLUMNS, "landing_file", "line_no").withColumn(changes.CHANGED, F.lit(True))
        table = ("gold", "live_latest_salary")
        if not lh.exists(*table):
            newest = latest_per_key(ranked, ["employee_id"], _event_order()).drop(changes.CHANGED)
            lh.create_keyed(cut_lineage(newest, "latest-salaries"), *table, "CREATE", "employee_id")
            return
        current = lh.rows_with(*table, batch).withColumn(changes.CHANGED, F.lit(False))
        merged = latest_per_key(ranked.unionByName(current), ["employee_id"], _event_order())
        lh.merge_parts(merged, *table, "STREAMING MERGE", changes.CHANGED)

    _drain(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), lh, "gold", "live_latest_salary")


# -- reconciliation of the stream against the batch salary history ----------------------

RECONCILIATION_COLUMNS = ["employee_id", "batch_latest_base", "stream_events", "stream_latest_base"]


def stream_payroll_reconciliation(
    spark: SparkSession,
    landing_dir: str,
    salaries: DataFrame,
    lh: Lakehouse,
    checkpoint: str,
    max_files: int | None = FILES_PER_BATCH,
) -> None:
    """Keep gold.payroll_reconciliation: per employee, batch latest pay beside the streamed events.

    The stream is joined with the batch table's latest salary per employee
    (a stream-static join), then aggregated per employee in the state store:
    event count and the newest event's base salary. Each micro-batch upserts
    the employees it changed. Employees found only in the batch history are
    added on the first run with NULL stream columns.
    """
    batch_latest = latest_salary(salaries).select(
        "employee_id", F.col("base_salary").alias("batch_latest_base")
    )
    events = typed_salary_events(
        _feed_columns(csv_landing_stream(spark, landing_dir, SALARY_FEED, checkpoint, max_files))
    ).filter(F.col("employee_id").isNotNull())
    newest = F.struct(
        F.col("effective_date").isNotNull().alias("_dated"),
        "effective_date",
        "landed_at",
        "landing_file",
        "line_no",
        "base_salary",
    )
    joined = events.join(batch_latest, "employee_id", "left")
    running = joined.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("stream_events"),
        F.max(newest).alias("_newest"),
        F.first("batch_latest_base").alias("batch_latest_base"),
    )
    if not lh.exists("gold", "payroll_reconciliation"):
        seed = batch_latest.select(
            "employee_id",
            "batch_latest_base",
            F.lit(None).cast("bigint").alias("stream_events"),
            F.lit(None).cast("double").alias("stream_latest_base"),
        )
        lh.create_keyed(seed, "gold", "payroll_reconciliation", "CREATE (batch history)", "employee_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(
            "employee_id",
            "batch_latest_base",
            F.col("stream_events").cast("bigint").alias("stream_events"),
            F.col("_newest.base_salary").alias("stream_latest_base"),
        )
        changed = changed.withColumn(changes.CHANGED, F.lit(True))
        lh.merge_parts(changed, "gold", "payroll_reconciliation", "STREAMING MERGE", changes.CHANGED)

    _drain(running.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint), lh, "gold", "payroll_reconciliation")


# -- daily windows ----------------------------------------------------------------------

def stream_daily_salary_windows(
    spark: SparkSession, landing_dir: str, lh: Lakehouse, checkpoint: str, max_files: int | None = FILES_PER_BATCH
) -> None:
    """Daily event counts and base-salary totals per event day, for closed days.

    A day is closed once the latest event time seen, minus one day, passes its
    end. Raises dated far ahead close days early, so late events still count:
    the state keeps one row for each day and never expires, and each
    micro-batch replaces the table. The totals do not depend on how the files
    fall into batches.
    """
    events = typed_salary_events(csv_landing_stream(spark, landing_dir, SALARY_FEED, checkpoint, max_files))
    daily = (
        events.filter(F.col("effective_date").isNotNull())
        .groupBy(utc_date("effective_date").alias("event_day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("base_salary").alias("total_base_salary"),
            F.max("effective_date").alias("latest"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        days = cut_lineage(batch, "event-days")
        seen = days.select(F.max(F.unix_timestamp("latest"))).first()[0] or 0
        closed = days.where((F.unix_date("event_day") + 2) * 86400 <= seen)
        closed = closed.select("event_day", "events", "total_base_salary")
        lh.commit(closed, "gold", "salary_events_daily", "STREAMING UPDATE", register=False)

    _drain(daily.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint), lh, "gold", "salary_events_daily")


# -- type 2 history, one landed file at a time ----------------------------------------------

def stream_history_per_file(spark: SparkSession, landing_dir: str, lh: Lakehouse, checkpoint: str) -> None:
    """Merge each landed employee change file into silver.employees as it arrives.

    One file per micro-batch, in arrival order; the apply date is the UTC
    date the file landed; within a file the last line of an employee wins.
    The history is written after every file, and a restart resumes after
    the last merged file. Each file reads and rewrites only the partitions of
    the employees it names.
    """
    stream = _feed_columns(csv_landing_stream(spark, landing_dir, EMPLOYEE_FEED, checkpoint, max_files=1))

    def write(batch: DataFrame, batch_id: int) -> None:
        file = batch.select("landing_file", utc_date("landed_at").alias("apply_date")).first()
        if file is not None:
            layers.merge_history(lh, batch, file.apply_date, f"MERGE ({file.landing_file})")

    _drain(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), lh, "silver", "employees")
