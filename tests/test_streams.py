"""Landing-folder streams on small made-up files: restart safety, schema pinning, archiving."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from paystrata.session import fresh_folder
from paystrata.sources.lakehouse import Lakehouse
from paystrata.streaming import jobs as streams

HEADER = "employee_id,full_name,email,department_id,job_title,hire_date,employment_type,manager_id,line_no\n"


def _land(folder: str, name: str, lines: list[str], when: int) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(HEADER + "".join(lines))
    os.utime(path, (when, when))


def test_update_stream_restart_adds_only_new_files(spark, tmp_path):
    # Made-up change lines for the test.
    landing = str(tmp_path / "landing")
    _land(landing, "a.csv", ["1,Ann,a@x,D1,Clerk,2020-01-01,full_time,,1\n", "2,Bo,b@x,D1,Lead,2021-01-01,contract,1,2\n"], 1_780_000_000)
    root = fresh_folder(spark, "test-stream")
    lh = Lakehouse(spark, f"{root}/lake")
    checkpoint = f"{root}/cp"
    streams.ingest_employee_updates(spark, landing, lh, checkpoint)
    streams.ingest_employee_updates(spark, landing, lh, checkpoint)
    assert lh.read("bronze", "employees_updates").count() == 2
    _land(landing, "b.csv", ["1,Ann,a@x,D1,Clerk,2020-01-01,full_time,,1\n"], 1_780_100_000)
    streams.ingest_employee_updates(spark, landing, lh, checkpoint)
    rows = lh.read("bronze", "employees_updates").collect()
    assert len(rows) == 3
    assert sorted(r._source_file for r in rows) == ["a.csv", "a.csv", "b.csv"]
    assert sorted(r._line_no for r in rows) == [1, 1, 2]
    assert spark.table("bronze.employees_updates").count() == 3


def test_archived_files_leave_the_landing_folder(spark, tmp_path):
    # Made-up change lines for the test.
    landing = str(tmp_path / "landing")
    archive = str(tmp_path / "archive" / "landed")
    _land(landing, "a.csv", ["7,Cy,c@x,D2,Clerk,2020-01-01,full_time,,1\n"], 1_780_000_000)
    root = fresh_folder(spark, "test-stream")
    lh = Lakehouse(spark, f"{root}/lake")

    def write(df, batch_id):
        lh.append_batch(df.drop("_ingested_at"), "bronze", "t", batch_id)

    lh.create_streamed(T.StructType(streams.EMPLOYEE_FEED.fields[:1]), "bronze", "t")
    for round_no in range(2):
        if round_no == 1:
            _land(landing, "b.csv", ["8,Di,d@x,D2,Clerk,2020-01-01,full_time,,1\n"], 1_780_100_000)
        stream = streams.csv_landing_stream(spark, landing, streams.EMPLOYEE_FEED, f"{root}/cp", archive_dir=archive)
        query = (
            stream.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{root}/cp")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    assert lh.read("bronze", "t").count() == 2
    archived = [f for _, _, files in os.walk(archive) for f in files if f.endswith(".csv")]
    assert "a.csv" not in os.listdir(landing) and "a.csv" in archived


def test_a_stream_without_files_leaves_an_empty_table(spark, tmp_path):
    lh = Lakehouse(spark, fresh_folder(spark, "test-lake"))
    (tmp_path / "landing").mkdir()
    streams.ingest_employee_updates(spark, str(tmp_path / "landing"), lh, fresh_folder(spark, "cp"))
    assert lh.read("bronze", "employees_updates").count() == 0 == spark.table("bronze.employees_updates").count()


def test_first_delivery_decides_the_types_for_good(spark, tmp_path):
    # Made-up salary lines; the first delivery has two files.
    header = "salary_id,base_salary,effective_date,line_no\n"
    landing = tmp_path / "landing"
    landing.mkdir()

    def land(name: str, lines: str, when: int) -> None:
        (landing / name).write_text(header + lines)
        os.utime(landing / name, (when, when))

    land("z1.csv", "1,10.50,2020-01-01,1\n2,7,2021-02-03,2\n", 1_780_000_000)
    land("z2.csv", "3,,2020-02-29,1\n", 1_780_000_000)
    land("a.csv", '4,"1,000.00",2020-01-01,1\n007,8,2020-02-30,2\n', 1_780_000_100)
    lh, checkpoint = Lakehouse(spark, fresh_folder(spark, "test-lake")), fresh_folder(spark, "cp")
    streams.stream_untyped_salaries(spark, str(landing), lh, checkpoint, max_files=1)
    # Alone, this file would be read as texts.
    land("b.csv", 'x," 9",,1\n5,9,"",2\n', 1_780_000_200)
    streams.stream_untyped_salaries(spark, str(landing), lh, checkpoint, max_files=1)
    feed = lh.read("bronze", "salary_feed")
    assert [f.dataType.simpleString() for f in feed.schema.fields[:4]] == ["int", "double", "date", "int"]
    assert sorted(r.salary_id for r in feed.where("salary_id IS NOT NULL").collect()) == [1, 2, 3, 4, 5]
    assert sorted(map(tuple, streams.rescued_values(feed).collect())) == [
        ("a.csv", 1, "base_salary", "1,000.00"), ("a.csv", 2, "effective_date", "2020-02-30"), ("a.csv", 2, "salary_id", "007"),
        ("b.csv", 1, "base_salary", " 9"), ("b.csv", 1, "salary_id", "x"), ("b.csv", 2, "effective_date", ""),
    ]
