"""Reading the HR exports and feeds from a dataset folder.

A dataset folder holds one Parquet file (or folder of files) per table, named
``<table>.parquet``. Every table is read under its declared schema, so a
column whose stored type drifts fails loudly instead of changing type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paystrata.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the dataset folder under its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_export(spark: SparkSession, path: str, schema: T.StructType | None, fmt: str = "parquet") -> DataFrame:
    """A raw export in Parquet or headed CSV, under its declared schema.

    Without one (``None``), a CSV export is read under the types that all its
    values fit (see :func:`paystrata.sources.inference.read_inferred`).

    CSV is read with RFC 4180 quoting, multi-line values allowed, and header
    names checked against the schema so a file with reordered columns fails
    instead of silently swapping values.
    """
    if fmt == "parquet":
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if fmt == "csv" and schema is None:
        from paystrata.sources.inference import read_inferred

        return read_inferred(spark, path)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .options(**CSV_READ_OPTIONS)
            .csv(path)
        )
    raise ValueError(f"unsupported export format: {fmt}")


# Options that make headed CSV round-trip every value: quotes are doubled,
# spaces are kept, and values may span lines. NULL is written as an empty
# unquoted field and the empty string as a quoted "" . On reading, an
# unquoted empty field becomes the NULL marker below (a value no field
# holds), which Spark turns into NULL, while a quoted "" stays "".
NULL_MARKER = "\u0000null\u0000"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": NULL_MARKER,
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = 500_000) -> None:
    """Write ``df`` as headed CSV files that :func:`read_export` reads back unchanged.

    Values may hold line breaks, so a file is read by one task; ``rows_per_file``
    bounds what that task gets.
    """
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)
