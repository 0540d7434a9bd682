"""Tables in layered namespaces (bronze, silver, gold), kept as plain Parquet that Spark writes and reads.

A table is one of three kinds:

* a *snapshot* table is replaced as a whole. Each write fills a partition folder of
  its own, ``_version=<n>``, so earlier versions stay readable;
* a *keyed* table is partitioned by a hash of its key. A merge replaces only the
  partitions that hold changed rows, through Spark's dynamic partition overwrite;
* a *streamed* table only grows and is written by Spark's streaming file sink, or
  by batches that each own a partition.

A small audit table beside each table has one row for every version: when it was
written, by which operation and how many rows the table has since (streams are
noted once, when they start). A version exists once its audit row does, so a
write that fails half-way is never read.

Each table is also a view in the session catalog, ``<layer>.<table>``. One writer
for each table is assumed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystrata.operators.lineage import cut_lineage

VERSION_COLUMN = "_version"
PART_COLUMN = "_part"
BATCH_COLUMN = "_batch"

PART_FIELD = T.StructField(PART_COLUMN, T.IntegerType())

AUDIT_SCHEMA = (
    "version long, written_at timestamp, operation string, num_rows long, source string, kind string, columns string, key string, parts int"
)

# Input size of one partition of a keyed table.
PART_BYTES = 128 * 1024 * 1024

# Catalog names for other views of a table's rows: without its policy, and under all policies.
ALL_ROWS, SECURED = "_all_rows", "_secured"


def part_of(key: str, parts: int) -> Column:
    """The partition of a key value in a keyed table."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(parts)).cast("int")


def input_files(df: DataFrame) -> dict[str, tuple[int, int]]:
    """The files that ``df`` reads, each with its size and modification time, from one listing per folder."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    wanted = {jvm.org.apache.hadoop.fs.Path(f).toString() for f in df.inputFiles()}
    found = {}
    for folder in {name.rsplit("/", 1)[0] for name in wanted}:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        for status in path.getFileSystem(conf).listStatus(path):
            name = status.getPath().toString()
            if name in wanted:
                found[name] = (int(status.getLen()), int(status.getModificationTime()))
    return found


def input_fingerprint(df: DataFrame) -> str | None:
    """A digest of the files ``df`` reads: their paths, sizes and modification times.

    ``None`` when ``df`` reads no files (built in memory), so such inputs are
    always written.
    """
    files = input_files(df)
    return hashlib.sha256(repr(sorted(files.items())).encode()).hexdigest() if files else None


class Lakehouse:
    """A root folder of layered tables plus their catalog entries.

    ``database_prefix`` is prepended to the layer names in the catalog, so
    several lakehouses can share one session without clashing.
    """

    def __init__(self, spark: SparkSession, root: str, database_prefix: str = "", register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database_prefix = database_prefix
        self.register = register
        self._databases: set[str] = set()

    # -- names ------------------------------------------------------------
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def database(self, layer: str) -> str:
        return f"{self.database_prefix}{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def all_rows(self, layer: str, name: str) -> str:
        """The catalog view of a table's unfiltered rows: a second name once a policy guards the table's own."""
        guarded = f"{self.qualified(layer, name)}{ALL_ROWS}"
        return guarded if self.spark.catalog.tableExists(guarded) else self.qualified(layer, name)

    def _fs_path(self, path: str):
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    # -- audit ------------------------------------------------------------
    def _audit_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/audit/{layer}/{name}"

    def _last_write(self, layer: str, name: str) -> Row | None:
        """The newest audit row, ``None`` for a table that doesn't exist.

        Files are named after their version, so only the newest is read, without a Spark job.
        """
        fs, path = self._fs_path(f"{self._audit_dir(layer, name)}/[0-9]*.json")
        found = fs.globStatus(path)
        if not found:
            return None
        newest = fs.open(max((f.getPath() for f in found), key=lambda p: p.getName()))
        try:
            row = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(newest, "UTF-8"))
        finally:
            newest.close()
        return Row(**{c.split()[0]: row.get(c.split()[0]) for c in AUDIT_SCHEMA.split(", ")})

    def _record(self, layer: str, name: str, kind: str, columns: T.StructType, last: Row | None, operation: str, num_rows: int | None, **more) -> int:
        version = last.version + 1 if last else 0
        now = dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds")
        row = {"version": version, "written_at": now, "operation": operation, "num_rows": num_rows, "kind": kind, "columns": columns.json()} | more
        # The row gets its name once it is complete, so a half-written one is never read.
        fs, unfinished = self._fs_path(f"{self._audit_dir(layer, name)}/_{version:010d}-{uuid.uuid4().hex[:8]}")
        out = fs.create(unfinished)
        try:
            out.write(json.dumps(row).encode())
        finally:
            out.close()
        if not fs.rename(unfinished, self._fs_path(f"{self._audit_dir(layer, name)}/{version:010d}.json")[1]):
            raise RuntimeError(f"version {version} of {layer}.{name} has been written by someone else")
        return version

    def exists(self, layer: str, name: str) -> bool:
        """Whether the table has been created."""
        return self._last_write(layer, name) is not None

    def latest_version(self, layer: str, name: str) -> int | None:
        last = self._last_write(layer, name)
        return last.version if last else None

    def version_tag(self, *tables: tuple[str, str]) -> str:
        """A fingerprint of the current versions of some tables, for jobs that derive from them."""
        return ",".join(f"{layer}.{name}@{self.latest_version(layer, name)}" for layer, name in tables)

    def history(self, layer: str, name: str) -> DataFrame:
        """One row per version: when it was written, by which operation, and the table's row count."""
        rows = self.spark.read.schema(AUDIT_SCHEMA).json(self._audit_dir(layer, name))
        return rows.select("version", "written_at", "operation", "num_rows").orderBy("version")

    # -- write ------------------------------------------------------------
    def commit(self, df: DataFrame, layer: str, name: str, operation: str, source: str | None = None, register: bool | None = None) -> int | None:
        """Write ``df`` as the next version of a snapshot table and return its number.

        ``source`` is a fingerprint of the inputs (see :func:`input_fingerprint`).
        When the latest version was written from the same one, nothing is
        written and ``None`` is returned, so a rerun leaves the table as it is.
        ``register=False`` leaves the catalog view to a later :meth:`publish`.
        """
        last = self._last_write(layer, name)
        if source is not None and last is not None and last.source == source:
            return None
        counted = Observation()
        rows = df.observe(counted, F.count(F.lit(1)).alias("rows"))
        rows.write.mode("overwrite").parquet(f"{self.table_dir(layer, name)}/{VERSION_COLUMN}={last.version + 1 if last else 0}")
        version = self._record(layer, name, "snapshot", df.schema, last, operation, int(counted.get.get("rows", 0)), source=source)
        if register is not False:
            self.publish(layer, name)
        return version

    def create_keyed(self, df: DataFrame, layer: str, name: str, operation: str, key: str, parts: int | None = None) -> None:
        """Write ``df`` as a new keyed table, by default with a partition for every 128 MB that ``df`` reads."""
        if parts is None:
            parts = max(1, -(-sum(size for size, _ in input_files(df).values()) // PART_BYTES))
        rows = df.withColumn(PART_COLUMN, part_of(key, parts))
        self._write_parts(rows, layer, name, "static")
        self._record(layer, name, "keyed", df.schema, None, operation, self._count(layer, name, df.schema), key=key, parts=parts)
        self.publish(layer, name)

    def parts_with(self, layer: str, name: str, keys: DataFrame) -> list[int]:
        """The partitions of a keyed table that can hold the keys of ``keys``."""
        last = self._last_write(layer, name)
        if last.parts == 1:
            return [0]
        return [r[0] for r in keys.select(part_of(last.key, last.parts)).distinct().collect()]

    def rows_with(self, layer: str, name: str, keys: DataFrame) -> DataFrame:
        """All rows of a keyed table whose key is in ``keys``; only partitions that can hold them are read."""
        key = self._last_write(layer, name).key
        keys = keys.select(key).where(F.col(key).isNotNull())
        return self.read(layer, name, parts=self.parts_with(layer, name, keys)).join(keys, key, "left_semi")

    def merge_parts(self, rows: DataFrame, layer: str, name: str, operation: str, changed: str) -> int | None:
        """Replace all rows of some keys of a keyed table; returns the new version.

        ``rows`` are the next rows of these keys, with changed ones marked by the
        column ``changed``. Partitions without a marked row keep their files, and without
        any the table stays as it is (``None``). ``rows`` are stored before anything is
        replaced, and Spark replaces partitions only once their next files are complete.
        Merging the same rows again after a failure gives the same table.
        """
        last = self._last_write(layer, name)
        columns = T.StructType.fromJson(json.loads(last.columns))
        staged = cut_lineage(rows.withColumn(PART_COLUMN, part_of(last.key, last.parts)), "merged")
        parts = [r[0] for r in staged.where(changed).select(PART_COLUMN).distinct().collect()]
        if not parts:
            return None
        in_parts, names = F.col(PART_COLUMN).isin(parts), [*columns.fieldNames(), PART_COLUMN]
        table = self.spark.read.schema(T.StructType([*columns, PART_FIELD])).parquet(self.table_dir(layer, name))
        next_rows = staged.where(in_parts).select(names)
        merged = next_rows.select(F.col(last.key).alias("_merged"))
        others = table.where(in_parts).join(merged, F.col(last.key).eqNullSafe(F.col("_merged")), "left_anti")
        self._write_parts(others.select(names).unionByName(next_rows), layer, name, "dynamic")
        version = self._record(layer, name, "keyed", columns, last, operation, self._count(layer, name, columns), key=last.key, parts=last.parts)
        if not last.num_rows:
            self.publish(layer, name)  # the view of an empty table names no files
        return version

    def _write_parts(self, rows: DataFrame, layer: str, name: str, mode: str) -> None:
        # Unlike a repartition, this lets several tasks share a partition too large for one.
        writer = rows.hint("rebalance", F.col(PART_COLUMN)).write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy(PART_COLUMN).parquet(self.table_dir(layer, name))

    def _count(self, layer: str, name: str, columns: T.StructType) -> int:
        return self.spark.read.schema(columns).parquet(self.table_dir(layer, name)).count()

    def create_streamed(self, columns: T.StructType, layer: str, name: str) -> None:
        """Note a table that streams append to, if it is new; it is empty until the first batch."""
        if self._last_write(layer, name) is None:
            fs, path = self._fs_path(self.table_dir(layer, name))
            fs.mkdirs(path)
            self._record(layer, name, "streamed", columns, None, "CREATE (stream)", None)

    def append_batch(self, df: DataFrame, layer: str, name: str, batch_id: int) -> None:
        """Add a micro-batch to a streamed table, in a partition of its own that a replay overwrites."""
        df.write.mode("overwrite").parquet(f"{self.table_dir(layer, name)}/{BATCH_COLUMN}={batch_id}")

    # -- read -------------------------------------------------------------
    def read(self, layer: str, name: str, version: int | None = None, parts: list[int] | None = None) -> DataFrame:
        """The rows of a table; of a snapshot table also at an earlier ``version``, of a keyed one only some ``parts``."""
        last = self._last_write(layer, name)
        if last is None:
            raise LookupError(f"table {layer}.{name} does not exist under {self.root}")
        version = last.version if version is None else version
        if last.kind != "snapshot" and version != last.version:
            raise LookupError(f"{layer}.{name} is changed in place and keeps no earlier versions")
        folder = self._current_folder(last, layer, name)
        columns = T.StructType.fromJson(json.loads(last.columns))
        if version != last.version:
            return self.spark.read.parquet(f"{self.table_dir(layer, name)}/{VERSION_COLUMN}={version}")
        if last.kind == "keyed":
            columns.add(PART_FIELD)
        rows = self.spark.read.schema(columns).parquet(folder)
        return (rows if parts is None else rows.where(F.col(PART_COLUMN).isin(parts))).drop(PART_COLUMN, BATCH_COLUMN)

    def _current_folder(self, last: Row, layer: str, name: str) -> str:
        folder = self.table_dir(layer, name)
        return f"{folder}/{VERSION_COLUMN}={last.version}" if last.kind == "snapshot" else folder

    # -- catalog ------------------------------------------------------------
    def create_database(self, layer: str) -> None:
        name = self.database(layer)
        if not self.spark.catalog.databaseExists(name):
            self.spark.sql(f"CREATE DATABASE {name}")
            self._databases.add(name)

    def drop_databases(self) -> None:
        """Remove the databases that this object created, with their views and functions; files stay."""
        while self._databases:
            name = self._databases.pop()
            # The session keeps functions of a dropped database in memory, so they go first.
            for row in self.spark.sql(f"SHOW USER FUNCTIONS IN {name}").collect():
                self.spark.sql(f"DROP FUNCTION {row[0]}")
            self.spark.sql(f"DROP DATABASE {name} CASCADE")

    def publish(self, layer: str, name: str, view: str | None = None) -> None:
        """Point the catalog view of a table's rows at its current files."""
        if not self.register:
            return
        self.create_database(layer)
        last, rows = self._last_write(layer, name), self.read(layer, name)
        names = ", ".join(f"`{c}`" for c in rows.columns)
        source = f"parquet.`{self._current_folder(last, layer, name)}`"
        if last.kind != "snapshot" and not rows.inputFiles():
            nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in rows.schema.fields)
            source = f"(SELECT {nulls}) WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view or self.all_rows(layer, name)} AS SELECT {names} FROM {source}")

    def guard(self, layer: str, name: str, policy_sql: str) -> None:
        """Make every catalog read of ``layer.name`` go through a policy.

        ``policy_sql`` is a query over ``{rows}``, which stands for the table's
        unfiltered rows. From now on writes re-point only the view of those
        rows, so a new version never opens the table. Views that must see all
        rows read :meth:`all_rows` and are published after this.
        """
        rows = f"{self.qualified(layer, name)}{ALL_ROWS}"
        self.publish(layer, name, rows)
        self.publish_view(layer, name, policy_sql.format(rows=rows))

    def tables(self, layer: str) -> list[str]:
        """Names of all tables and reports that the catalog holds for a layer, each once."""
        names = {t.name for t in self.spark.catalog.listTables(self.database(layer)) if not t.isTemporary}
        return sorted(n for n in names if not any(n.endswith(end) and n.removesuffix(end) in names for end in (ALL_ROWS, SECURED)))

    def publish_view(self, layer: str, name: str, sql: str) -> None:
        """Publish ``sql`` (over catalog names) as the view ``layer.name``."""
        self.create_database(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} AS {sql}")
