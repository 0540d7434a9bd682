"""Per-reader data policies: personal-data masks and department row filters.

A policy is a transformation of the rows a reader is about to see. Group
membership is an uncorrelated ``EXISTS`` over the membership table, which
Spark evaluates once per query and inlines as a constant, so masking adds no
join. The row filter is one left join of the data to the reader's own
entitled department ids; that side holds at most one row per department of
the fixed master and is broadcast.

These are transforms, not a security boundary: whoever can read the
underlying files bypasses them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PII_GROUP = "pii_hr_access"
ADMIN_GROUP = "hr_admin"
PII_COLUMNS = ("full_name", "email")


Reader = str | Column | None


def reader_column(reader: Reader) -> Column:
    """The reader as a column; ``None`` means the session's current user.

    A column may be given instead of a name, for instance a scalar subquery
    that picks the reader from a table.
    """
    if reader is None:
        return F.current_user()
    return reader if isinstance(reader, Column) else F.lit(reader)


def is_member(group_members: DataFrame, reader: Reader, group: str) -> Column:
    """True when the membership table holds (reader, group) exactly; NULL readers are no member."""
    return group_members.filter(
        (F.col("principal") == reader_column(reader)) & (F.col("group_name") == F.lit(group))
    ).exists()


def mask_columns(
    df: DataFrame, group_members: DataFrame, reader: Reader, columns: Sequence[str] = PII_COLUMNS
) -> DataFrame:
    """``columns`` as given for members of the personal-data group, NULL for everyone else."""
    allowed = is_member(group_members, reader, PII_GROUP)
    masked = {c: F.when(allowed, F.col(c)).cast(df.schema[c].dataType) for c in columns}
    return df.withColumns(masked)


def filter_departments(
    df: DataFrame, group_members: DataFrame, entitlements: DataFrame, reader: Reader,
    column: str = "department_id",
) -> DataFrame:
    """All rows for HR admins; otherwise rows whose department id is exactly one the reader may read."""
    admin = is_member(group_members, reader, ADMIN_GROUP)
    allowed = (
        entitlements.filter((F.col("principal") == reader_column(reader)) & F.col("department_id").isNotNull())
        .select(F.col("department_id").alias("_allowed"))
        .distinct()
    )
    flagged = df.join(allowed, F.col(column) == F.col("_allowed"), "left")
    return flagged.filter(admin | F.col("_allowed").isNotNull()).drop("_allowed")


def member_sql(members_table: str, reader_sql: str, group: str) -> str:
    """SQL testing group membership once: an uncorrelated scalar subquery Spark evaluates a single time."""
    return (
        f"(SELECT count(1) > 0 FROM {members_table} m "
        f"WHERE m.principal = {reader_sql} AND m.group_name = '{group}')"
    )


def register_policy_functions(spark, database: str, members_table: str, entitlements_table: str) -> None:
    """Create the policies as SQL functions in ``database``.

    ``mask_pii_string(val, can_see)`` returns ``val`` only when ``can_see``;
    ``dept_row_filter(dept_id, reader, is_admin)`` is true for admins and for
    departments the reader is entitled to; ``is_group_member(reader, group)``
    answers membership for ad-hoc use. Callers pass the membership flags as
    :func:`member_sql` subqueries, which Spark evaluates once per query; the
    entitlement test inside the row filter is keyed on the department, so it
    becomes a hash existence join against the reader's few entitlements.
    """
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {database}.is_group_member(reader STRING, grp STRING) RETURNS BOOLEAN "
        f"RETURN EXISTS (SELECT 1 FROM {members_table} m WHERE m.principal = reader AND m.group_name = grp)"
    )
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {database}.mask_pii_string(val STRING, can_see BOOLEAN) RETURNS STRING "
        f"RETURN CASE WHEN can_see THEN val END"
    )
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {database}.dept_row_filter(dept_id STRING, reader STRING, is_admin BOOLEAN) "
        f"RETURNS BOOLEAN RETURN coalesce(is_admin, false) OR EXISTS "
        f"(SELECT 1 FROM {entitlements_table} r WHERE r.principal = reader AND r.department_id = dept_id)"
    )
