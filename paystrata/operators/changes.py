"""Row-level changes: type 1 upserts, type 2 history, and version diffs.

All three are set-based: each reads the whole current snapshot once, works
out the next snapshot with joins and aggregations keyed on the business key,
and the caller writes that snapshot as one new table version. There is no
row-at-a-time merge and no intermediate state in which a key has no current
row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.columns import date_lit
from paystrata.operators.latest import latest_per_key


def upsert_latest(
    snapshot: DataFrame, changes: DataFrame, key: str, order: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """Type 1 upsert: the latest change per key replaces every snapshot row of that key.

    Changes with a NULL key are ignored; keys without a change keep their
    rows unchanged (repeats included); new keys are added.
    """
    winners = latest_per_key(changes.filter(F.col(key).isNotNull()), [key], order).select(*columns)
    kept = snapshot.select(*columns).join(winners.select(key), key, "left_anti")
    return kept.unionByName(winners)


def scd2_seed(snapshot: DataFrame, columns: Sequence[str], seed_date: str | dt.date | None) -> DataFrame:
    """Open one current row per snapshot row, valid from ``seed_date`` with no end."""
    return snapshot.select(*columns).withColumns(
        {
            "is_current": F.lit(True),
            "effective_start_date": date_lit(seed_date),
            "effective_end_date": F.lit(None).cast("date"),
        }
    )


CHANGED = "_changed"


def scd2_apply(
    history: DataFrame,
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    tracked: str,
    apply_date: str | dt.date | None,
    order: Sequence[Column] | None = None,
    flag_changes: bool = False,
) -> DataFrame:
    """Merge a batch of changes into type 2 history; returns the next history.

    Per key the latest change wins (``order``; when omitted the batch must
    hold at most one change per key). For a key already in the history,
    every current row whose ``tracked`` value differs from the change's,
    both non-NULL and compared exactly, is closed on ``apply_date``; if any
    closed, one current row with the change's values opens on that date.
    A key not yet in the history gains that row. Everything else stays.
    Applying the same changes again on the same date changes nothing.

    Plan: the winning changes are unioned with the history rows and every
    decision is a window over one key's rows (its history plus at most one
    change), so the merge is a single shuffle on the key and no join.
    With ``flag_changes`` the result keeps a boolean column ``_changed``
    marking closed and opened rows, so a writer can tell a no-op merge.
    """
    changes = changes.filter(F.col(key).isNotNull())
    winners = (latest_per_key(changes, [key], order) if order is not None else changes).select(*columns)
    day = date_lit(apply_date)
    incoming = winners.select(
        *columns,
        F.lit(True).alias("is_current"),
        day.alias("effective_start_date"),
        F.lit(None).cast("date").alias("effective_end_date"),
        F.lit(True).alias("_incoming"),
    )
    rows = history.select(*columns, "is_current", "effective_start_date", "effective_end_date").withColumn(
        "_incoming", F.lit(False)
    ).unionByName(incoming)
    per_key = Window.partitionBy(key)
    new_value = F.max(F.when(F.col("_incoming"), F.col(tracked))).over(per_key)
    closes = (
        ~F.col("_incoming")
        & F.coalesce(F.col("is_current"), F.lit(False))
        & F.col(tracked).isNotNull()
        & new_value.isNotNull()
        & (F.col(tracked) != new_value)
    )
    marked = rows.withColumn("_closes", F.coalesce(closes, F.lit(False))).withColumns(
        {
            "_any_closed": F.max("_closes").over(per_key),
            "_in_history": F.max(~F.col("_incoming")).over(per_key),
        }
    )
    opens = F.col("_incoming") & (F.col("_any_closed") | ~F.col("_in_history"))
    out = marked.filter(~F.col("_incoming") | opens).select(
        *columns,
        F.when(F.col("_closes"), F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "effective_start_date",
        F.when(F.col("_closes"), day).otherwise(F.col("effective_end_date")).alias("effective_end_date"),
        *([(F.col("_closes") | F.col("_incoming")).alias(CHANGED)] if flag_changes else []),
    )
    return out


def scd2_apply_in_order(
    history: DataFrame,
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    tracked: str,
    day: str,
    step: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Merge many batches of changes into type 2 history in one pass; returns the last history.

    The result is that of :func:`scd2_apply` for one batch after the other:
    ``step`` names the columns that tell the batches apart and put them in
    order, ``day`` the one with a batch's apply date, and within a batch the
    first change per key in ``order`` wins.

    After a key's first change with a value, all its open rows with a value hold
    that same value. So a later change opens a row exactly when it differs from
    the change with a value before it, a row stays open until the next such
    change, and only a key's first two distinct values decide when rows of the
    old history close. All of this is known from windows over one key's rows: one
    shuffle, however many batches there are.
    """
    winners = latest_per_key(changes.filter(F.col(key).isNotNull()), [key, *step], order)
    incoming = winners.select(
        *columns,
        F.lit(True).alias("is_current"),
        F.col(day).alias("effective_start_date"),
        F.lit(None).cast("date").alias("effective_end_date"),
        F.struct(*step).alias("_step"),
    )
    old = history.select(*columns, "is_current", "effective_start_date", "effective_end_date")
    rows = old.unionByName(incoming, allowMissingColumns=True)

    value, new = F.col(tracked), F.col("_step").isNotNull()
    of_key = Window.partitionBy(key)
    in_order = of_key.orderBy(F.col("_step").asc_nulls_first())
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    open_value = F.when(~new & F.col("is_current"), value)
    before = F.last(F.when(new, value), ignorenulls=True).over(earlier)
    rows = rows.withColumns(
        {
            "_in_history": F.max(~new).over(of_key),
            "_least": F.min(open_value).over(of_key),
            "_most": F.max(open_value).over(of_key),
            "_first": F.min(F.when(new, F.struct("_step", value.isNotNull().alias("known")))).over(of_key),
            "_turn": new & value.isNotNull() & (before.isNull() | (before != value)),
        }
    )
    rows = rows.withColumn("_turn_no", F.when(F.col("_turn"), F.sum(F.col("_turn").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    first, second = F.col("_turn_no") == 1, F.col("_turn_no") == 2
    rows = rows.withColumns(
        {
            "_value_1": F.max(F.when(first, value)).over(of_key),
            "_day_1": F.max(F.when(first, F.col("effective_start_date"))).over(of_key),
            "_day_2": F.max(F.when(second, F.col("effective_start_date"))).over(of_key),
        }
    )
    has_open_value = F.col("_least").isNotNull() | (~F.col("_in_history") & F.col("_first.known"))
    replaces = ~first | (F.col("_least") != value) | (F.col("_most") != value)
    opens = (~F.col("_in_history") & (F.col("_step") == F.col("_first._step"))) | (F.col("_turn") & has_open_value & replaces)
    kept = rows.filter(~new | F.coalesce(opens, F.lit(False)))
    closed = F.when(new, F.lead("effective_start_date").over(in_order)).when(
        F.col("is_current") & value.isNotNull(), F.when(value != F.col("_value_1"), F.col("_day_1")).otherwise(F.col("_day_2"))
    )
    return kept.withColumn("_closed", closed).select(
        *columns,
        F.when(F.col("_closed").isNotNull(), F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "effective_start_date",
        F.coalesce("_closed", "effective_end_date").alias("effective_end_date"),
    )


def change_feed(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Row-level changes between two versions of a table, grouped by ``key``.

    Rows are compared on all columns with NULLs equal. Per key: rows only in
    ``after`` are ``insert``; only in ``before``, ``delete``; present in both
    with different row multisets, every old row is ``update_preimage`` and
    every new row ``update_postimage``; equal multisets give nothing.

    The comparison is exact: both versions are reduced together to distinct
    rows with their copies in each, a key differs when any of its rows has
    other numbers of copies, and its rows are then repeated as often as they
    occurred. That takes one aggregation and one pass over each key, no join.
    """
    cols = before.columns
    both = before.withColumn("_old", F.lit(1)).unionByName(after.withColumn("_old", F.lit(0)))
    copies = both.groupBy(*cols).agg(
        F.sum("_old").cast("int").alias("_n_old"), F.sum(1 - F.col("_old")).cast("int").alias("_n_new")
    )
    of_key = Window.partitionBy(key)
    marked = copies.select(
        "*",
        F.max(F.col("_n_old") != F.col("_n_new")).over(of_key).alias("_differs"),
        (F.max("_n_old").over(of_key) > 0).alias("_in_old"),
        (F.max("_n_new").over(of_key) > 0).alias("_in_new"),
    ).filter("_differs")
    old_kind = F.when(F.col("_in_new"), "update_preimage").otherwise("delete")
    new_kind = F.when(F.col("_in_old"), "update_postimage").otherwise("insert")
    kinds = F.concat(F.array_repeat(old_kind, F.col("_n_old")), F.array_repeat(new_kind, F.col("_n_new")))
    return marked.select(F.explode(kinds).alias("change_type"), *cols)


def merge_update(
    target: DataFrame,
    source: DataFrame,
    key: str,
    assignments: dict[str, Column],
    condition: Column | None = None,
    flag_changes: bool = False,
) -> DataFrame:
    """Update target rows that match a source row on ``key`` (and ``condition``).

    ``assignments`` maps a target column to its new value, an expression that
    may use target columns and source columns prefixed ``src_``; unmatched
    rows and rows failing ``condition`` keep their values. The source must
    hold at most one row per key, checked before anything is computed, so a
    target row never matches twice. With ``flag_changes`` a boolean column
    ``_changed`` marks the updated rows.
    """
    duplicated = source.groupBy(key).count().filter(F.col("count") > 1)
    if not duplicated.isEmpty():
        raise ValueError(f"merge source holds several rows for some {key} values")
    src = source.select(*[F.col(c).alias(f"src_{c}") for c in source.columns])
    joined = target.join(src, F.col(key) == F.col(f"src_{key}"), "left")
    matched = F.col(f"src_{key}").isNotNull()
    if condition is not None:
        matched = matched & F.coalesce(condition, F.lit(False))
    updated = {c: F.when(matched, expr).otherwise(F.col(c)).cast(target.schema[c].dataType) for c, expr in assignments.items()}
    flag = {CHANGED: matched} if flag_changes else {}
    return joined.withColumns(updated | flag).select(*target.columns, *flag)
