"""The previous row of each row within a key, without putting a key in one task.

A ``lag`` window partitions by the key, so one key holding a large share
of the rows (the pooled contractor's salary history) is sorted and scanned
by a single task. Here the rows are instead range-partitioned on
(key, order...), which splits even a single hot key across many
partitions, and sorted within each partition:

1. inside every partition, each row's predecessor is the row before it
   when that row has the same key; this runs as an Arrow-batched
   ``mapInPandas`` over the sorted partition, carrying the last row from
   one batch to the next;
2. only a partition's very first row can have its predecessor elsewhere:
   the last row of the nearest earlier non-empty partition, if it has the
   same key. Those last rows are one row per partition (a count fixed by
   the number of partitions), so they are broadcast to patch the first rows.

The partitioned, locally linked rows are written once to the shared
checkpoint folder, so both steps read the same partition numbering.

Rows equal on (key, order...) and on every carried column are exact copies;
``drop_copies`` keeps one of each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystrata.operators.lineage import cut_lineage


def _equal(a: pd.DataFrame, b: pd.DataFrame) -> pd.Series:
    """Row-wise equality of two frames with NULLs equal."""
    same = (a.eq(b).fillna(False) | (a.isna() & b.isna())).astype(bool)
    return same.all(axis=1)


def _link_partition(key: str, order: Sequence[str], carry: Sequence[str], drop_copies: bool):
    compare = [key, *order, *carry]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        first = True
        for pdf in batches:
            if pdf.empty:
                continue
            for c in pdf.columns:
                if pd.api.types.is_integer_dtype(pdf[c].dtype):
                    pdf[c] = pdf[c].astype("Int64")
            prev = pdf.shift(1)
            if last is not None:
                prev.iloc[0] = last
            if drop_copies:
                keep = ~_equal(pdf[compare], prev[compare]).to_numpy()
                pdf, prev = pdf[keep], None
                if pdf.empty:
                    continue
                prev = pdf.shift(1)
                if last is not None:
                    prev.iloc[0] = last
            same_key = prev[key].eq(pdf[key]).fillna(False).astype(bool)
            out = pdf.copy()
            for c in [*order, *carry]:
                out[f"_prev_{c}"] = prev[c].where(same_key, None)
            out["_has_prev"] = same_key
            out["_first"] = False
            if first:
                out.iloc[0, out.columns.get_loc("_first")] = True
                first = False
            last = pdf.iloc[-1]
            yield out

    return link


def previous_in_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    num_partitions: int | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """``df`` with ``prev_<c>`` for every ``order`` and ``carry`` column and ``has_prev``.

    The predecessor of a row is the row just before it among the rows of the
    same ``key`` sorted by ``order`` (ascending). Rows without one get NULLs
    and ``has_prev`` false.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [key, *order, *carry]
    base = df.select(*cols)
    schema = T.StructType(
        list(base.schema.fields)
        + [T.StructField(f"_prev_{c}", base.schema[c].dataType) for c in [*order, *carry]]
        + [T.StructField("_has_prev", T.BooleanType()), T.StructField("_first", T.BooleanType()),
           T.StructField("_part", T.IntegerType())]
    )
    link = _link_partition(key, order, carry, drop_copies)
    ranged = (
        base.repartitionByRange(parts, *[F.col(c).asc_nulls_first() for c in [key, *order]])
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in [key, *order]])
        .withColumn("_part", F.spark_partition_id())
    )
    linked = cut_lineage(
        ranged.mapInPandas(_with_part(link), schema),
        "sequence",
    )
    last_cols = [key, *order, *carry]
    tails = linked.groupBy("_part").agg(F.max(F.struct(*last_cols)).alias("_tail"))
    handoff = tails.select(
        F.col("_part"), F.lag("_tail").over(Window.orderBy("_part")).alias("_from_before")
    )
    patched = linked.join(F.broadcast(handoff), "_part", "left")
    before = F.col("_from_before")
    takes = F.col("_first") & before.isNotNull() & (before.getField(key) == F.col(key))
    if drop_copies:
        copy_of_before = takes
        for c in [*order, *carry]:
            same = before.getField(c).eqNullSafe(F.col(c))
            copy_of_before = copy_of_before & same
        patched = patched.filter(~copy_of_before)
    out = patched.select(
        *cols,
        *[
            F.when(takes, before.getField(c)).otherwise(F.col(f"_prev_{c}")).alias(f"prev_{c}")
            for c in [*order, *carry]
        ],
        (F.col("_has_prev") | takes).alias("has_prev"),
    )
    return out


def _with_part(link):
    """Wrap a batch function so the partition number column passes through unchanged."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = None

        def strip() -> Iterator[pd.DataFrame]:
            nonlocal part
            for pdf in batches:
                if not pdf.empty:
                    part = int(pdf["_part"].iloc[0])
                yield pdf.drop(columns=["_part"])

        for out in link(strip()):
            out["_part"] = part
            yield out

    return run
