"""Z-order clustering: rewrite a table so rows close in several columns share files.

Each clustering column is mapped to a small rank (``bits`` bits): strings
and other discrete values by their rank among the column's distinct values,
numbers and dates by approximate quantiles. The ranks' bits are interleaved
into one Z-value, and the rows are range-partitioned on (Z-value, a
tiebreak) and sorted within each partition, so every output file covers a
compact box of the clustering space and Parquet row-group statistics can
skip the rest. The tiebreak lets range partitioning split a Z-value that
holds many rows (a hot department) across several files.

Only layout changes: the output holds exactly the input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystrata.operators.lineage import cut_lineage


def _numeric(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c).cast("double")
    return c.cast("double")


def _is_numeric(df: DataFrame, column: str) -> bool:
    dtype = df.schema[column].dataType
    return isinstance(dtype, (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType))


def _quantile_rank(df: DataFrame, column: str, bits: int) -> tuple[DataFrame, Column]:
    """Rank in [0, 2^bits) from approximate quantile boundaries (a few numbers on the driver)."""
    buckets = 1 << bits
    probs = [i / buckets for i in range(1, buckets)]
    value = _numeric(df, column)
    tmp = f"_zv_{column}"
    with_value = df.withColumn(tmp, value)
    bounds = sorted(set(b for b in with_value.approxQuantile(tmp, probs, 0.001) if b is not None))
    if not bounds:
        return with_value, F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    rank = F.size(F.filter(arr, lambda b: b <= F.col(tmp)))
    return with_value, F.coalesce(rank, F.lit(0))


def _distinct_rank(df: DataFrame, column: str, bits: int) -> tuple[DataFrame, Column]:
    """Rank of the value among the column's distinct values, scaled into [0, 2^bits).

    The distinct values are sorted in ranges. A value's rank is its place in its
    range plus the sizes of the ranges before, so only range sizes meet in one task.
    """
    distinct = df.select(F.col(column).alias("_zk")).distinct()
    ranged = distinct.repartitionByRange(F.col("_zk").asc_nulls_first()).sortWithinPartitions(F.col("_zk").asc_nulls_first())
    place = F.monotonically_increasing_id()
    placed = ranged.select("_zk", F.shiftright(place, 33).alias("_range"), place.bitwiseAND((1 << 33) - 1).alias("_place"))
    placed = cut_lineage(placed, "distinct-values")
    ranges = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    starts = ranges.select("_range", before.alias("_start"), F.sum("_size").over(Window.partitionBy()).alias("_n"))
    rank = ((F.col("_start") + F.col("_place")) * (1 << bits) / F.col("_n")).cast("int")
    ranked = placed.join(starts, "_range").select("_zk", rank.alias("_zr"))
    joined = df.join(ranked, F.col(column).eqNullSafe(F.col("_zk")), "left")
    return joined.drop("_zk"), F.col("_zr")


def z_value(ranks: Sequence[Column], bits: int) -> Column:
    """Interleave the low ``bits`` bits of each rank into one long."""
    dims = len(ranks)
    z = F.lit(0).cast("long")
    for bit in range(bits):
        for d, rank in enumerate(ranks):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(rank.cast("long"), bit).bitwiseAND(1), bit * dims + d))
    return z


def zorder(df: DataFrame, columns: Sequence[str], num_files: int, tiebreak: Sequence[str] = (), bits: int = 8) -> DataFrame:
    """``df`` laid out in ``num_files`` partitions clustered on ``columns`` by Z-order."""
    out_cols = df.columns
    ranks = []
    current = df
    for column in columns:
        if _is_numeric(current, column):
            current, rank = _quantile_rank(current, column, bits)
        else:
            current, rank = _distinct_rank(current, column, bits)
        name = f"_zrank_{column}"
        current = current.withColumn(name, rank)
        if "_zr" in current.columns:
            current = current.drop("_zr")
        ranks.append(F.col(name))
    current = current.withColumn("_z", z_value(ranks, bits))
    keys = ["_z", *tiebreak]
    return current.repartitionByRange(num_files, *keys).sortWithinPartitions(*keys).select(*out_cols)
