"""Top-1 and top-k per key.

Both use a ranking window directly followed by a filter on the rank. Spark
turns that pair into a partial ``WindowGroupLimit`` that runs in every map
task before the shuffle, so a key holding a large share of all rows sends at
most k rows (plus ties) per map task across the network instead of all of
them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys`` value: the first row by ``order``.

    ``order`` lists sort expressions, first deciding; callers pass
    ``desc_nulls_last`` and friends explicitly. Exact copies are
    interchangeable, so which of them survives does not matter.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(window)).filter(F.col("_rank") == 1).drop("_rank")


def top_k_with_ties(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """Rows whose rank (1 + rows strictly ahead) is at most ``k``; ties all kept."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.rank().over(window)).filter(F.col(rank_name) <= k)
