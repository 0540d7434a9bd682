"""Materialising an intermediate result in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paystrata.session import fresh_folder


def cut_lineage(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Used where a result is read more than once (so it is computed once) and
    in iterative jobs (so a lost executor recomputes one round, not all).
    """
    path = fresh_folder(df.sparkSession, f"stage-{label}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
