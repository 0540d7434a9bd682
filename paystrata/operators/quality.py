"""Table constraints checked before data is written.

A CHECK constraint here is a predicate; a row passes only when it is TRUE,
so NULL fails, as in table formats that enforce CHECK on write. The check
runs as its own job before any write starts, because a failure inside an
overwrite would leave the target table half-replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """Raised when rows about to be written break a constraint."""


def passes(predicate: Column) -> Column:
    """TRUE only where ``predicate`` is TRUE (NULL counts as a failure)."""
    return F.coalesce(predicate, F.lit(False))


def violations(df: DataFrame, predicate: Column) -> DataFrame:
    """The rows of ``df`` that break ``predicate``."""
    return df.filter(~passes(predicate))


def split_by_check(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """(passing rows, failing rows); together they hold every input row exactly once."""
    ok = passes(predicate)
    return df.filter(ok), df.filter(~ok)


def enforce(df: DataFrame, predicate: Column, name: str) -> None:
    """Raise :class:`ConstraintViolation` when any row breaks ``predicate``.

    Only existence is tested (the scan stops at the first failing row); the
    rows themselves stay on the executors.
    """
    if not violations(df, predicate).isEmpty():
        raise ConstraintViolation(f"constraint {name} is violated; nothing was written")
