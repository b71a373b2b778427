"""Ordering helpers: top-k with a total order, and ranks within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, k: int = 5, ties: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``measure``.

    Ties at the cut are broken by ``ties`` ascending, NULLs last, which makes the answer
    deterministic. Spark plans this as a partial top-k per partition plus one small merge
    (``TakeOrderedAndProject``), never a full sort.
    """
    order = [F.col(measure).desc()] + [F.col(t).asc_nulls_last() for t in ties]
    return df.orderBy(*order).limit(k)


def rank_within(df: DataFrame, group: Sequence[str], measure: str,
                out: str = "rank") -> DataFrame:
    """Competition rank by descending ``measure`` inside each group: 1 plus the number of
    rows of the group with a strictly larger measure."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    return df.withColumn(out, F.rank().over(w))
