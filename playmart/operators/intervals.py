"""Joins of intervals that overlap, by cells of time instead of comparing all pairs.

Two intervals overlap when one starts inside the other. An interval is cut into aligned cells
whose sizes double, a few for each size, so even one that spans years has few. A start lies in one
cell of each size. Matching cells therefore brings every pair together exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The smallest cell, in the unit of the times.
CELL = 60_000


def _cells(start: Column, stop: Column, sizes: int) -> Column:
    """Cells (size, number) that cover [start, stop) without overlap, each as large as alignment allows."""
    def of_size(k: Column) -> Column:
        size = F.pow(F.lit(2.0), k)
        low = F.ceil(F.floor(start / CELL) / size).cast("long")
        high = F.floor(F.ceil(stop / CELL) / size).cast("long")
        return F.array(F.when((low < high) & (low % 2 != 0), low), F.when((low < high) & (high % 2 != 0), high - 1))

    numbers = F.transform(F.sequence(F.lit(0), F.lit(sizes)), lambda k: F.transform(
        F.array_compact(of_size(k)), lambda n: F.struct(k.alias("size"), n.alias("number"))))
    return F.flatten(numbers)


def _started_inside(spans: DataFrame, span: tuple[str, str], starts: DataFrame, at: str, strictly: bool) -> DataFrame:
    """Pairs of a span and a row whose time ``at`` lies in it; not at its very start if ``strictly``."""
    start, stop = (F.col(c).cast("double") for c in span)
    low, high = starts.agg(F.min(at), F.max(at)).first()
    if low is None:
        low = high = 0
    # Only the part of a span that holds starts needs cells, which also bounds endless spans.
    clipped = spans.where((start <= high) & (stop > low))
    start, stop = F.greatest(start, F.lit(float(low))), F.least(stop, F.lit(float(high) + 1))
    sizes = int((high - low) / CELL + 2).bit_length() + 1
    cut = clipped.withColumn("_cell", F.explode(_cells(start, stop, sizes)))
    used = sorted(r[0] for r in cut.select("_cell.size").distinct().collect())
    number = F.floor(F.col(at) / CELL)
    placed = starts.withColumn("_own", F.explode(F.array(*[
        F.struct(F.lit(k).alias("size"), F.floor(number / 2 ** k).cast("long").alias("number")) for k in used])
        if used else F.array().cast("array<struct<size: int, number: bigint>>")))
    within = (F.col(at) > F.col(span[0])) if strictly else (F.col(at) >= F.col(span[0]))
    return (cut.join(placed, (F.col("_cell.size") == F.col("_own.size"))
                     & (F.col("_cell.number") == F.col("_own.number")))
               .where(within & (F.col(at) < F.col(span[1]))).drop("_cell", "_own"))


def overlapping(left: DataFrame, left_span: tuple[str, str], right: DataFrame,
                right_span: tuple[str, str]) -> DataFrame:
    """Each pair of a left and a right row whose intervals have a moment in common, once.

    A span names the columns of its start and its stop, which does not belong to it. Rows with a NULL
    in their span, or whose stop is not after their start, meet nothing. Column names must differ.
    """
    left, right = (df.where(F.col(a) < F.col(b)) for df, (a, b) in ((left, left_span), (right, right_span)))
    columns = [*left.columns, *right.columns]
    first = _started_inside(right, right_span, left, left_span[0], strictly=False)
    return first.select(*columns).unionByName(
        _started_inside(left, left_span, right, right_span[0], strictly=True).select(*columns))
