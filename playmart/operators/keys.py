"""Surrogate keys and key-based set operations.

``assign_ids`` gives dense identity values without funnelling rows through one task:
each partition's rows are counted, the counts are turned into offsets (one small row per
partition), and each row's id is its partition offset plus its position inside the
partition. The tagged rows are checkpointed first, so a retried task or a second
evaluation sees exactly the same rows in the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import checkpoint_root


def assign_ids(df: DataFrame, id_col: str, start: int = 0, step: int = 1,
               order_by: Sequence[str] = (), range_by: Sequence[str] = (),
               num_partitions: int | None = None, ranged: bool = False,
               only: Column | None = None) -> DataFrame:
    """Add dense ids ``start, start + step, ...`` as the first column.

    With ``order_by`` the rows are range-partitioned on ``range_by`` (default: the
    leading column of ``order_by``) and sorted on ``order_by`` inside each partition.
    Equal range keys share a partition, so ids follow the global order of ``order_by``
    (ascending, NULLs first) and each output partition holds one key range, ready to be
    written as sorted files. ``ranged`` says that the rows already lie so, as from ``new_rows``.
    Rows for which ``only`` is not true get no id and leave no gap; they need ``order_by``.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if order_by:
        by = list(range_by) or [order_by[0]]
        if not ranged:
            df = (df.repartitionByRange(num_partitions, *by) if num_partitions
                  else df.repartitionByRange(*by))
        # Rows without an id come last in their partition, so the others are numbered without gaps.
        first = [] if only is None else [F.coalesce(~only, F.lit(True))]
        df = df.sortWithinPartitions(*first, *order_by)
    tagged = (df.withColumn("_pm_part", F.spark_partition_id())
                .withColumn("_pm_mono", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    numbered = F.lit(True) if only is None else only
    counts = tagged.groupBy("_pm_part").agg(F.count_if(numbered).alias("_pm_n"),
                                            F.min("_pm_mono").alias("_pm_first"))
    # One row per partition: a bounded table, so the global running sum is cheap.
    before = Window.orderBy("_pm_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pm_part", "_pm_first",
                            F.coalesce(F.sum("_pm_n").over(before), F.lit(0)).alias("_pm_off"))
    position = F.col("_pm_off") + F.col("_pm_mono") - F.col("_pm_first")
    ident = F.lit(start) + F.lit(step) * position
    if only is not None:
        ident = F.when(only, ident)
    ident = ident.cast("bigint").alias(id_col)
    return (tagged.join(F.broadcast(offsets), "_pm_part")
                  .select(ident, *[F.col(c) for c in df.columns]))


def next_id(existing: DataFrame | None, id_col: str, step: int = 1, seed: int = 0) -> int:
    """The first id for new rows: the seed for an empty table, else the maximum plus step."""
    if existing is None:
        return seed
    top = existing.agg(F.max(id_col)).first()[0]
    return seed if top is None else int(top) + step


def not_in(df: DataFrame, key: str, target: DataFrame, target_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key is ``NOT IN (SELECT target_key FROM target)``.

    SQL's NULL rules hold: against an empty target every row passes, NULL keys included;
    a target holding a NULL key lets nothing pass; otherwise rows with a non-NULL key
    absent from the target pass. The test is an anti join that can sort-merge, unlike
    Spark's null-aware broadcast plan for ``NOT IN``.
    """
    target_key = target_key or key
    summary = target.agg(F.count(F.lit(1)).alias("rows"), F.count(target_key).alias("keys")).first()
    if summary["rows"] == 0:
        return df
    if summary["keys"] < summary["rows"]:
        return df.limit(0)
    keys = target.select(F.col(target_key).alias("_pm_key")).distinct()
    return (df.where(F.col(key).isNotNull())
              .join(keys, F.col(key) == F.col("_pm_key"), "left_anti"))


def null_safe_match(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def anti_join_rows(df: DataFrame, existing: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with no row in ``existing`` equal on ``cols``, NULL equal to NULL."""
    right = existing.select(*cols)
    return df.join(right, null_safe_match(df, right, cols), "left_anti")


def new_rows(df: DataFrame, range_by: Sequence[str], existing: DataFrame | None = None) -> DataFrame:
    """Distinct rows of ``df`` that ``existing`` does not hold, NULL equal to NULL, in ranges of ``range_by``.

    Equal rows share a range, so one shuffle serves to find them and to order the result.
    """
    rows = df.withColumn("_held", F.lit(False))
    if existing is not None:
        rows = rows.unionByName(existing.select(*df.columns, F.lit(True).alias("_held")))
    return (rows.repartitionByRange(*range_by).groupBy(*df.columns).agg(F.max("_held").alias("_held"))
                .where(~F.col("_held")).drop("_held"))


def row_differences(left: DataFrame, right: DataFrame, names: tuple[str, str],
                    side: str = "side") -> DataFrame:
    """Distinct rows that only one of two tables with the same columns holds.

    ``side`` says which: one of ``names``. NULL equals NULL. Both tables go through one
    aggregation, so rows that both hold cost no join.
    """
    both = left.withColumn(side, F.lit(names[0])).unionByName(right.withColumn(side, F.lit(names[1])))
    return (both.groupBy(*left.columns).agg(F.min(side).alias("_low"), F.max(side).alias(side))
                .where(F.col("_low") == F.col(side)).select(side, *left.columns))
