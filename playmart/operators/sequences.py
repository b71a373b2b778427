"""Ordered operations inside groups that stay parallel when one group is huge.

A plain ``Window.partitionBy(user)`` sends all of a user's rows to one task; a shared
account with a tenth of all events would then serialise the job. These operators cut
each group into time buckets (by default one hour of event time), run the window inside
each (group, bucket), and stitch bucket boundaries through a per-bucket summary table,
which has one row per (group, bucket) and is far smaller than the rows themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def time_bucket(ts_ms: str | Column, width_ms: int = HOUR_MS) -> Column:
    """Bucket number of an epoch-millisecond time; buckets follow time order."""
    c = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.floor(c / F.lit(width_ms)).cast("bigint")


def _neighbor(df: DataFrame, group: Sequence[str], order: Sequence[str],
              values: Sequence[str], bucket: Column, prefix: str, forward: bool) -> DataFrame:
    group = list(group)
    keys = group + ["_sq_b"]
    d = df.withColumn("_sq_b", bucket)
    w = Window.partitionBy(*keys).orderBy(*order)
    shift, back = (F.lead, F.lag) if forward else (F.lag, F.lead)
    # Edge rows need their neighbour from the adjacent bucket; end rows are the rows an
    # adjacent bucket needs (its last row looking back, its first row looking ahead).
    d = (d.withColumn("_sq_edge", shift(F.lit(1)).over(w).isNull())
          .withColumn("_sq_end", back(F.lit(1)).over(w).isNull()))
    for v in values:
        d = d.withColumn(prefix + v, shift(F.col(v)).over(w))
    ends = d.where("_sq_end").select(*keys, F.struct(*[F.col(v) for v in values])
                                     .alias("_sq_val"))
    bw = Window.partitionBy(*group).orderBy("_sq_b")
    ends = ends.select(*keys, shift("_sq_val").over(bw).alias("_sq_other"))
    # Every row meets its bucket's summary once; only edge rows take values from it.
    out = d.join(ends, keys, "left")
    for v in values:
        out = out.withColumn(prefix + v, F.when(F.col("_sq_edge"), F.col("_sq_other").getField(v))
                                          .otherwise(F.col(prefix + v)))
    return out.drop("_sq_b", "_sq_edge", "_sq_end", "_sq_other")


def previous_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str],
                      values: Sequence[str], bucket: Column,
                      prefix: str = "prev_") -> DataFrame:
    """Add, for each row, ``values`` of the row just before it in its group by ``order``.

    ``bucket`` must be non-decreasing in ``order`` (for example an hour of event time).
    The first row of a group gets NULLs.
    """
    return _neighbor(df, group, order, values, bucket, prefix, forward=False)


def next_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str],
                  values: Sequence[str], bucket: Column, prefix: str = "next_") -> DataFrame:
    """Add, for each row, ``values`` of the row just after it in its group by ``order``."""
    return _neighbor(df, group, order, values, bucket, prefix, forward=True)


def gap_sessions(events: DataFrame, user: str, ts_ms: str, gap_ms: int,
                 bucket_ms: int = HOUR_MS) -> DataFrame:
    """Tag each event with ``session_start_ms``: the start of its inactivity session.

    A session starts at a user's first event and at every event more than ``gap_ms``
    after the user's previous event; equal times never split. Events need non-NULL
    ``user`` and ``ts_ms``. Within a (user, bucket) the previous time and the running
    session start come from windows; across buckets they come from each bucket's last
    row (one row per bucket), shifted along the user's buckets.
    """
    keys = [user, "_gs_b"]
    d = events.withColumn("_gs_b", time_bucket(ts_ms, bucket_ms))
    w_in = Window.partitionBy(*keys).orderBy(ts_ms)
    w_buckets = Window.partitionBy(user).orderBy("_gs_b")
    d = (d.withColumn("_gs_lag", F.lag(ts_ms).over(w_in))
          .withColumn("_gs_end", F.lead(F.lit(1)).over(w_in).isNull()))

    prev_max = (d.where("_gs_end")
                 .select(*keys, F.lag(ts_ms).over(w_buckets).alias("_gs_prev_max")))
    d = d.join(prev_max, keys, "left")
    prev_ts = F.coalesce(F.col("_gs_lag"), F.col("_gs_prev_max"))
    d = d.withColumn("_gs_start", F.when(prev_ts.isNull() | (F.col(ts_ms) - prev_ts > gap_ms),
                                         F.col(ts_ms)))
    upto = w_in.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_gs_in", F.last("_gs_start", ignorenulls=True).over(upto))

    earlier = w_buckets.rowsBetween(Window.unboundedPreceding, -1)
    carry = (d.where("_gs_end")
              .select(*keys, F.last("_gs_in", ignorenulls=True).over(earlier).alias("_gs_carry")))
    d = d.join(carry, keys, "left")
    return (d.withColumn("session_start_ms", F.coalesce("_gs_in", "_gs_carry"))
             .drop("_gs_b", "_gs_lag", "_gs_end", "_gs_prev_max", "_gs_start", "_gs_in",
                   "_gs_carry"))


def running_total(df: DataFrame, group: Sequence[str], at: str, value: str, bucket: Column,
                  total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over a group's rows up to each one, in order of ``at``.

    ``at`` differs between the rows of a group and ``bucket`` does not decrease with it. Each
    bucket is summed by itself and starts from what the group's earlier buckets add up to.
    """
    keys = [*group, "_rt_b"]
    d = df.withColumn("_rt_b", bucket)
    earlier = Window.partitionBy(*group).orderBy("_rt_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (d.groupBy(*keys).agg(F.sum(value).alias("_rt_sum"))
                .select(*keys, F.coalesce(F.sum("_rt_sum").over(earlier), F.lit(0)).alias("_rt_carry")))
    upto = Window.partitionBy(*keys).orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    return (d.withColumn(total, F.sum(value).over(upto)).join(carried, keys)
             .withColumn(total, F.col(total) + F.col("_rt_carry")).drop("_rt_b", "_rt_carry"))


def last_before(rows: DataFrame, earlier: DataFrame, group: Sequence[str], at: str, found: str,
                bucket: Column) -> DataFrame:
    """Add to ``rows`` the latest value of ``at`` in ``earlier`` that is strictly before their own.

    ``found`` is NULL where the group has none. Both tables are merged by time inside each bucket; what
    earlier buckets of the group hold comes from one row per bucket, however far back it lies. Rows
    of ``earlier`` with a NULL in ``group`` or ``at`` are never found.
    """
    keys = [*group, "_lb_b"]
    both = rows.withColumn("_lb_seen", F.lit(None).cast(earlier.schema[at].dataType)).unionByName(
        earlier.select(*group, at, F.col(at).alias("_lb_seen")).where(F.col(at).isNotNull()),
        allowMissingColumns=True).withColumn("_lb_b", bucket)
    before = Window.partitionBy(*keys).orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    buckets = Window.partitionBy(*group).orderBy("_lb_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.where("_lb_seen is not null").groupBy(*keys).agg(F.max("_lb_seen").alias("_lb_max"))
                   .unionByName(rows.select(*group, bucket.alias("_lb_b")).distinct(), allowMissingColumns=True)
                   .groupBy(*keys).agg(F.max("_lb_max").alias("_lb_max"))
                   .select(*keys, F.max("_lb_max").over(buckets).alias("_lb_carry")))
    return (both.withColumn("_lb_in", F.max("_lb_seen").over(before)).where("_lb_seen is null")
                .join(carried, keys, "left").withColumn(found, F.coalesce("_lb_in", "_lb_carry"))
                .select(*rows.columns, found))
