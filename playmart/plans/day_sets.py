"""The exact set of users active on each day, kept as bitmaps, and the counts that follow from them.

A stored row holds 32,768 users of one day as bits. Sets of several days combine by OR, so any range
of days is answered from these rows alone; the log is read once, when its files arrive. Ids should
be numbered densely, as user ids are: far-apart ids each need a row of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import utc_date_of_millis
from playmart.session import stored

SETS = "day date, bucket long, users binary"

ACTIVE_USERS_BY_RANGE_SQL = """
WITH a AS (SELECT DISTINCT CAST(make_timestamp(ts * 1000) AS DATE) AS day, user_id FROM listen_log
           WHERE user_id IS NOT NULL),
d AS (SELECT DISTINCT day FROM a)
SELECT f.day AS first_day, l.day AS last_day, count(DISTINCT user_id) AS n_users
FROM d f JOIN d l ON f.day <= l.day JOIN a ON a.day BETWEEN f.day AND l.day GROUP BY 1, 2
"""


def read(spark: SparkSession, path: str) -> DataFrame:
    """The stored sets (day, bucket, users); none if nothing was stored yet."""
    try:
        return spark.read.schema(SETS).option("basePath", path).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], SETS)


def add(path: str, log: DataFrame) -> None:
    """Add the users of newly arrived log rows to the sets under ``path``.

    Only the days of these rows are written again. Adding rows twice, or in another order, gives the
    same sets. One writer at a time is assumed.
    """
    seen = (log.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
               .groupBy(utc_date_of_millis("ts").alias("day"), F.bitmap_bucket_number("user_id").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users")))
    new = stored(seen, "new-day-sets")
    old = read(log.sparkSession, path).join(new.select("day").distinct(), "day", "left_semi")
    merged = stored(old.select("day", "bucket", "users").unionByName(new).groupBy("day", "bucket")
                       .agg(F.bitmap_or_agg("users").alias("users")), "day-sets")
    (merged.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("day").parquet(path))


def users_between(sets: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """One row with the number of different users active from ``first_day`` to ``last_day``."""
    days = F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    united = sets.where(days).groupBy("bucket").agg(F.bitmap_or_agg("users").alias("users"))
    return united.agg(F.coalesce(F.sum(F.bitmap_count("users")), F.lit(0)).alias("n_users"))


def users_by_range(sets: DataFrame) -> DataFrame:
    """Different users for every pair of active days (first_day, last_day, n_users).

    Each group of users is counted by itself over all ranges, and the counts are added up. Memory per
    task follows the number of days, not of users.
    """
    days = sorted(r.day for r in sets.select("day").distinct().collect())
    number = {day: i for i, day in enumerate(days)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(days), len(days)), np.int64)
        for batch in batches:
            for at, users in zip(batch["days"], batch["users"]):
                active = np.zeros((len(days), 512), np.uint64)
                active[[number[d] for d in at]] = np.frombuffer(b"".join(users), np.uint64).reshape(-1, 512)
                for first in range(len(days)):
                    united = np.bitwise_or.accumulate(active[first:])
                    total[first, first:] += np.bitwise_count(united).sum(axis=1, dtype=np.int64)
        first, last = np.triu_indices(len(days))
        yield pd.DataFrame({"first": first, "last": last, "n": total[first, last]})

    groups = sets.groupBy("bucket").agg(F.collect_list("day").alias("days"), F.collect_list("users").alias("users"))
    counts = groups.drop("bucket").mapInPandas(count, "first int, last int, n long")
    numbers = sets.sparkSession.createDataFrame(list(enumerate(days)), "i int, d date")
    return (counts.groupBy("first", "last").agg(F.sum("n").alias("n_users"))
                  .join(numbers.toDF("first", "first_day"), "first").join(numbers.toDF("last", "last_day"), "last")
                  .select("first_day", "last_day", "n_users"))
