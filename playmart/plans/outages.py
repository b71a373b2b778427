"""Outages of the servers, and the listeners whose music was playing meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import from_epoch_millis, is_play
from playmart.operators.intervals import overlapping
from playmart.operators.sequences import gap_sessions
from playmart.session import stored

MINUTE_MS = 60_000
DAY_MS = 86_400_000
#: A minute is bad when so many requests failed in it and they are at least half of all.
LEAST_FAILED = 5

OUTAGES_SQL = """
WITH r AS (
  SELECT request_id, sent_at - sent_at % 60000 AS minute, max(CAST(status >= 500 AS INT)) AS failed
  FROM server_requests GROUP BY 1, 2
),
b AS (SELECT minute, sum(failed) AS n FROM r GROUP BY minute HAVING sum(failed) >= 5 AND 2 * sum(failed) >= count(*)),
g AS (SELECT minute, n, minute - 60000 * row_number() OVER (ORDER BY minute) AS run FROM b),
outages AS (
  SELECT min(minute) AS start, max(minute) + 60000 AS stop, CAST(sum(n) AS BIGINT) AS n_failed FROM g GROUP BY run
)
"""

PLAYS_DURING_OUTAGES_SQL = OUTAGES_SQL + """
, plays AS (
  SELECT DISTINCT user_id, session_id, ts, artist, song, length FROM listen_log
  WHERE page LIKE '%NextSong%' AND user_id IS NOT NULL AND isfinite(length) AND length > 0
)
SELECT make_timestamp(start * 1000) AS outage_start, user_id, count(*) AS n_plays
FROM outages JOIN plays ON ts < stop AND ts + 1000 * length > start GROUP BY 1, 2
"""


def bad_minutes(requests: DataFrame) -> DataFrame:
    """Minutes (minute, n_failed) in which most requests failed.

    A request that arrives again counts once in each minute that it was sent in, and as failed if
    any of its arrivals says so.
    """
    minute = F.col("sent_at") - F.pmod("sent_at", F.lit(MINUTE_MS))
    return (requests.groupBy("request_id", minute.alias("minute"))
                    .agg(F.max(F.col("status") >= 500).alias("failed"))
                    .groupBy("minute").agg(F.count_if("failed").alias("n_failed"), F.count("*").alias("n"))
                    .where((F.col("n_failed") >= LEAST_FAILED) & (2 * F.col("n_failed") >= F.col("n")))
                    .select("minute", "n_failed"))


def outages(requests: DataFrame) -> DataFrame:
    """Runs of bad minutes (start_ms, stop_ms, n_failed), in epoch milliseconds."""
    runs = gap_sessions(bad_minutes(requests).withColumn("all", F.lit(0)), "all", "minute", MINUTE_MS, DAY_MS)
    return runs.groupBy(F.col("session_start_ms").alias("start_ms")).agg(
        (F.max("minute") + MINUTE_MS).alias("stop_ms"), F.sum("n_failed").alias("n_failed"))


def plays_during_outages(requests: DataFrame, listen_log: DataFrame) -> DataFrame:
    """Per outage and listener, the plays that ran at some moment of the outage.

    A play runs for its song's length, whatever the listener does next.
    """
    plays = listen_log.where(is_play("page") & F.col("user_id").isNotNull() & (F.col("length") > 0)
                             & (F.col("length") < float("inf")))
    plays = (plays.select("user_id", "session_id", "ts", "artist", "song", "length").distinct()
                  .select("user_id", "ts", (F.col("ts") + 1000 * F.col("length")).alias("ends")))
    down = stored(outages(requests), "outages").drop("n_failed")
    return (overlapping(stored(plays, "plays"), ("ts", "ends"), down, ("start_ms", "stop_ms"))
            .groupBy(from_epoch_millis("start_ms").alias("outage_start"), "user_id")
            .agg(F.count("*").alias("n_plays")))
