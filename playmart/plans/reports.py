"""Dashboard reports over the star schema.

Counts over a fact joined to a dimension are aggregated on the fact first (a partial
aggregate before any shuffle, so a hit artist or song never lands whole in one task)
and only the small per-key counts are joined to the dimension. The result equals the
count of joined rows, including the doubling caused by repeated dimension keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import state_code
from playmart.operators.topk import rank_within, top_k
from playmart.plans.star import play_events

# DuckDB statements that state each report's result over the raw tables. ``FACT_SQL``
# defines the song-play fact as common table expressions.
FACT_SQL = """
WITH plays AS (SELECT * FROM listen_log WHERE page LIKE '%NextSong%'),
fact AS (
  SELECT DISTINCT make_timestamp(p.ts * 1000) AS start_time, p.user_id, p.level,
         s.song_id, s.artist_id, p.session_id, s.artist_location AS location, p.user_agent
  FROM plays p JOIN song_records s ON s.artist_name = p.artist AND s.title = p.song
),
users AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM plays),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records),
artists AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude
  FROM song_records
)
"""

TOTAL_USERS_SQL = FACT_SQL + "SELECT count(user_id) AS total_users FROM users"

USERS_BY_LEVEL_SQL = FACT_SQL + """
SELECT count(user_id) AS numusers, level FROM users GROUP BY level
"""

USERS_BY_GENDER_SQL = FACT_SQL + """
SELECT count(user_id) AS numusers, gender FROM users GROUP BY gender
"""

TOP_LOCATIONS_SQL = FACT_SQL + """
SELECT location, count(location) AS nusers FROM fact GROUP BY location
ORDER BY nusers DESC, location ASC NULLS LAST LIMIT 5
"""

TOP_SONGS_SQL = FACT_SQL + """
SELECT s.song_id, s.title, count(*) AS nplays
FROM fact f JOIN songs s ON f.song_id = s.song_id
GROUP BY s.song_id, s.title
ORDER BY nplays DESC, s.title ASC NULLS LAST, s.song_id ASC NULLS LAST
LIMIT 5
"""

USERS_BY_STATE_SQL = """
SELECT CASE WHEN strpos(location, ', ') > 0
             AND regexp_full_match(substr(location, strpos(location, ', ') + 2, 2), '[A-Z]{2}')
            THEN substr(location, strpos(location, ', ') + 2, 2) END AS state,
       count(DISTINCT user_id) AS numusers
FROM listen_log
WHERE page LIKE '%NextSong%' AND user_id IS NOT NULL
GROUP BY 1
"""

TOP_LISTENER_LOCATIONS_SQL = """
WITH fact AS (
  SELECT DISTINCT make_timestamp(p.ts * 1000) AS start_time, p.user_id, p.level,
         s.song_id, s.artist_id, p.session_id, p.location, p.user_agent
  FROM listen_log p JOIN song_records s ON s.artist_name = p.artist AND s.title = p.song
  WHERE p.page LIKE '%NextSong%'
)
SELECT location, count(location) AS nplays FROM fact GROUP BY location
ORDER BY nplays DESC, location ASC NULLS LAST LIMIT 5
"""

SONG_PLAY_COUNTS_SQL = FACT_SQL + """
SELECT c.song_id, count(f.song_id) AS nplays
FROM (SELECT DISTINCT song_id FROM song_records) c LEFT JOIN fact f ON f.song_id = c.song_id
GROUP BY c.song_id
"""

PLAYS_BY_HOUR_WEEKDAY_SQL = FACT_SQL + """
SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday,
       CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS nplays
FROM fact GROUP BY 1, 2
"""

TOP_SONGS_PER_DAY_SQL = FACT_SQL + """
SELECT play_date, song_id, nplays, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT CAST(start_time AS DATE) AS play_date, song_id, count(*) AS nplays,
         rank() OVER (PARTITION BY CAST(start_time AS DATE) ORDER BY count(*) DESC) AS rnk
  FROM fact GROUP BY 1, 2
) WHERE rnk <= 3
"""

ARTIST_MONTHLY_TREND_SQL = FACT_SQL + """
, monthly AS (
  SELECT artist_id, CAST(date_trunc('month', start_time) AS DATE) AS month_start,
         count(*) AS nplays
  FROM fact GROUP BY 1, 2
)
SELECT c.artist_id, c.month_start, c.nplays, coalesce(p.nplays, 0) AS prev_nplays,
       c.nplays - coalesce(p.nplays, 0) AS change
FROM monthly c LEFT JOIN monthly p
  ON p.artist_id = c.artist_id
 AND p.month_start = CAST(c.month_start - INTERVAL 1 MONTH AS DATE)
"""


DASHBOARD_SUMMARY_SQL = FACT_SQL + """
SELECT (SELECT count(*) FROM fact) AS n_plays,
       (SELECT count(DISTINCT user_id) FROM users) AS n_users,
       (SELECT count(DISTINCT song_id) FROM songs) AS n_songs,
       (SELECT count(DISTINCT artist_id) FROM artists) AS n_artists,
       (SELECT min(start_time) FROM fact) AS first_play,
       (SELECT max(start_time) FROM fact) AS last_play
"""


def _count_by(df: DataFrame, key: str, out: str = "n") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def top_artists(songplays: DataFrame, artists: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` artists with the most fact rows, grouped by artist id and name.

    An artist id with two name rows appears twice, each with the full count; the id is
    not returned. Ties at the cut go to the smaller name, then id.
    """
    per_artist = _count_by(songplays.where(F.col("artist_id").isNotNull()), "artist_id")
    grouped = (per_artist.join(artists.select("artist_id", "name"), "artist_id")
                         .groupBy("artist_id", "name").agg(F.sum("n").alias("nplays")))
    return top_k(grouped, "nplays", k, ties=("name", "artist_id")).select(
        F.col("name").alias("artist_name"), F.col("nplays").cast("bigint").alias("nplays"))


def total_users(users: DataFrame) -> DataFrame:
    """User rows with a non-NULL id: a user seen as free and as paid counts twice."""
    return users.agg(F.count("user_id").alias("total_users"))


def users_by_level(users: DataFrame) -> DataFrame:
    return users.groupBy("level").agg(F.count("user_id").alias("numusers")).select(
        "numusers", "level")


def users_by_gender(users: DataFrame) -> DataFrame:
    return users.groupBy("gender").agg(F.count("user_id").alias("numusers")).select(
        "numusers", "gender")


def top_locations(songplays: DataFrame, k: int = 5) -> DataFrame:
    """Fact locations with the most rows. The NULL location is a group counting 0."""
    grouped = songplays.groupBy("location").agg(F.count("location").alias("nusers"))
    return top_k(grouped, "nusers", k, ties=("location",))


def top_songs(songplays: DataFrame, songs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` songs with the most fact rows, grouped by song id and title."""
    per_song = _count_by(songplays.where(F.col("song_id").isNotNull()), "song_id")
    grouped = (per_song.join(songs.select("song_id", "title"), "song_id")
                       .groupBy("song_id", "title").agg(F.sum("n").alias("nplays")))
    return top_k(grouped, "nplays", k, ties=("title", "song_id")).select(
        "song_id", "title", F.col("nplays").cast("bigint").alias("nplays"))


def users_by_state(events: DataFrame) -> DataFrame:
    """Distinct playing users per US state code of the listener's location."""
    plays = play_events(events).where(F.col("user_id").isNotNull())
    return (plays.select(state_code("location").alias("state"), "user_id")
                 .groupBy("state").agg(F.count_distinct("user_id").alias("numusers")))


def top_listener_locations(songplays_by_listener: DataFrame, k: int = 5) -> DataFrame:
    """Listener locations with the most fact rows (fact built with the event location)."""
    grouped = songplays_by_listener.groupBy("location").agg(
        F.count("location").alias("nplays"))
    return top_k(grouped, "nplays", k, ties=("location",))


def song_play_counts(songplays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows per catalog song id, 0 for songs nobody played."""
    songs = catalog.select("song_id").where(F.col("song_id").isNotNull()).distinct()
    per_song = _count_by(songplays.where(F.col("song_id").isNotNull()), "song_id")
    return songs.join(per_song, "song_id", "left").select(
        "song_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("nplays"))


def plays_by_hour_weekday(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Fact rows per weekday (Sunday = 0) and hour, read through the time dimension."""
    per_start = _count_by(songplays, "start_time")
    return (per_start.join(time.select("start_time", "weekday", "hour"), "start_time")
                     .groupBy("weekday", "hour")
                     .agg(F.sum("n").cast("bigint").alias("nplays")))


def top_songs_per_day(songplays: DataFrame, k: int = 3) -> DataFrame:
    """Per UTC day, the songs whose competition rank by plays is at most ``k``."""
    daily = (songplays.select(F.to_date("start_time").alias("play_date"), "song_id")
                      .groupBy("play_date", "song_id")
                      .agg(F.count(F.lit(1)).alias("nplays")))
    ranked = rank_within(daily, ["play_date"], "nplays")
    return ranked.where(F.col("rank") <= k).select(
        "play_date", "song_id", "nplays", F.col("rank").cast("int").alias("rank"))


def artist_monthly_trend(songplays: DataFrame) -> DataFrame:
    """Fact rows per artist and calendar month next to the month before."""
    monthly = (songplays.select("artist_id",
                                F.trunc(F.to_date("start_time"), "month").alias("month_start"))
                        .groupBy("artist_id", "month_start")
                        .agg(F.count(F.lit(1)).alias("nplays")))
    prev = monthly.select(F.col("artist_id").alias("p_artist"),
                          F.add_months("month_start", 1).alias("p_next"),
                          F.col("nplays").alias("p_nplays"))
    joined = monthly.join(prev, (F.col("artist_id") == F.col("p_artist"))
                          & (F.col("month_start") == F.col("p_next")), "left")
    prev_n = F.coalesce(F.col("p_nplays"), F.lit(0))
    return joined.select("artist_id", "month_start", "nplays",
                         prev_n.alias("prev_nplays"),
                         (F.col("nplays") - prev_n).alias("change"))



def dashboard_summary(songplays: DataFrame, users: DataFrame, songs: DataFrame,
                      artists: DataFrame) -> DataFrame:
    """One row of load totals: fact rows, distinct users, songs and artists, and the
    first and last play time, for the message that closes a load.

    Each table gives one aggregated row; the rows are stacked and folded by a single
    global aggregate, so no table is joined to another.
    """
    ntz = "timestamp_ntz"
    none_t = F.lit(None).cast(ntz)
    stacked = [
        songplays.agg(F.count(F.lit(1)).alias("n"), F.min("start_time").alias("t0"),
                      F.max("start_time").alias("t1")).withColumn("metric", F.lit("n_plays")),
        users.agg(F.count_distinct("user_id").alias("n"))
             .select("n", none_t.alias("t0"), none_t.alias("t1"), F.lit("n_users").alias("metric")),
        songs.agg(F.count_distinct("song_id").alias("n"))
             .select("n", none_t.alias("t0"), none_t.alias("t1"), F.lit("n_songs").alias("metric")),
        artists.agg(F.count_distinct("artist_id").alias("n"))
               .select("n", none_t.alias("t0"), none_t.alias("t1"),
                       F.lit("n_artists").alias("metric")),
    ]
    rows = stacked[0]
    for part in stacked[1:]:
        rows = rows.unionByName(part)
    pick = [F.max(F.when(F.col("metric") == m, F.col("n"))).cast("bigint").alias(m)
            for m in ("n_plays", "n_users", "n_songs", "n_artists")]
    return rows.agg(*pick, F.min("t0").alias("first_play"), F.max("t1").alias("last_play"))


ARTIST_PAYOUT_SHARES_SQL = FACT_SQL + """
, paid AS (
  SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, user_id, artist_id, count(*) AS n
  FROM fact WHERE level = 'paid' AND user_id IS NOT NULL GROUP BY 1, 2, 3
),
parts AS (SELECT month, artist_id, n / sum(n) OVER (PARTITION BY month, user_id) AS part FROM paid)
SELECT month, artist_id, count(*) AS n_listeners, sum(part) AS payout FROM parts GROUP BY month, artist_id
"""


def artist_payout_shares(songplays: DataFrame) -> DataFrame:
    """What artists are due of each month's fees, when every paying listener's fee of 1 is split by plays.

    Plays are counted per listener and artist first, so a listener's total adds up one row per artist.
    """
    paid = songplays.where("level = 'paid' and user_id is not null and artist_id is not null")
    month = F.to_date(F.date_trunc("month", "start_time")).alias("month")
    plays = paid.groupBy(month, "user_id", "artist_id").agg(F.count("*").alias("n"))
    totals = plays.groupBy("month", "user_id").agg(F.sum("n").alias("total"))
    return (plays.join(totals, ["month", "user_id"]).groupBy("month", "artist_id")
                 .agg(F.count("*").alias("n_listeners"), F.sum(F.col("n") / F.col("total")).alias("payout")))
