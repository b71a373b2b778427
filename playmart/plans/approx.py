"""Approximate and sampled answers that trade exactness for memory at scale.

Distinct counts use HyperLogLog sketches and quantiles
use Spark's bounded-error percentile sketch; both merge partial sketches per task, so
memory per group stays fixed however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import from_epoch_millis

# 2^12 registers: exact for small sets, a standard error of 1.6% beyond.
SKETCH_BITS = 12
QUANTILE_ACCURACY = 10_000
# Songs that a summary of frequent ones keeps counters for.
TRACKED = 8192


def approx_daily_active_users(listen_log: DataFrame) -> DataFrame:
    """Estimated distinct signed-in users per UTC day."""
    return (listen_log.select(F.to_date(from_epoch_millis("ts")).alias("activity_date"),
                              "user_id")
                      .groupBy("activity_date")
                      .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS))
                            .cast("double").alias("est_users")))


def approx_listeners_per_artist(songplays: DataFrame) -> DataFrame:
    """Estimated distinct listeners per artist of the fact."""
    return (songplays.where(F.col("artist_id").isNotNull()).groupBy("artist_id")
                     .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS))
                           .cast("double").alias("est_listeners")))


def approx_session_length_quantiles(listen_log: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of client session duration in seconds.

    Rank error is at most 1/``QUANTILE_ACCURACY`` of the number of sessions.
    """
    durations = (listen_log.groupBy("session_id")
                           .agg(((F.max("ts") - F.min("ts")) / 1000.0).alias("d")))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return durations.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitter_songs(songplays: DataFrame, share: float = 0.01) -> DataFrame:
    """Songs holding at least ``share`` of all fact rows, with their estimated play counts.

    One pass over the fact keeps a summary of frequent songs of fixed size in each task, however many
    songs there are. Counts are never too low and by less than 3.5 in ``TRACKED`` of all rows too high, so no
    song is missed and none returned that is further below ``share``.
    """
    top = songplays.agg(F.count("*").alias("n"), F.expr(
        f"approx_top_k(song_id, {min(TRACKED, int(2 / share))}, {TRACKED})").alias("songs"))
    return (top.select("n", F.inline("songs")).where((F.col("count") >= share * F.col("n")) & F.col("item").isNotNull())
               .select(F.col("item").alias("song_id"), F.col("count").cast("double").alias("est_plays")))


def stratified_sample(pairs: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the row and the seed, so it is the same on every run and on
    every retried task, whatever the partitioning.
    """
    bits = F.xxhash64(*[F.col(c) for c in pairs.columns], F.lit(seed)).bitwiseAND(
        F.lit(0x7FFFFFFF).cast("bigint"))
    u = bits / F.lit(float(0x80000000))
    return pairs.where(u < fraction)


def sample_users_by_level(events: DataFrame, fraction: float = 0.1) -> DataFrame:
    """A ``fraction`` sample of (user, level) strata among playing users."""
    from playmart.plans.star import play_events

    strata = (play_events(events).where(F.col("user_id").isNotNull())
              .select("user_id", "level").distinct())
    return stratified_sample(strata, fraction)


# 2^13 hashes: the overlap of two sets is off by about 0.6% of all their members, one standard error.
OVERLAP_BITS = 13

RETURNING_LISTENERS_SQL = """
WITH old AS (SELECT DISTINCT artist_id, user_id FROM past_plays JOIN song_records USING (song_id)),
new AS (
  SELECT DISTINCT s.artist_id, p.user_id FROM listen_log p
  JOIN song_records s ON s.artist_name = p.artist AND s.title = p.song
  WHERE p.page LIKE '%NextSong%' AND p.user_id IS NOT NULL
)
SELECT artist_id, count(*) FILTER (old.user_id IS NOT NULL AND new.user_id IS NOT NULL) AS n_returning,
       count(*) AS n_listeners
FROM old FULL JOIN new USING (artist_id, user_id) GROUP BY artist_id
"""


def listener_sketches(plays: DataFrame, artists: DataFrame, song: list[str]) -> DataFrame:
    """One sketch of the distinct listeners of each artist (artist_id, listeners).

    ``song`` names the columns that ``plays`` and ``artists`` share. Listeners are first sketched per song,
    so only sketches meet the artists and a hit song is one row by then.
    """
    songs = (plays.where(F.col("user_id").isNotNull()).groupBy(*song)
                  .agg(F.theta_sketch_agg("user_id", OVERLAP_BITS).alias("listeners")))
    return (songs.join(artists.select(*song, "artist_id").distinct(), song).groupBy("artist_id")
                 .agg(F.theta_union_agg("listeners", OVERLAP_BITS).alias("listeners")))


def returning(last_season: DataFrame, this_season: DataFrame) -> DataFrame:
    """Estimated listeners that an artist had in both seasons, from the seasons' stored sketches."""
    both = last_season.join(this_season.withColumnRenamed("listeners", "now"), "artist_id", "full")
    shared = F.theta_sketch_estimate(F.theta_intersection("listeners", "now")).cast("double")
    return both.select("artist_id", F.when(F.col("listeners").isNotNull() & F.col("now").isNotNull(), shared)
                       .otherwise(F.lit(0.0)).alias("est_returning"))
