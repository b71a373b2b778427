"""Warehouse load jobs: full loads, reruns, star-table builds and incremental merges.

Every job loads into a new warehouse under the shared checkpoint folder and returns
what it reads back from the stored tables, so results reflect what was committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart import pipeline, schemas
from playmart.session import fresh_dir, stored
from playmart.sources.tables import read_source, staged_events, staged_songs
from playmart.warehouse import Warehouse
from playmart.plans.reports import FACT_SQL
from playmart.plans.activity import USER_LEVEL_HISTORY_SQL
from playmart.plans.star import songplay_rows

# DuckDB statements stating what the stored tables hold after each job.
RUN_FULL_LOAD_SQL = FACT_SQL + """
SELECT 'staging_events' AS table_name, (SELECT count(*) FROM listen_log) AS row_count
UNION ALL SELECT 'staging_songs', (SELECT count(*) FROM song_records)
UNION ALL SELECT 'songplays', (SELECT count(*) FROM fact)
UNION ALL SELECT 'users', (SELECT count(*) FROM users)
UNION ALL SELECT 'songs', (SELECT count(*) FROM songs)
UNION ALL SELECT 'artists', (SELECT count(*) FROM artists)
UNION ALL SELECT 'time', (SELECT count(DISTINCT start_time) FROM fact)
"""

RERUN_SAME_FILES_SQL = FACT_SQL + """
, once AS (
  SELECT 'staging_events' AS table_name, (SELECT count(*) FROM listen_log) AS n, 2 AS k
  UNION ALL SELECT 'staging_songs', (SELECT count(*) FROM song_records), 2
  UNION ALL SELECT 'songplays', (SELECT count(*) FROM fact), 2
  UNION ALL SELECT 'users', (SELECT count(*) FROM users), 1
  UNION ALL SELECT 'songs', (SELECT count(*) FROM songs), 1
  UNION ALL SELECT 'artists', (SELECT count(*) FROM artists), 1
  UNION ALL SELECT 'time', (SELECT count(DISTINCT start_time) FROM fact), 2
)
SELECT table_name, 1 AS run, n AS row_count FROM once
UNION ALL SELECT table_name, 2, n * k FROM once
"""

BUILD_SONGPLAYS_SQL = FACT_SQL + """
SELECT row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST,
         level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST,
         session_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST) - 1
         AS songplay_id, *
FROM fact
"""

BUILD_USERS_SQL = FACT_SQL + "SELECT * FROM users"
BUILD_SONGS_SQL = FACT_SQL + "SELECT * FROM songs"
BUILD_ARTISTS_SQL = FACT_SQL + "SELECT * FROM artists"

BUILD_TIME_SQL = FACT_SQL + """
SELECT DISTINCT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM fact
"""

INCREMENTAL_USERS_INSERT_ONLY_SQL = FACT_SQL + """
SELECT * FROM users WHERE user_id NOT IN (SELECT user_id FROM prior_users)
"""

UPSERT_USERS_LATEST_SQL = """
WITH latest AS (
  SELECT user_id,
         arg_max((first_name, last_name, gender, level),
                 (ts, session_id, item_in_session)) AS a
  FROM listen_log WHERE user_id IS NOT NULL GROUP BY user_id
),
kept AS (
  SELECT user_id, arg_max((first_name, last_name, gender), level = 'paid') AS a,
         CASE WHEN bool_or(level = 'paid') THEN 'paid' ELSE max(level) END AS level
  FROM prior_users WHERE user_id NOT IN (SELECT user_id FROM latest) GROUP BY user_id
)
SELECT user_id, a[1] AS first_name, a[2] AS last_name, a[3] AS gender, a[4] AS level
FROM latest
UNION ALL
SELECT user_id, a[1], a[2], a[3], level FROM kept
"""

IDEMPOTENT_FACT_APPEND_SQL = BUILD_SONGPLAYS_SQL

PARTITIONED_FACT_EXPORT_SQL = FACT_SQL + """
SELECT CAST(start_time AS DATE) AS play_date, count(*) AS n_rows FROM fact GROUP BY 1
"""

RESUME_AFTER_STOP_SQL = """
SELECT make_timestamp(ts * 1000) AS ts, user_id, session_id, item_in_session, page, auth,
       level, artist, song, length, first_name, last_name, gender, location, registration,
       user_agent, method, status, source_file
FROM listen_log
WHERE source_file NOT IN (SELECT source_file FROM load_ledger WHERE status = 'loaded')
"""

USER_LEVEL_HISTORY_SQL = USER_LEVEL_HISTORY_SQL


def _sources(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return staged_events(spark, source_dir), staged_songs(spark, source_dir)


def run_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage logs and songs, build the five star tables, and count every table's rows."""
    wh = Warehouse.fresh(spark)
    pipeline.run(wh, *_sources(spark, source_dir))
    return wh.count_rows(schemas.LOAD_ORDER)


def rerun_same_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full load twice on the same inputs; row counts after each run."""
    wh = Warehouse.fresh(spark)
    for run_number in (1, 2):
        pipeline.run(wh, *_sources(spark, source_dir))
        pipeline.record_counts(wh, run_number)
    return wh.table("load_audit").select("table_name", "run", "row_count")


def build_songplays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the song-play fact with surrogate ids to an empty fact table."""
    wh = Warehouse.fresh(spark)
    pipeline.append_songplays(wh, *_sources(spark, source_dir))
    return wh.table("songplays")


def build_users(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark)
    pipeline.append_users(wh, staged_events(spark, source_dir))
    return wh.table("users")


def build_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark)
    pipeline.append_songs(wh, staged_songs(spark, source_dir))
    return wh.table("songs")


def build_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark)
    pipeline.append_artists(wh, staged_songs(spark, source_dir))
    return wh.table("artists")


def build_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact, then the time dimension from the stored fact."""
    wh = Warehouse.fresh(spark)
    pipeline.append_songplays(wh, *_sources(spark, source_dir))
    pipeline.append_time(wh)
    return wh.table("time")


def _with_prior_users(spark: SparkSession, source_dir: str) -> Warehouse:
    wh = Warehouse.fresh(spark)
    wh.append("users", read_source(spark, source_dir, "prior_users"))
    return wh


def incremental_users_insert_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second user load onto an earlier load's users: only unseen ids are added.

    Returns the rows appended (kept in a checkpoint, since recomputing them after the
    append would find nothing new).
    """
    wh = _with_prior_users(spark, source_dir)
    from playmart.plans.star import new_user_rows

    new_rows = new_user_rows(staged_events(spark, source_dir), wh.table("users")).checkpoint()
    wh.append("users", new_rows)
    return new_rows


def upsert_users_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per user with the latest event's attributes, swapped in atomically."""
    wh = _with_prior_users(spark, source_dir)
    merged = pipeline.merge_users_latest(read_source(spark, source_dir, "listen_log"),
                                         wh.table("users"))
    wh.replace("users", merged)
    return wh.table("users")


def user_level_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the log into a stored level history (empty at first) and return it."""
    wh = Warehouse.fresh(spark)
    log = read_source(spark, source_dir, "listen_log")
    merged = pipeline.merge_level_history(wh.table("user_level_history"), log, log)
    wh.replace("user_level_history", merged)
    return wh.table("user_level_history")


def idempotent_fact_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the fact (and time) twice with the idempotent append; the stored fact."""
    wh = Warehouse.fresh(spark)
    for _ in range(2):
        pipeline.append_songplays(wh, *_sources(spark, source_dir), idempotent=True)
        pipeline.append_time(wh, idempotent=True)
    return wh.table("songplays")


def partitioned_fact_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the stored fact as date folders; rows per date, read back from the files."""
    wh = Warehouse.fresh(spark)
    pipeline.append_songplays(wh, *_sources(spark, source_dir))
    path = fresh_dir(spark, "songplays-by-date")
    pipeline.export_by_date(wh.table("songplays"), path)
    schema = T.StructType(schemas.SONGPLAYS.schema.fields
                          + [T.StructField("play_date", T.DateType())])
    back = spark.read.schema(schema).option("basePath", path).parquet(path)
    return back.groupBy("play_date").agg(F.count(F.lit(1)).alias("n_rows"))


def resume_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restart a stopped log load from its ledger: only files not recorded as loaded."""
    wh = Warehouse.fresh(spark)
    wh.append("load_ledger", read_source(spark, source_dir, "load_ledger"))
    pipeline.resume_log_load(wh, staged_events(spark, source_dir))
    return pipeline.staging_as_log(wh.table("staging_events"))


# How listening splits between the free and paid tiers, month by month.
PLAYS_BY_MONTH = """
SELECT level, CAST(month(start_time) AS INT) AS play_month, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM {fact} GROUP BY level, month(start_time)
"""

PLAYS_BY_LEVEL_AND_MONTH_SQL = FACT_SQL + PLAYS_BY_MONTH.format(fact="fact")


def adhoc_sql(spark: SparkSession, source_dir: str,
              text: str = PLAYS_BY_MONTH.format(fact="songplays")) -> DataFrame:
    """Load the warehouse, then run an analyst's SQL text over its tables.

    Unqualified table names (staging_events, staging_songs, songplays, users, songs,
    artists, time) resolve to the loaded warehouse.
    """
    wh = Warehouse.fresh(spark)
    pipeline.run(wh, *_sources(spark, source_dir))
    return wh.sql(text)


def list_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The warehouse's tables after one full load, to check that all of them exist."""
    wh = Warehouse.fresh(spark)
    pipeline.run(wh, *_sources(spark, source_dir))
    return wh.list_tables()


FULL_REFRESH_SQL = f"""
WITH once AS ({RUN_FULL_LOAD_SQL})
SELECT 'loaded' AS stage, table_name, row_count FROM once
UNION ALL SELECT 'recreated', table_name, 0 FROM once
UNION ALL SELECT 'reloaded', table_name, row_count FROM once
"""


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load, drop and recreate the tables, and load again; every table's rows after each stage."""
    wh = Warehouse.fresh(spark)

    def load() -> None:
        report = pipeline.run(wh, *_sources(spark, source_dir))
        if report.stopped_at:
            raise RuntimeError(f"the load stopped at {report.stopped_at}: {report.error}")

    counts = []
    for stage, step in (("loaded", load), ("recreated", wh.reset), ("reloaded", load)):
        step()
        counts.append(stored(wh.count_rows(schemas.LOAD_ORDER), "row-counts")
                      .select(F.lit(stage).alias("stage"), "table_name", "row_count"))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


REFRESH_PLAY_DAYS_SQL = """
WITH f AS (
  SELECT make_timestamp(p.ts * 1000) AS start_time, bool_or(p.source_file IN (
           SELECT source_file FROM load_ledger WHERE status = 'loaded')) AS old
  FROM listen_log p JOIN song_records s ON s.artist_name = p.artist AND s.title = p.song
  WHERE p.page LIKE '%NextSong%'
  GROUP BY p.ts, p.user_id, p.level, s.song_id, s.artist_id, p.session_id, s.artist_location, p.user_agent
)
SELECT CAST(start_time AS DATE) AS play_date, count(*) FILTER (old) AS rows_before, count(*) AS rows_after
FROM f GROUP BY 1 HAVING NOT bool_and(old)
"""


def refresh_play_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete a fact kept in daily folders after a log load that stopped; the days it rewrites."""
    wh = Warehouse.fresh(spark)
    wh.append("load_ledger", read_source(spark, source_dir, "load_ledger"))
    log, catalog = _sources(spark, source_dir)
    done = wh.table("load_ledger").where("status = 'loaded'").select("source_file").distinct()
    path = fresh_dir(spark, "songplays-by-date")
    pipeline.export_by_date(songplay_rows(log.join(done, "source_file", "left_semi"), catalog), path)
    return pipeline.refresh_play_days(wh, path, log, catalog)


ERASE_LISTENER_SQL = FACT_SQL + """
, starts AS (SELECT start_time, bool_and(user_id IS NOT DISTINCT FROM 100) AS own FROM fact GROUP BY start_time)
SELECT 'staging_events' AS table_name, count(*) AS n_before, count(*) FILTER (user_id = 100) AS n_erased
FROM listen_log
UNION ALL SELECT 'songplays', count(*), count(*) FILTER (user_id = 100) FROM fact
UNION ALL SELECT 'users', count(*), count(*) FILTER (user_id = 100) FROM users
UNION ALL SELECT 'time', count(*), count(*) FILTER (own) FROM starts
UNION ALL SELECT 'staging_songs', count(*), 0 FROM song_records
UNION ALL SELECT 'songs', count(*), 0 FROM songs
UNION ALL SELECT 'artists', count(*), 0 FROM artists
"""


def erase_listener(spark: SparkSession, source_dir: str, user_id: int = 100) -> DataFrame:
    """Load the warehouse and erase one listener, by default the shared account; rows that each table loses."""
    wh = Warehouse.fresh(spark)
    pipeline.run(wh, *_sources(spark, source_dir))
    before = stored(wh.count_rows(schemas.LOAD_ORDER), "row-counts")
    erased = pipeline.erase_listener(wh, user_id)
    gone = spark.createDataFrame(list(erased.items()), "table_name string, n long")
    return before.join(gone, "table_name", "left").select(
        "table_name", F.col("row_count").alias("n_before"), F.coalesce("n", F.lit(0)).alias("n_erased"))
