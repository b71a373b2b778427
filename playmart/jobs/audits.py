"""Load-check and data-quality audit jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.jobs.reports import star_from_sources
from playmart.operators.keys import row_differences
from playmart.plans import audits
from playmart.plans.star import time_rows, user_rows
from playmart.session import stored
from playmart.sources.tables import read_source, staged_events, staged_songs


def star_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The seven tables one full load into empty tables would hold, as lazy DataFrames."""
    star = star_from_sources(spark, source_dir)
    return {
        "staging_events": star.events,
        "staging_songs": star.catalog,
        "songplays": star.songplays,
        "users": star.users,
        "songs": star.songs,
        "artists": star.artists,
        "time": star.time,
    }


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each of the seven tables after one full load."""
    return audits.table_counts(star_tables(spark, source_dir))


def user_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.key_counts(star_from_sources(spark, source_dir).users, "user_id")


def song_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.key_counts(star_from_sources(spark, source_dir).songs, "song_id")


def duplicate_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared primary keys held by several rows of the dimension and time tables.

    Fact ids come from the identity assignment and are unique by construction, so the
    fact is audited by ``duplicate_keys`` only when it is read from a stored table.
    """
    star = star_from_sources(spark, source_dir)
    parts = [
        audits.duplicate_keys(star.users, "user_id", "users"),
        audits.duplicate_keys(star.songs, "song_id", "songs"),
        audits.duplicate_keys(star.artists, "artist_id", "artists"),
        audits.duplicate_keys(star.time.withColumn("start_time", F.date_format(
            "start_time", "yyyy-MM-dd HH:mm:ss.SSS")), "start_time", "time"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact foreign keys missing from their dimension, with an earlier load's users."""
    star = star_from_sources(spark, source_dir)
    # Stored once: each audit would otherwise build the fact anew.
    fact = stored(star.songplays.select("start_time", "user_id", "song_id", "artist_id"), "fact-keys")
    prior = read_source(spark, source_dir, "prior_users")
    parts = [
        audits.orphan_keys(fact, "user_id", prior),
        audits.orphan_keys(fact, "song_id", star.songs),
        audits.orphan_keys(fact, "artist_id", star.artists),
        audits.orphan_keys(fact, "start_time", time_rows(fact)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required columns that rows bound for the star tables would leave NULL."""
    star = star_from_sources(spark, source_dir)
    fact_required = [c for c in schemas.SONGPLAYS.required if c != "songplay_id"]
    return audits.not_null_violations({
        "songplays": (star.songplays, fact_required),
        "users": (star.users, schemas.USERS.required),
        "songs": (star.songs, schemas.SONGS.required),
        "artists": (star.artists, schemas.ARTISTS.required),
        "time": (star.time, schemas.TIME.required),
    })


def duplicate_event_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_events(read_source(spark, source_dir, "listen_log"))


def late_event_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.late_events(read_source(spark, source_dir, "listen_log"))


def catalog_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.catalog_quality(read_source(spark, source_dir, "song_records"))


def artist_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.artist_name_variants(read_source(spark, source_dir, "song_records"))


def unmatched_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.unmatched_plays(staged_events(spark, source_dir),
                                  staged_songs(spark, source_dir))


def play_match_rate_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.match_rate_by_day(staged_events(spark, source_dir),
                                    staged_songs(spark, source_dir))


def normalized_play_match(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.normalized_matches(staged_events(spark, source_dir),
                                     staged_songs(spark, source_dir))


COMPARE_USER_LOADS_SQL = """
WITH fresh AS (
  SELECT user_id, first_name, last_name, gender, level FROM listen_log WHERE page LIKE '%NextSong%'
),
old AS (SELECT user_id, first_name, last_name, gender, level FROM prior_users)
SELECT 'new' AS side, * FROM (SELECT * FROM fresh EXCEPT SELECT * FROM old)
UNION ALL SELECT 'stored', * FROM (SELECT * FROM old EXCEPT SELECT * FROM fresh)
"""


def compare_user_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows by which a new user dimension and the one of an earlier load differ."""
    return row_differences(user_rows(staged_events(spark, source_dir)),
                           read_source(spark, source_dir, "prior_users"), ("new", "stored"))
