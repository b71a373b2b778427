"""Dashboard report jobs: the star schema of one load and the questions asked of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import reports
from playmart.plans import star as star_plans
from playmart.plans.star import Star, songplay_rows, time_rows
from playmart.sources.tables import staged_events, staged_songs


def star_from_sources(spark: SparkSession, source_dir: str) -> Star:
    """The star tables one load into empty tables would write, as lazy DataFrames."""
    return Star(staged_events(spark, source_dir), staged_songs(spark, source_dir))


def top_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most-played artists, counted as fact rows per artist id and name."""
    star = star_from_sources(spark, source_dir)
    return reports.top_artists(star.songplays, star.artists)


def total_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the user dimension (not distinct people)."""
    return reports.total_users(star_from_sources(spark, source_dir).users)


def users_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.users_by_level(star_from_sources(spark, source_dir).users)


def users_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.users_by_gender(star_from_sources(spark, source_dir).users)


def top_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five fact locations (the artist's home) with the most plays."""
    return reports.top_locations(star_from_sources(spark, source_dir).songplays)


def top_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    star = star_from_sources(spark, source_dir)
    return reports.top_songs(star.songplays, star.songs)


def users_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.users_by_state(staged_events(spark, source_dir))


def top_listener_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five listener locations with the most matched plays."""
    fact = songplay_rows(staged_events(spark, source_dir), staged_songs(spark, source_dir),
                         listener_location=True)
    return reports.top_listener_locations(fact)


def song_play_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    star = star_from_sources(spark, source_dir)
    return reports.song_play_counts(star.songplays, star.catalog)


def plays_by_hour_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    star = star_from_sources(spark, source_dir)
    fact = star.songplays
    return reports.plays_by_hour_weekday(fact, time_rows(fact))


def top_songs_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_songs_per_day(star_from_sources(spark, source_dir).songplays)


def artist_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.artist_monthly_trend(star_from_sources(spark, source_dir).songplays)


def dashboard_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline totals of one load: plays, users, songs, artists, first and last play."""
    star = star_from_sources(spark, source_dir)
    return reports.dashboard_summary(star.songplays, star.users, star.songs, star.artists)


def wide_songplays(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star schema as one flat table for analysts, one row per song play."""
    return star_plans.wide_songplays(star_from_sources(spark, source_dir))


def artist_payout_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.artist_payout_shares(star_from_sources(spark, source_dir).songplays)
