"""Listening-activity jobs over the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import activity, day_sets, outages
from playmart.session import fresh_dir
from playmart.sources.tables import read_source


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "listen_log")


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.daily_active_users(_log(spark, source_dir))


def daily_plays_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.daily_plays_by_level(_log(spark, source_dir))


def listening_time_per_user_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.listening_time_per_user_day(_log(spark, source_dir))


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.session_summary(_log(spark, source_dir))


def skipped_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.skipped_plays(_log(spark, source_dir))


def upgrade_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.upgrade_funnel(_log(spark, source_dir))


def churned_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.churned_users(_log(spark, source_dir))


def retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.retention_cohorts(_log(spark, source_dir))


def user_platforms(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.user_platforms(_log(spark, source_dir))


def error_rate_by_page(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.error_rate_by_page(_log(spark, source_dir))


def user_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.user_activity_summary(_log(spark, source_dir))


def sessionize_by_inactivity(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.sessionize_by_inactivity(_log(spark, source_dir))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five rows of the activity log, as stored."""
    return activity.preview(_log(spark, source_dir), 5)


def simultaneous_streams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that play in several sessions at once, as shared subscriptions do."""
    return activity.simultaneous_streams(_log(spark, source_dir))


def upgrade_adverts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The advert that each upgrade is credited to."""
    return activity.upgrade_adverts(_log(spark, source_dir))


def plays_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.plays_rollup(_log(spark, source_dir))


def plays_during_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listeners whose music was playing while the servers failed."""
    return outages.plays_during_outages(read_source(spark, source_dir, "server_requests"), _log(spark, source_dir))


def active_users_by_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Different users in every range of days, from stored sets of each day's users."""
    path = fresh_dir(spark, "daily-users")
    day_sets.add(path, _log(spark, source_dir))
    return day_sets.users_by_range(day_sets.read(spark, path))


def frustrated_exits(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.frustrated_exits(_log(spark, source_dir))
