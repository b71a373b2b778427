"""Properties: results ignore the session time zone and the number of partitions."""

from __future__ import annotations

import pytest

from table_checks import normalized
from playmart.jobs import activity, loads, reports


@pytest.mark.parametrize("job", [reports.top_songs_per_day, reports.plays_by_hour_weekday,
                                 reports.artist_monthly_trend, activity.daily_active_users,
                                 activity.retention_cohorts, activity.sessionize_by_inactivity,
                                 loads.build_time])
def test_results_ignore_session_time_zone(spark, sf_small, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = normalized(tuple(r) for r in job(spark, sf_small).collect())
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far = normalized(tuple(r) for r in job(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == far


@pytest.mark.parametrize("job", [reports.top_artists, activity.skipped_plays,
                                 activity.user_activity_summary, loads.build_songplays])
def test_results_ignore_partition_count(spark, sf_small, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = normalized(tuple(r) for r in job(spark, sf_small).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = normalized(tuple(r) for r in job(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
