"""Dashboard reports equal their DuckDB statements on the shared tables."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows
from playmart.jobs import reports as jobs
from playmart.plans import reports as plans

CASES = [
    (jobs.total_users, plans.TOTAL_USERS_SQL),
    (jobs.users_by_level, plans.USERS_BY_LEVEL_SQL),
    (jobs.users_by_gender, plans.USERS_BY_GENDER_SQL),
    (jobs.top_locations, plans.TOP_LOCATIONS_SQL),
    (jobs.top_songs, plans.TOP_SONGS_SQL),
    (jobs.users_by_state, plans.USERS_BY_STATE_SQL),
    (jobs.top_listener_locations, plans.TOP_LISTENER_LOCATIONS_SQL),
    (jobs.song_play_counts, plans.SONG_PLAY_COUNTS_SQL),
    (jobs.plays_by_hour_weekday, plans.PLAYS_BY_HOUR_WEEKDAY_SQL),
    (jobs.top_songs_per_day, plans.TOP_SONGS_PER_DAY_SQL),
    (jobs.artist_monthly_trend, plans.ARTIST_MONTHLY_TREND_SQL),
    (jobs.dashboard_summary, plans.DASHBOARD_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    source_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, source_dir), sql, source_dir)
