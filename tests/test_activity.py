"""Activity analytics equal their DuckDB statements on the shared tables."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duck, normalized
from playmart.jobs import activity as jobs
from playmart.plans import activity as plans
from playmart.sources.tables import read_source

CASES = [
    (jobs.daily_active_users, plans.DAILY_ACTIVE_USERS_SQL),
    (jobs.daily_plays_by_level, plans.DAILY_PLAYS_BY_LEVEL_SQL),
    (jobs.listening_time_per_user_day, plans.LISTENING_TIME_PER_USER_DAY_SQL),
    (jobs.session_summary, plans.SESSION_SUMMARY_SQL),
    (jobs.skipped_plays, plans.SKIPPED_PLAYS_SQL),
    (jobs.upgrade_funnel, plans.UPGRADE_FUNNEL_SQL),
    (jobs.churned_users, plans.CHURNED_USERS_SQL),
    (jobs.retention_cohorts, plans.RETENTION_COHORTS_SQL),
    (jobs.user_platforms, plans.USER_PLATFORMS_SQL),
    (jobs.error_rate_by_page, plans.ERROR_RATE_BY_PAGE_SQL),
    (jobs.user_activity_summary, plans.USER_ACTIVITY_SUMMARY_SQL),
    (jobs.sessionize_by_inactivity, plans.SESSIONIZE_BY_INACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_activity_matches_sql(spark, request, which, job, sql):
    source_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, source_dir), sql, source_dir)


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_level_history_matches_sql(spark, request, which):
    source_dir = request.getfixturevalue(which)
    got = plans.user_level_history(read_source(spark, source_dir, "listen_log"))
    assert_same_rows(got, plans.USER_LEVEL_HISTORY_SQL, source_dir)


def test_preview_rows_come_from_the_table(spark, sf_odd):
    got = jobs.preview_rows(spark, sf_odd).collect()
    assert len(got) == 5
    table = normalized(duck(sf_odd).execute("SELECT * FROM listen_log").fetchall())
    for row in normalized(tuple(r) for r in got):
        assert row in table


def test_neighbours_cross_bucket_edges(spark):
    from playmart.operators.sequences import next_in_group, previous_in_group, time_bucket

    rows = [(1, 0), (1, 10), (1, 3_600_000 * 5), (1, 3_600_000 * 5 + 1), (2, 7), (2, 7)]
    df = spark.createDataFrame(rows, "g long, ts long")
    prev = previous_in_group(df, ["g"], ["ts"], ["ts"], time_bucket("ts"))
    got = sorted(((r.g, r.ts, r.prev_ts) for r in prev.collect()), key=repr)
    assert got == sorted([(1, 0, None), (1, 10, 0), (1, 18_000_000, 10),
                          (1, 18_000_001, 18_000_000), (2, 7, None), (2, 7, 7)], key=repr)
    nxt = next_in_group(df, ["g"], ["ts"], ["ts"], time_bucket("ts"))
    got = sorted(((r.g, r.ts, r.next_ts) for r in nxt.collect()), key=repr)
    assert got == sorted([(1, 0, 10), (1, 10, 18_000_000), (1, 18_000_000, 18_000_001),
                          (1, 18_000_001, None), (2, 7, None), (2, 7, 7)], key=repr)


def test_distinct_rows_tell_null_positions_apart(spark):
    from playmart.plans.activity import distinct_rows_on

    # Made-up rows: the last two differ only in which column holds the NULL.
    rows = [(1, "x", None), (1, "x", None), (1, None, "x")]
    df = spark.createDataFrame(rows, "k long, a string, b string")
    assert distinct_rows_on(df, ["k"]).count() == 2


def test_gap_sessions_match_brute_force(spark):
    import random

    from playmart.operators.sequences import gap_sessions

    gap = 1_800_000
    rng = random.Random(5)
    rows = []
    for user in range(6):
        t = rng.randrange(0, 10 * 3_600_000)
        for _ in range(60):
            rows.append((user, t))
            t += rng.choice([0, 1, gap - 1, gap, gap + 1, 3 * gap, 7_200_000, 60_000])
    # Made-up events: user 0 also gets exact repeats.
    rows += rows[:5]
    df = spark.createDataFrame(rows, "user_id long, ts long")
    got = sorted((r.user_id, r.ts, r.session_start_ms)
                 for r in gap_sessions(df, "user_id", "ts", gap).collect())
    want = []
    for user in range(6):
        times = sorted(t for u, t in rows if u == user)
        start, prev = None, None
        for t in times:
            if prev is None or t - prev > gap:
                start = t
            want.append((user, t, start))
            prev = t
    assert got == sorted(want)
