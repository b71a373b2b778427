"""Refreshes, deliveries and comparisons of loads, on the shared tables and on made-up rows."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from playmart import pipeline, schemas
from playmart.jobs import activity, audits, loads, reports
from playmart.operators.keys import assign_ids, row_differences
from playmart.plans.activity import SIMULTANEOUS_STREAMS_SQL
from playmart.plans.activity import simultaneous_streams as streams_of
from playmart.plans.reports import ARTIST_PAYOUT_SHARES_SQL, FACT_SQL
from playmart.session import fresh_dir
from playmart.sources.tables import staged_events, staged_songs
from playmart.warehouse import Warehouse
from table_checks import assert_same_rows


@pytest.fixture(params=["sf_small", "sf_odd"])
def source_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", [
    (audits.compare_user_loads, audits.COMPARE_USER_LOADS_SQL),
    (activity.simultaneous_streams, SIMULTANEOUS_STREAMS_SQL),
    (loads.refresh_play_days, loads.REFRESH_PLAY_DAYS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, source_dir, job, sql):
    assert_same_rows(job(spark, source_dir), sql, source_dir)


def test_full_refresh_leaves_nothing_of_the_old_rows(spark, sf_small):
    assert_same_rows(loads.full_refresh(spark, sf_small), loads.FULL_REFRESH_SQL, sf_small)


def test_full_refresh_fails_where_a_required_value_is_missing(spark, sf_odd):
    with pytest.raises(RuntimeError, match="songplays"):
        loads.full_refresh(spark, sf_odd)


def test_streams_of_made_up_plays(spark):
    # Made-up plays (user, session, ts, seconds): user 1 has two sessions that only touch, user 2
    # overlaps twice within one session and once with another, user 3 plays across hours.
    rows = [(1, 1, 0, 10.0), (1, 2, 10_000, 5.0), (2, 1, 0, 10.0), (2, 1, 5_000, 10.0), (2, 2, 14_999, 1.0),
            (2, 2, 14_999, 1.0), (3, 1, 0, 1e7), (3, 2, 9_000_000, 1.0), (3, 3, 9_000_500, 0.2),
            (4, 1, 0, float("nan")), (4, 2, 0, float("inf")), (4, 3, 0, -1.0), (None, 1, 0, 5.0)]
    log = spark.createDataFrame([(*r, "NextSong") for r in rows],
                                "user_id long, session_id long, ts long, length double, page string")
    got = {r.user_id: (r.peak_sessions, r.peak_start.timestamp() % 86_400) for r in streams_of(log).collect()}
    assert {k: v[0] for k, v in got.items()} == {2: 2, 3: 3}
    assert round(got[3][1] - got[2][1], 3) == 8985.501


def test_wide_rows_are_the_fact_with_matching_attributes(spark, source_dir):
    wide = reports.wide_songplays(spark, source_dir)
    columns = list(schemas.SONGPLAY_DATA_COLUMNS)
    assert_same_rows(wide.select(columns), FACT_SQL + f"SELECT {', '.join(columns)} FROM fact", source_dir)
    star = reports.star_from_sources(spark, source_dir)
    rows = wide.collect()
    for key, table, names in (("user_id", star.users, ["first_name", "last_name", "gender"]),
                              ("song_id", star.songs, ["title", "duration", "year"]),
                              ("artist_id", star.artists, ["name"])):
        known, shown = defaultdict(set), defaultdict(set)
        for r in table.collect():
            known[r[key]].add(tuple(r[n] for n in names))
        for r in rows:
            shown[r[key]].add(tuple(r[{"year": "song_year", "name": "artist_name"}.get(n, n)] for n in names))
        for value, found in shown.items():
            assert len(found) == 1 and (value is None or found <= known[value])
    assert all(r.hour == r.start_time.hour and r.weekday == r.start_time.isoweekday() % 7 for r in rows)


def test_wide_rows_move_plays_only_to_their_songs_and_listeners(spark, sf_small, capsys):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        reports.wide_songplays(spark, sf_small).explain("formatted")
    finally:
        spark.conf.set(limit, usual)
    moved = re.findall(r"\) Exchange\nInput[^\n]*user_agent", capsys.readouterr().out)
    assert len(moved) == 2


def test_second_refresh_rewrites_no_day(spark, sf_small):
    wh = Warehouse.fresh(spark)
    log, catalog = staged_events(spark, sf_small), staged_songs(spark, sf_small)
    path = fresh_dir(spark, "days")
    pipeline.export_by_date(pipeline.songplay_rows(log.limit(0), catalog), path)
    first = pipeline.refresh_play_days(wh, path, log, catalog).collect()
    assert first and all(r.rows_before == 0 for r in first)
    assert pipeline.refresh_play_days(wh, path, log, catalog).collect() == []
    assert spark.read.parquet(path).count() == sum(r.rows_after for r in first)


def test_rows_left_out_of_numbering_leave_no_gap(spark):
    # Made-up rows in three ranges, the last of which has no complete row.
    rows = spark.createDataFrame([(i, None if i % 3 == 1 or i > 60 else "x") for i in range(90)], "n int, v string")
    got = assign_ids(rows.repartitionByRange(3, "n"), "id", start=5, order_by=["n"], ranged=True,
                     only=F.col("v").isNotNull()).collect()
    whole = sorted((r.n, r.id) for r in got if r.v)
    assert len(got) == 90 and all((r.id is None) == (r.v is None) for r in got)
    assert [i for _, i in whole] == list(range(5, 5 + len(whole)))


def test_presorted_rows_are_written_apart_as_they_lie(spark, sf_small):
    wh = Warehouse.fresh(spark)
    plays = loads.build_songplays(spark, sf_small).orderBy(F.desc("songplay_id")).coalesce(1)
    written = spark.read.parquet(wh.write_apart("songplays", plays, presorted=True))
    ids = [r.songplay_id for r in written.collect()]
    assert len(written.inputFiles()) == 1 and len(ids) > 1 and ids == sorted(ids, reverse=True)


def test_row_differences_treat_null_as_equal(spark):
    left = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b")], "k int, v string")
    right = spark.createDataFrame([(1, None), (2, "A"), (3, "b")], "k int, v string")
    got = {tuple(r) for r in row_differences(left, right, ("new", "stored")).collect()}
    assert got == {("new", 2, "a"), ("stored", 2, "A")}


def test_payouts_match_sql_and_add_up(spark, source_dir):
    got = reports.artist_payout_shares(spark, source_dir)
    assert_same_rows(got, ARTIST_PAYOUT_SHARES_SQL, source_dir)
