"""Warehouse loads: stored tables equal their DuckDB statements, and reruns, failures
and incremental merges behave as declared."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows
from playmart import pipeline
from playmart.jobs import loads as jobs
from playmart.plans.activity import user_level_history
from playmart.plans.star import songplay_rows
from playmart.sources.tables import read_source, staged_events, staged_songs
from playmart.warehouse import NotNullViolation, Warehouse

CASES = [
    (jobs.run_full_load, jobs.RUN_FULL_LOAD_SQL),
    (jobs.rerun_same_files, jobs.RERUN_SAME_FILES_SQL),
    (jobs.build_songplays, jobs.BUILD_SONGPLAYS_SQL),
    (jobs.build_users, jobs.BUILD_USERS_SQL),
    (jobs.build_songs, jobs.BUILD_SONGS_SQL),
    (jobs.build_artists, jobs.BUILD_ARTISTS_SQL),
    (jobs.build_time, jobs.BUILD_TIME_SQL),
    (jobs.incremental_users_insert_only, jobs.INCREMENTAL_USERS_INSERT_ONLY_SQL),
    (jobs.upsert_users_latest, jobs.UPSERT_USERS_LATEST_SQL),
    (jobs.user_level_history, jobs.USER_LEVEL_HISTORY_SQL),
    (jobs.idempotent_fact_append, jobs.IDEMPOTENT_FACT_APPEND_SQL),
    (jobs.partitioned_fact_export, jobs.PARTITIONED_FACT_EXPORT_SQL),
    (jobs.resume_after_stop, jobs.RESUME_AFTER_STOP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_matches_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sql, sf_small)


def test_fact_write_with_null_user_agent_fails_and_appends_nothing(spark, sf_odd):
    wh = Warehouse.fresh(spark)
    with pytest.raises(NotNullViolation):
        pipeline.append_songplays(wh, staged_events(spark, sf_odd), staged_songs(spark, sf_odd))
    assert wh.table("songplays").count() == 0


def test_full_load_stops_at_first_failing_write(spark, sf_odd):
    wh = Warehouse.fresh(spark)
    report = pipeline.run(wh, staged_events(spark, sf_odd), staged_songs(spark, sf_odd))
    assert report.written == ["staging_events", "staging_songs"]
    assert report.stopped_at == "songplays"
    assert wh.table("staging_events").count() > 0
    assert wh.table("users").count() == 0


def test_second_idempotent_load_appends_nothing(spark, sf_small):
    wh = Warehouse.fresh(spark)
    events, songs = staged_events(spark, sf_small), staged_songs(spark, sf_small)
    pipeline.append_songplays(wh, events, songs, idempotent=True)
    pipeline.append_time(wh, idempotent=True)
    first = (wh.table("songplays").count(), wh.table("time").count())
    pipeline.append_songplays(wh, events, songs, idempotent=True)
    pipeline.append_time(wh, idempotent=True)
    assert (wh.table("songplays").count(), wh.table("time").count()) == first
    ids = wh.table("songplays").select("songplay_id")
    assert ids.distinct().count() == ids.count()


def test_ids_continue_above_stored_maximum(spark, sf_small):
    wh = Warehouse.fresh(spark)
    events, songs = staged_events(spark, sf_small), staged_songs(spark, sf_small)
    pipeline.append_songplays(wh, events, songs)
    n = wh.table("songplays").count()
    pipeline.append_songplays(wh, events, songs)
    ids = sorted(r[0] for r in wh.table("songplays").select("songplay_id").collect())
    assert ids == list(range(2 * n))


def test_resume_second_run_appends_nothing(spark, sf_small):
    wh = Warehouse.fresh(spark)
    wh.append("load_ledger", read_source(spark, sf_small, "load_ledger"))
    pipeline.resume_log_load(wh, staged_events(spark, sf_small))
    first = wh.table("staging_events").count()
    assert pipeline.resume_log_load(wh, staged_events(spark, sf_small)).count() == 0
    assert wh.table("staging_events").count() == first


def test_insert_only_users_rerun_adds_nothing(spark, sf_small):
    wh = Warehouse.fresh(spark)
    wh.append("users", read_source(spark, sf_small, "prior_users"))
    pipeline.append_users(wh, staged_events(spark, sf_small))
    n = wh.table("users").count()
    pipeline.append_users(wh, staged_events(spark, sf_small))
    assert wh.table("users").count() == n


def test_level_history_merges_late_and_repeated_deliveries(spark):
    # Made-up events: user 1's paid event arrives late, between two free ones, and user 2 has
    # two sessions at one millisecond.
    rows = [(1, 1000, 1, 0, "free"), (1, 9000, 1, 1, "free"), (1, 5000, 1, 2, "paid"),
            (2, 3000, 7, 0, "free"), (2, 3000, 8, 0, "paid"), (3, 1, 1, 0, "free"),
            (None, 2, 5, 0, "free")]
    schema = "user_id long, ts long, session_id long, item_in_session int, level string"
    log = spark.createDataFrame(rows, schema)
    want = sorted(map(tuple, user_level_history(log).collect()), key=repr)
    assert [r[1] for r in sorted(want, key=lambda r: r[2]) if r[0] == 1] == ["free", "paid", "free"]
    wh = Warehouse.fresh(spark)
    seen = []
    for part in (rows[:2] + rows[4:5], rows[2:4], rows[5:], rows[2:4]):
        seen += part
        wh.replace("user_level_history", pipeline.merge_level_history(
            wh.table("user_level_history"), spark.createDataFrame(seen, schema),
            spark.createDataFrame(part, schema)))
    assert sorted(map(tuple, wh.table("user_level_history").collect()), key=repr) == want


def test_upsert_rerun_changes_nothing(spark, sf_small):
    wh = Warehouse.fresh(spark)
    wh.append("users", read_source(spark, sf_small, "prior_users"))
    log = read_source(spark, sf_small, "listen_log")
    wh.replace("users", pipeline.merge_users_latest(log, wh.table("users")))
    once = sorted(map(tuple, wh.table("users").collect()), key=repr)
    wh.replace("users", pipeline.merge_users_latest(log, wh.table("users")))
    assert sorted(map(tuple, wh.table("users").collect()), key=repr) == once


def test_not_in_follows_sql_null_rules(spark):
    from playmart.operators.keys import not_in

    keys = spark.createDataFrame([(1,), (2,), (None,)], "k long")

    def survivors(target_rows):
        target = spark.createDataFrame(target_rows, "k long")
        return sorted((r.k for r in not_in(keys, "k", target).collect()), key=repr)

    assert survivors([]) == sorted([1, 2, None], key=repr)
    assert survivors([(1,)]) == [2]
    assert survivors([(1,), (None,)]) == []


def test_adhoc_sql_over_loaded_tables(spark, sf_small):
    assert_same_rows(jobs.adhoc_sql(spark, sf_small), jobs.PLAYS_BY_LEVEL_AND_MONTH_SQL, sf_small)
    got = jobs.adhoc_sql(spark, sf_small, "SELECT count(*) FROM time").collect()[0][0]
    assert got > 0


def test_resume_after_a_stop_between_append_and_ledger(spark, sf_small):
    from pyspark.sql import functions as F

    wh = Warehouse.fresh(spark)
    events = staged_events(spark, sf_small)
    one_file = events.select("source_file").distinct().orderBy("source_file").first()[0]
    # A run that appended one file and stopped before writing its ledger entry.
    wh.append("staging_events", events.where(F.col("source_file") == one_file))
    pipeline.resume_log_load(wh, events)
    assert wh.table("staging_events").count() == events.count()
    loaded = wh.table("load_ledger").where("status = 'loaded'").select("source_file")
    assert loaded.distinct().count() == events.select("source_file").distinct().count()


def test_scoped_idempotent_append_matches_the_full_check(spark, sf_small):
    from pyspark.sql import functions as F

    events, songs = staged_events(spark, sf_small), staged_songs(spark, sf_small)
    days = [r[0] for r in events.select(F.to_date("ts")).distinct().orderBy(1).collect()]
    wh = Warehouse.fresh(spark)
    # Overlapping slices, as arriving batches with late rows would be.
    for lo, hi in ((0, len(days) // 2), (len(days) // 3, len(days)), (0, len(days))):
        part = events.where(F.to_date("ts").isin(days[lo:hi]))
        pipeline.append_songplays(wh, part, songs, idempotent=True, scope_to_new_times=True)
    fact = wh.table("songplays")
    cols = [c for c in fact.columns if c != "songplay_id"]
    assert fact.count() == fact.select(*cols).distinct().count()
    assert fact.count() == songplay_rows(events, songs).count()


def test_list_tables_names_the_seven_tables(spark, sf_small):
    assert {r.tablename for r in jobs.list_tables(spark, sf_small).collect()} == {
        "staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"}


def test_new_fact_rows_are_found_and_ordered_in_one_shuffle(spark):
    from playmart.operators.keys import new_rows

    rows = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b"), (None, None)], "k int, v string")
    held = spark.createDataFrame([("b", 3), (None, None)], "v string, k int")
    found = new_rows(rows, ["k"], held)
    assert sorted(found.collect()) == [(1, None), (2, "a")]
    plan = found._jdf.queryExecution().sparkPlan().toString() + found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") >= 1 and "hashpartitioning" not in plan
