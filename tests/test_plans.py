"""Plan shape: no Python on row paths of the SQL-style jobs, filters reach the scan,
no single-partition exchange over event rows, and the warehouse catalog behaves."""

from __future__ import annotations

import pytest

from playmart.jobs import activity, audits, reports
from playmart.warehouse import Warehouse


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _rows_funnelled_to_one_task(plan: str) -> list[str]:
    """Single-partition exchanges that carry more than one partial result per task."""
    lines = plan.split("\n")
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("HashAggregate(keys=[]" in below and "partial_" in below):
                bad.append(line.strip())
    return bad


@pytest.mark.parametrize("job", [reports.top_artists, reports.top_songs, reports.top_locations,
                                 reports.users_by_state, audits.table_counts,
                                 activity.sessionize_by_inactivity, activity.skipped_plays,
                                 activity.user_activity_summary])
def test_no_python_and_no_single_partition(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert _rows_funnelled_to_one_task(plan) == []


def test_play_filter_and_pruning_reach_the_scan(spark, sf_small):
    plan = _plan(reports.top_artists(spark, sf_small))
    assert "StringContains(page,NextSong)" in plan
    scan = [line for line in plan.split("\n") if "listen_log" in line][0]
    assert "first_name" not in scan and "registration" not in scan


def test_catalog_lists_resets_and_reopens(spark, sf_small):
    from playmart import pipeline
    from playmart.sources.tables import staged_events, staged_songs

    wh = Warehouse.fresh(spark)
    names = {r.tablename for r in wh.list_tables().collect()}
    assert {"staging_events", "staging_songs", "songplays", "users", "songs", "artists",
            "time"} <= names
    pipeline.run(wh, staged_events(spark, sf_small), staged_songs(spark, sf_small))
    n = wh.table("songplays").count()
    assert n > 0
    reopened = Warehouse(spark, wh.root, database=wh.database + "_again")
    reopened.create_tables()
    assert reopened.table("songplays").count() == n
    wh.replace("users", wh.table("users").limit(3))
    again = Warehouse(spark, wh.root, database=wh.database + "_replaced")
    again.create_tables()
    assert again.table("users").count() == 3
    wh.drop_tables()
    wh.create_tables()
    assert wh.table("songplays").count() == 0
    wh.reset()
    emptied = Warehouse(spark, wh.root, database=wh.database + "_emptied")
    emptied.create_tables()
    assert emptied.table("songplays").count() == 0
    assert all(wh.table(t).count() == 0 for t in ("staging_events", "songplays", "users"))


def test_broadcast_and_shuffle_joins_give_the_same_fact(spark, sf_small):
    from table_checks import normalized
    from playmart.plans.star import songplay_rows
    from playmart.sources.tables import staged_events, staged_songs

    rows = {}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for size, join in (("512m", "BroadcastHashJoin"), ("-1", "SortMergeJoin")):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
        try:
            fact = songplay_rows(staged_events(spark, sf_small), staged_songs(spark, sf_small))
            assert join in _plan(fact)
            rows[join] = normalized(tuple(r) for r in fact.collect())
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert rows["BroadcastHashJoin"] and rows["BroadcastHashJoin"] == rows["SortMergeJoin"]
