"""Erasing one listener: whose rows go, which files change, and what a second call does."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from playmart import pipeline, schemas
from playmart.jobs import loads
from playmart.sources.tables import staged_events, staged_songs
from playmart.warehouse import Warehouse
from table_checks import assert_same_rows, normalized


def contents(wh: Warehouse, without: tuple[str, ...] = ()) -> dict[str, list]:
    return {t: normalized(wh.table(t).drop(*without).collect()) for t in schemas.LOAD_ORDER}


def files(wh: Warehouse) -> dict[str, tuple[int, int]]:
    found = [p for t in schemas.LOAD_ORDER for p in Path(urlparse(wh.location(t)).path).glob("*.parquet")]
    return {str(p): (p.stat().st_mtime_ns, p.stat().st_size) for p in found}


def holders(wh: Warehouse, user_id: int) -> set[str]:
    found = set()
    for table in ("staging_events", "songplays", "users"):
        rows = wh.table(table).where(F.col("user_id") == user_id).select("_metadata.file_path").distinct()
        found |= {urlparse(r[0]).path for r in rows.collect()}
    return found


def test_job_matches_sql(spark, sf_small):
    assert_same_rows(loads.erase_listener(spark, sf_small), loads.ERASE_LISTENER_SQL, sf_small)


@pytest.mark.parametrize("busy", [True, False])
def test_warehouse_equals_a_load_without_the_listener(spark, sf_small, busy):
    events, songs = staged_events(spark, sf_small), staged_songs(spark, sf_small)
    counts = events.where("user_id is not null").groupBy("user_id").count().orderBy("count", "user_id").collect()
    user_id = counts[-1 if busy else 0].user_id
    wh = Warehouse.fresh(spark)
    for part in (events.where("ts < '2026-12-01'"), events.where("ts >= '2026-12-01'")):
        wh.append("staging_events", part.repartition(6, "source_file"))
    wh.append("staging_songs", songs)
    pipeline.load_star(wh)
    ids = {r[0]: tuple(r) for r in wh.table("songplays").collect()}
    before, held = files(wh), holders(wh, user_id)
    assert held
    erased = pipeline.erase_listener(wh, user_id)
    assert erased["staging_events"] == counts[-1 if busy else 0]["count"]

    other = Warehouse.fresh(spark)
    pipeline.run(other, events.where(f"user_id is null or user_id <> {user_id}"), songs)
    assert contents(wh, ("songplay_id",)) == contents(other, ("songplay_id",))
    assert all(ids[r.songplay_id] == tuple(r) for r in wh.table("songplays").collect())

    after = files(wh)
    assert set(after) == set(before) and not holders(wh, user_id)
    changed = {f for f in after if after[f] != before[f]}
    assert held <= changed and {Path(f).parent.name for f in changed - held} <= {"time"}

    assert set(pipeline.erase_listener(wh, user_id).values()) == {0} and files(wh) == after


def test_unknown_listener_and_rows_without_one_stay(spark, sf_small):
    wh = Warehouse.fresh(spark)
    pipeline.run(wh, staged_events(spark, sf_small), staged_songs(spark, sf_small))
    before = files(wh)
    assert set(pipeline.erase_listener(wh, -1).values()) == {0}
    assert files(wh) == before


def test_a_file_that_loses_all_rows_stays_readable(spark):
    wh = Warehouse.fresh(spark)
    rows = spark.createDataFrame([(1, "a", "b", None, "free"), (2, "c", "d", "F", "paid")], schemas.USERS.schema)
    for user in (1, 2):
        wh.append("users", rows.where(F.col("user_id") == user).coalesce(1))
    assert wh.delete_rows("users", lambda r: r.where("user_id = 1")) == 1
    assert [tuple(r) for r in wh.table("users").collect()] == [(2, "c", "d", "F", "paid")]
    wh.append("users", rows.where("user_id = 1"))
    assert wh.table("users").count() == 2


def test_rows_picked_by_a_condition_leave_files_whole_and_in_order(spark):
    wh = Warehouse.fresh(spark)
    rows = spark.range(3000).select((F.col("id") % 7).alias("user_id"), F.col("id").cast("string").alias("first_name"),
                                    F.lit("x").alias("last_name"), F.lit(None).cast("string").alias("gender"),
                                    F.lit("free").alias("level"))
    wh.append("users", rows.coalesce(1))
    held = [r.first_name for r in wh.table("users").coalesce(1).collect() if r.user_id != 3]
    before = {f for f in files(wh) if "users" in f}
    split = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(split)
    spark.conf.set(split, "2000")
    try:
        assert wh.delete_rows("users", F.col("user_id") == 3) == 3000 - len(held)
        assert spark.conf.get(split) == "2000"
    finally:
        spark.conf.set(split, usual)
    assert {f for f in files(wh) if "users" in f} == before
    assert [r.first_name for r in wh.table("users").coalesce(1).collect()] == held
