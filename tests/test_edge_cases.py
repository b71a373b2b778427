"""Edge cases on rows built by the tests (all values made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from playmart import pipeline, schemas
from playmart.operators.topk import top_k
from playmart.plans import audits, reports
from playmart.warehouse import NotNullViolation, Warehouse


def _events(spark, rows):
    """Staging events from (user_id, level, first_name) play rows."""
    full = [("Art", "Logged In", fn, "F", 0, "Ln", 1.0, lvl, "Town, ST", "PUT", "NextSong",
             1.0, 7, "Song", 200, dt.datetime(2026, 11, 1), "ua", uid, "f.json")
            for uid, lvl, fn in rows]
    return spark.createDataFrame(full, schemas.STAGING_EVENTS.schema)


def test_null_user_into_empty_users_fails_the_write(spark):
    wh = Warehouse.fresh(spark)
    with pytest.raises(NotNullViolation):
        pipeline.append_users(wh, _events(spark, [(1, "free", "A"), (None, "free", "B")]))
    assert wh.table("users").count() == 0


def test_null_user_is_dropped_when_users_exist(spark):
    wh = Warehouse.fresh(spark)
    pipeline.append_users(wh, _events(spark, [(1, "free", "A")]))
    pipeline.append_users(wh, _events(spark, [(None, "free", "B"), (5, "paid", "E"),
                                             (1, "paid", "A")]))
    got = sorted(tuple(r) for r in wh.table("users").select("user_id", "level").collect())
    assert got == [(1, "free"), (5, "paid")]


def test_top_k_breaks_ties_by_name_then_id(spark):
    counts = spark.createDataFrame(
        [(f"A{i}", name, 3) for i, name in enumerate(["f", "b", "e", "a", "d", "c"])] +
        [("A9", "a", 3), ("A8", None, 3)],
        "artist_id string, name string, nplays long")
    got = [tuple(r) for r in top_k(counts, "nplays", 5, ties=("name", "artist_id"))
           .select("name", "artist_id").collect()]
    assert got == [("a", "A3"), ("a", "A9"), ("b", "A1"), ("c", "A5"), ("d", "A4")]


def test_top_artists_counts_each_name_row_of_an_id(spark):
    fact = spark.createDataFrame([("A1",), ("A1",), ("A2",)], "artist_id string")
    artists = spark.createDataFrame(
        [("A1", "One", "x"), ("A1", "One", "y"), ("A1", "Uno", "x"), ("A2", "Two", None)],
        "artist_id string, name string, location string")
    got = {tuple(r) for r in reports.top_artists(fact, artists).collect()}
    assert got == {("One", 4), ("Uno", 2), ("Two", 1)}


def test_orphans_skip_null_keys(spark):
    fact = spark.createDataFrame([("S1",), ("S9",), ("S9",), (None,)], "song_id string")
    songs = spark.createDataFrame([("S1",)], "song_id string")
    got = [tuple(r) for r in audits.orphan_keys(fact, "song_id", songs).collect()]
    assert got == [("song_id", "S9", 2)]


def test_location_counts_null_group_as_zero(spark):
    fact = spark.createDataFrame([("L",), ("L",), ("",), (None,), (None,)], "location string")
    got = [tuple(r) for r in reports.top_locations(fact).collect()]
    assert got == [("L", 2), ("", 1), (None, 0)]
