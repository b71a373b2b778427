"""Questions about listening that need joins by time, subtotals, or stored summaries."""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from playmart.operators.intervals import overlapping
from playmart.operators.sequences import last_before, time_bucket
from playmart.plans import activity, approx, day_sets, nearby, shifts
from playmart.session import fresh_dir
from playmart.sources.tables import read_source
from table_checks import assert_same_rows


# ------------------------------------------------------------------ joins by time


def test_last_before_equals_a_loop(spark):
    rng, hour = random.Random(2), 3_600_000
    times = [0, 1, hour - 1, hour, hour + 1, 5 * hour, 900 * hour]
    rows = list({(rng.randrange(4), rng.choice(times) + rng.randrange(3)) for _ in range(60)}) + [(9, 5), (9, None)]
    earlier = [(rng.randrange(4), rng.choice(times) + rng.randrange(3)) for _ in range(25)] + [(1, None), (None, 0)]
    got = last_before(spark.createDataFrame(rows, "g long, t long"), spark.createDataFrame(earlier, "g long, t long"),
                      ["g"], "t", "found", time_bucket("t"))
    want = [(g, t, max((s for h, s in earlier if h == g and None not in (s, t) and s < t), default=None))
            for g, t in rows]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_overlaps_equal_all_pairs(spark):
    rng, minute = random.Random(4), 60_000
    spans = []
    for _ in range(2):
        own = []
        for i in range(120):
            start = rng.choice([rng.randrange(90 * minute), minute * rng.randrange(90), -5 * minute])
            own.append((i, start, start + rng.choice([0, 1, minute, 7 * minute - 1, rng.randrange(200 * minute)]) + 0.0))
        spans.append([*own, (900, 5, None), (901, 9, 3.0), (902, 0, 1e300), (903, -10**12, float("inf"))])
    left, right = (spark.createDataFrame(s, f"{n} long, {n}_from long, {n}_to double") for n, s in zip("ab", spans))
    got = overlapping(left, ("a_from", "a_to"), right, ("b_from", "b_to")).select("a", "b").collect()
    want = [(i, j) for i, a, b in spans[0] for j, c, d in spans[1]
            if None not in (b, d) and a < b and c < d and a < d and c < b]
    assert sorted(map(tuple, got)) == sorted(want)
    assert overlapping(left.limit(0), ("a_from", "a_to"), right, ("b_from", "b_to")).collect() == []
    assert overlapping(left, ("a_from", "a_to"), right.limit(0), ("b_from", "b_to")).collect() == []


# ------------------------------------------------------------------ stored sets of users


def test_sets_grow_file_by_file_and_touch_only_their_days(spark, sf_small):
    log = read_source(spark, sf_small, "listen_log")
    names = sorted(r[0] for r in log.select("source_file").distinct().collect())
    early, late = (log.where(F.col("source_file").isin(n)) for n in (names[:-2], names[-2:]))
    path = fresh_dir(spark, "sets")

    def files():
        return {p: p.stat().st_mtime_ns for p in Path(urlparse(path).path).rglob("*.parquet")}

    day_sets.add(path, early)
    before = files()
    day_sets.add(path, late)
    kept = {p.parent.name for p in before if p in files()}
    touched = {f"day={r[0]}" for r in late.where("user_id is not null").select(
        F.to_date(F.timestamp_millis("ts"))).distinct().collect()}
    assert kept == {p.parent.name for p in before} - touched and kept
    day_sets.add(path, late)
    sets = day_sets.read(spark, path)
    assert_same_rows(day_sets.users_by_range(sets), day_sets.ACTIVE_USERS_BY_RANGE_SQL, sf_small)

    rng, start = random.Random(1), dt.date(2026, 10, 25)
    for _ in range(5):
        first, last = sorted(str(start + dt.timedelta(rng.randrange(110))) for _ in range(2))
        day = F.to_date(F.timestamp_millis("ts"))
        want = log.where(day.between(first, last)).agg(F.count_distinct("user_id")).first()[0]
        assert day_sets.users_between(sets, first, last).first()[0] == want


def test_sets_hold_users_of_many_groups(spark):
    ids = [0, 1, 32_768, 32_769, 10**7, -5, 7]
    rows = [(u, d * 86_400_000) for i, u in enumerate(ids) for d in range(i % 3 + 1)]
    path = fresh_dir(spark, "sets")
    day_sets.add(path, spark.createDataFrame(rows + [(None, 0), (3, None)], "user_id long, ts long"))
    got = {((r.first_day - dt.date(1970, 1, 1)).days, (r.last_day - dt.date(1970, 1, 1)).days): r.n_users
           for r in day_sets.users_by_range(day_sets.read(spark, path)).collect()}
    assert got == {(a, b): len({u for u, t in rows if a <= t // 86_400_000 <= b}) for a in range(3) for b in range(a, 3)}
    assert day_sets.users_by_range(day_sets.read(spark, fresh_dir(spark, "none"))).collect() == []


# ------------------------------------------------------------------ sessions, sketches, names, places


def test_frustrated_exits_of_a_loop(spark):
    # Made-up sessions that run over several hours, with ties in time.
    rng, pages = random.Random(6), ["Thumbs Down", "Roll Advert", "NextSong", "nextsong", "Logout", "Home",
                                    "Cancellation Confirmation"]
    rows = [(s, rng.randrange(9) * 1_500_000, rng.randrange(3), rng.choice(pages)) for s in range(60) for _ in range(12)]
    got = activity.frustrated_exits(spark.createDataFrame(
        rows, "session_id long, ts long, item_in_session int, page string").repartition(4)).collect()
    want = {}
    for session in range(60):
        n, latest = 0, None
        for _, ts, _, page in sorted({r for r in rows if r[0] == session}):
            if page in ("Thumbs Down", "Roll Advert"):
                n, latest = n + 1, page
            elif page == "NextSong":
                latest = None
            elif page in ("Logout", "Cancellation Confirmation") and n >= 2 and latest and session not in want:
                want[session] = (ts, n)
    assert {r.session_id: (round((r.left_at - dt.datetime(1970, 1, 1)).total_seconds() * 1000), r.n_annoyances)
            for r in got} == want and want


def test_overlap_of_large_sets_is_within_the_bound(spark):
    users = spark.range(60_000)
    artist = spark.createDataFrame([("s", "a"), ("s", "b")], "song_id string, artist_id string")
    seasons = [approx.listener_sketches(users.where(part).select(F.col("id").alias("user_id"), F.lit("s").alias("song_id")),
                                        artist, ["song_id"]) for part in ("id < 40000", "id >= 35000")]
    assert all(abs(r.est_returning - 5000) <= 3000 for r in approx.returning(*seasons).collect())


def test_nearest_artists_across_the_date_line_and_at_the_poles(spark):
    rng = random.Random(8)
    places = [(f"t{i:03}", 51.5, -0.1) for i in range(40)] + [("p1", 90.0, 10.0), ("p2", 90.0, -70.0), ("p3", 89.9, 0.0)]
    places += [("d1", 0.0, 180.0), ("d2", 0.0, -180.0), ("d3", 0.0, -179.9), ("d4", 0.1, 179.9), ("t001", 0.0, 179.0)]
    places += [(f"r{i}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)]
    places += [(f"c{i}", 48 + rng.random() / 100, 2 + rng.random() / 100) for i in range(60)]
    odd = [("x", None, 1.0), ("y", 91.0, 0.0), ("z", float("nan"), 0.0)]
    df = spark.createDataFrame(places + odd, "artist_id string, artist_latitude double, artist_longitude double")

    def km(a, b):
        (p, q), (r, s) = ([math.radians(v) for v in x] for x in (a, b))
        h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    rows = nearby.nearest_artists(df).collect()
    names = {p[0] for p in places}
    assert len(rows) == 5 * len(names) and {r.artist_id for r in rows} == names
    for name in names:
        far = {}
        for a, *here in places:
            if a == name:
                for b, *there in places:
                    if b != name:
                        far[b] = min(far.get(b, 1e9), round(km(here, there), 6))
        want = sorted(far.items(), key=lambda x: (x[1], x[0]))[:5]
        got = sorted((r.rank_no, r.near_artist_id, round(r.distance_km, 6)) for r in rows if r.artist_id == name)
        assert [g[1] for g in got] == [w[0] for w in want], (name, got, want)
        assert all(abs(g[2] - w[1]) < 1e-5 for g, w in zip(got, want))
    few = nearby.nearest_artists(df.where("artist_id in ('p1', 'd1', 'r5')")).collect()
    assert len(few) == 6 and nearby.nearest_artists(df.limit(0)).collect() == []


def by_definition(song, everyone, lo, hi):
    """Shifts in days lo to hi - 1, comparing every day in turn."""
    best, at = -1.0, None
    for d in range(lo + 1, hi):
        a, b, big_a, big_b = sum(song[lo:d]), sum(song[d:hi]), sum(everyone[lo:d]), sum(everyone[d:hi])
        if big_a and big_b and a + b:
            r = (a + b) / (big_a + big_b)
            g = 2 * sum(n * math.log(n / (of * r)) for n, of in ((a, big_a), (b, big_b)) if n)
            if g > best + 1e-9:
                best, at, shares = g, d, (a / big_a, b / big_b)
    if best < 30:
        return []
    return by_definition(song, everyone, lo, at) + [(at, *shares)] + by_definition(song, everyone, at, hi)


def test_shifts_are_found_where_planted_and_nowhere_else():
    rng = np.random.default_rng(3)
    everyone = rng.poisson(2000, 184).astype(float)
    everyone[90:93] = 0
    steady = rng.binomial(everyone.astype(int), 0.02).astype(float)
    moved = rng.binomial(everyone.astype(int), np.where(np.arange(184) < 60, 0.02, np.where(np.arange(184) < 140, 0.06, 0.01)))
    assert list(shifts.shifts(steady, everyone)) == [] and list(shifts.shifts(np.zeros(184), everyone)) == []
    found = list(shifts.shifts(moved.astype(float), everyone))
    assert [abs(d - want) <= 1 for (d, _, _), want in zip(found, (60, 140))] == [True, True] and len(found) == 2
    for song in (moved, steady, rng.poisson(np.linspace(1, 60, 184))):
        want = by_definition(song.tolist(), everyone.tolist(), 0, 184)
        assert np.allclose(list(shifts.shifts(song.astype(float), everyone)) or 0, want or 0)
