"""Listening-activity analytics over the activity log.

Per-user and per-session measures are plain aggregations (with map-side combining, so a
heavy account only adds rows to partial aggregates). Ordered measures (previous or next
event, inactivity sessions, level periods) use the bucketed operators of
``playmart.operators.sequences`` instead of one window per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import from_epoch_millis, is_play, platform, state_code, week_monday
from playmart.operators.sequences import (HOUR_MS, gap_sessions, last_before, next_in_group,
                                         previous_in_group, running_total, time_bucket)

# ------------------------------------------------------------------ DuckDB statements

TS = "make_timestamp(ts * 1000)"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST({TS} AS DATE) AS activity_date, count(DISTINCT user_id) AS n_users,
       count(*) AS n_events
FROM listen_log GROUP BY 1
"""

LISTENING_TIME_PER_USER_DAY_SQL = f"""
SELECT user_id, CAST({TS} AS DATE) AS play_date, count(*) AS n_plays,
       CAST(coalesce(sum(CAST(length AS DECIMAL(38, 10))), 0) AS DOUBLE) AS seconds
FROM listen_log WHERE page LIKE '%NextSong%' AND user_id IS NOT NULL
GROUP BY 1, 2
"""

SESSION_SUMMARY_SQL = f"""
SELECT session_id, max(user_id) AS user_id, count(*) AS n_events,
       count(*) FILTER (WHERE page LIKE '%NextSong%') AS n_plays,
       min({TS}) AS first_ts, max({TS}) AS last_ts,
       (max(ts) - min(ts)) / 1000.0 AS duration_seconds
FROM listen_log GROUP BY session_id
"""

SKIPPED_PLAYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_log),
o AS (
  SELECT artist, song, page, ts, length,
         lead(page) OVER w AS next_page, lead(ts) OVER w AS next_ts
  FROM d WINDOW w AS (PARTITION BY session_id
                      ORDER BY ts, item_in_session, page NULLS FIRST, artist NULLS FIRST,
                               song NULLS FIRST, length NULLS FIRST)
)
SELECT artist, song, count(*) AS n_plays,
       count(*) FILTER (WHERE next_page LIKE '%NextSong%' AND length IS NOT NULL
                        AND next_ts - ts < length * 1000) AS n_skipped
FROM o WHERE page LIKE '%NextSong%' GROUP BY artist, song
"""

UPGRADE_FUNNEL_SQL = """
WITH u AS (
  SELECT user_id, min(ts) FILTER (WHERE page = 'Upgrade') AS first_view,
         max(ts) FILTER (WHERE page = 'Submit Upgrade') AS last_submit
  FROM listen_log WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT count(*) FILTER (WHERE first_view IS NOT NULL) AS n_viewed,
       count(*) FILTER (WHERE last_submit >= first_view) AS n_submitted,
       CASE WHEN count(*) FILTER (WHERE first_view IS NOT NULL) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE last_submit >= first_view))
                 / (count(*) FILTER (WHERE first_view IS NOT NULL)) END AS conversion
FROM u
"""

CHURNED_USERS_SQL = f"""
WITH c AS (
  SELECT user_id, min(ts) AS churn_ms FROM listen_log
  WHERE user_id IS NOT NULL AND page = 'Cancellation Confirmation' GROUP BY user_id
)
SELECT c.user_id, make_timestamp(c.churn_ms * 1000) AS churn_time,
       (SELECT max(level) FROM listen_log l WHERE l.user_id = c.user_id
          AND l.page = 'Cancellation Confirmation' AND l.ts = c.churn_ms) AS level,
       (SELECT count(*) FROM listen_log l WHERE l.user_id = c.user_id
          AND l.page LIKE '%NextSong%' AND l.ts < c.churn_ms) AS n_plays_before
FROM c
"""

RETENTION_COHORTS_SQL = f"""
WITH e AS (
  SELECT DISTINCT user_id,
         CAST(date_trunc('week', CAST({TS} AS DATE)) AS DATE) AS wk
  FROM listen_log WHERE user_id IS NOT NULL
),
c AS (SELECT user_id, min(wk) AS cohort_week FROM e GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, e.wk) / 7 AS INTEGER) AS week_offset,
       count(*) AS active_users, s.cohort_size
FROM e JOIN c USING (user_id) JOIN s USING (cohort_week)
GROUP BY c.cohort_week, 2, s.cohort_size
"""

USER_PLATFORMS_SQL = """
SELECT CASE WHEN user_agent IS NULL THEN 'unknown'
            WHEN user_agent LIKE '%iPhone%' OR user_agent LIKE '%iPad%' THEN 'ios'
            WHEN user_agent LIKE '%Android%' THEN 'android'
            WHEN user_agent LIKE '%Windows%' THEN 'windows'
            WHEN user_agent LIKE '%Mac OS X%' THEN 'mac'
            WHEN user_agent LIKE '%Linux%' THEN 'linux'
            ELSE 'other' END AS platform,
       count(DISTINCT user_id) AS n_users, count(*) AS n_events
FROM listen_log GROUP BY 1
"""

ERROR_RATE_BY_PAGE_SQL = """
SELECT page, count(*) AS n_events, count(*) FILTER (WHERE status >= 400) AS n_errors,
       (count(*) FILTER (WHERE status >= 400)) / count(*) AS error_rate
FROM listen_log GROUP BY page
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, min({TS}) AS first_seen, max({TS}) AS last_seen, count(*) AS n_events,
       count(*) FILTER (WHERE page LIKE '%NextSong%') AS n_plays,
       count(DISTINCT session_id) AS n_sessions,
       arg_max(level, (ts, session_id, item_in_session)) AS current_level
FROM listen_log WHERE user_id IS NOT NULL GROUP BY user_id
"""

SESSIONIZE_BY_INACTIVITY_SQL = f"""
WITH e AS (
  SELECT user_id, ts, page,
         CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000
              THEN 1 ELSE 0 END AS is_start
  FROM listen_log WHERE user_id IS NOT NULL
),
s AS (
  SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY ts
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM e
)
SELECT user_id, make_timestamp(min(ts) * 1000) AS session_start,
       make_timestamp(max(ts) * 1000) AS session_end, count(*) AS n_events,
       count(*) FILTER (WHERE page LIKE '%NextSong%') AS n_plays
FROM s GROUP BY user_id, sid
"""

USER_LEVEL_HISTORY_SQL = f"""
WITH e AS (
  SELECT user_id, ts, session_id, item_in_session, level,
         lag(level) OVER (PARTITION BY user_id
                          ORDER BY ts, session_id, item_in_session) AS prev_level
  FROM listen_log WHERE user_id IS NOT NULL
),
p AS (
  SELECT user_id, level, ts FROM e
  WHERE prev_level IS NULL OR prev_level IS DISTINCT FROM level
)
SELECT user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY user_id ORDER BY ts) * 1000) AS valid_to,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL AS is_current
FROM p
"""

DAILY_PLAYS_BY_LEVEL_SQL = f"""
SELECT CAST({TS} AS DATE) AS play_date, level, count(*) AS n_plays,
       count(DISTINCT user_id) AS n_users,
       CAST(coalesce(sum(CAST(length AS DECIMAL(38, 10))), 0) AS DOUBLE) AS seconds
FROM listen_log WHERE page LIKE '%NextSong%'
GROUP BY 1, 2
"""

# ------------------------------------------------------------------ plans


def exact_sum(c: str):
    """Sum of a double column as an exact decimal, returned as the nearest double; 0 when
    every value is NULL. The result does not depend on the order of addition."""
    return F.coalesce(F.sum(F.col(c).cast("decimal(38,10)")), F.lit(0)).cast("double")


def signed_in(listen_log: DataFrame) -> DataFrame:
    return listen_log.where(F.col("user_id").isNotNull())


def daily_active_users(listen_log: DataFrame) -> DataFrame:
    """Per UTC day: distinct signed-in users and all events."""
    return (listen_log.select(F.to_date(from_epoch_millis("ts")).alias("activity_date"),
                              "user_id")
                      .groupBy("activity_date")
                      .agg(F.count_distinct("user_id").alias("n_users"),
                           F.count(F.lit(1)).alias("n_events")))


def daily_plays_by_level(listen_log: DataFrame) -> DataFrame:
    """Per UTC day and subscription level: plays, distinct signed-in listeners and
    listening seconds, to follow how much listening the free and paid tiers carry.

    Lengths are summed as exact decimals, so the total does not depend on the order in
    which partial sums meet."""
    plays = listen_log.where(is_play("page"))
    return (plays.select(F.to_date(from_epoch_millis("ts")).alias("play_date"), "level",
                         "user_id", "length")
                 .groupBy("play_date", "level")
                 .agg(F.count(F.lit(1)).alias("n_plays"),
                      F.count_distinct("user_id").alias("n_users"),
                      exact_sum("length").alias("seconds")))


def listening_time_per_user_day(listen_log: DataFrame) -> DataFrame:
    """Plays and summed song length per signed-in user and UTC day (an exact sum)."""
    plays = signed_in(listen_log).where(is_play("page"))
    return (plays.select("user_id", F.to_date(from_epoch_millis("ts")).alias("play_date"),
                         "length")
                 .groupBy("user_id", "play_date")
                 .agg(F.count(F.lit(1)).alias("n_plays"),
                      exact_sum("length").alias("seconds")))


def session_summary(listen_log: DataFrame) -> DataFrame:
    """One row per client session id with its user, events, plays, start, end, duration."""
    return (listen_log.groupBy("session_id")
                      .agg(F.max("user_id").alias("user_id"),
                           F.count(F.lit(1)).alias("n_events"),
                           F.count_if(is_play("page")).alias("n_plays"),
                           F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
                      .select("session_id", "user_id", "n_events", "n_plays",
                              from_epoch_millis("_lo").alias("first_ts"),
                              from_epoch_millis("_hi").alias("last_ts"),
                              ((F.col("_hi") - F.col("_lo")) / 1000.0).alias("duration_seconds")))


def fingerprint(df: DataFrame, exclude: list[str]):
    """Two independent 64-bit hashes over the columns not in ``exclude``.

    Spark's hashes skip NULLs, so NULL flags are hashed too: rows that differ only in
    which column is NULL must not share a fingerprint.
    """
    rest = [F.col(c) for c in df.columns if c not in exclude]
    flags = [c.isNull() for c in rest]
    return F.xxhash64(*rest, *flags), F.xxhash64(F.lit("second"), *rest, *flags)


def distinct_rows_on(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per distinct whole row of ``df``, keeping only the columns ``keep``.

    The other columns enter the grouping as a 128-bit fingerprint, so the shuffle
    carries the kept columns and 16 bytes instead of every column of the row.
    """
    if not [c for c in df.columns if c not in keep]:
        return df.select(*keep).distinct()
    h1, h2 = fingerprint(df, keep)
    return (df.select(*keep, h1.alias("_h1"), h2.alias("_h2")).distinct()
              .drop("_h1", "_h2"))


def skipped_plays(listen_log: DataFrame) -> DataFrame:
    """Per (artist, song): plays, and plays cut short by the next play of the session.

    Exact repeated rows count once. Events are ordered by time and position in the
    session; rows tied on both are ordered by page, artist, song and length (NULLs
    first) so the answer is deterministic. The next event comes from the bucketed
    neighbour operator, so a very long session is still spread over many tasks.
    """
    rows = distinct_rows_on(listen_log, ["session_id", "ts", "item_in_session", "page",
                                         "artist", "song", "length"])
    order = ["ts", "item_in_session", "page", "artist", "song", "length"]
    nxt = next_in_group(rows, ["session_id"], order, ["page", "ts"], time_bucket("ts"))
    skipped = (is_play("next_page") & F.col("length").isNotNull()
               & ((F.col("next_ts") - F.col("ts")) < F.col("length") * 1000))
    return (nxt.where(is_play("page"))
               .groupBy("artist", "song")
               .agg(F.count(F.lit(1)).alias("n_plays"),
                    F.count_if(F.coalesce(skipped, F.lit(False))).alias("n_skipped")))


def upgrade_funnel(listen_log: DataFrame) -> DataFrame:
    """Users who opened Upgrade, those who submitted an upgrade at or after, and the rate."""
    per_user = (signed_in(listen_log).groupBy("user_id")
                .agg(F.min(F.when(F.col("page") == "Upgrade", F.col("ts"))).alias("first_view"),
                     F.max(F.when(F.col("page") == "Submit Upgrade", F.col("ts")))
                      .alias("last_submit")))
    viewed = F.count("first_view")
    submitted = F.count_if(F.col("last_submit") >= F.col("first_view"))
    return per_user.agg(viewed.alias("n_viewed"), submitted.alias("n_submitted")).select(
        "n_viewed", "n_submitted",
        F.when(F.col("n_viewed") > 0, F.col("n_submitted") / F.col("n_viewed"))
         .alias("conversion"))


def churned_users(listen_log: DataFrame) -> DataFrame:
    """Users with a cancellation, when, at which level, and their plays before it."""
    cancels = signed_in(listen_log).where(F.col("page") == "Cancellation Confirmation")
    churn = cancels.groupBy("user_id").agg(
        F.min("ts").alias("churn_ms"),
        F.max_by("level", F.struct(-F.col("ts"), F.col("level"))).alias("level"))
    plays = (signed_in(listen_log).where(is_play("page")).select("user_id", "ts")
             .join(churn.select("user_id", "churn_ms"), "user_id")
             .where(F.col("ts") < F.col("churn_ms"))
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_plays_before")))
    return (churn.join(plays, "user_id", "left")
                 .select("user_id", from_epoch_millis("churn_ms").alias("churn_time"), "level",
                         F.coalesce("n_plays_before", F.lit(0)).cast("bigint")
                          .alias("n_plays_before")))


def retention_cohorts(listen_log: DataFrame) -> DataFrame:
    """Users per first-activity week and how many are active k weeks later."""
    weeks = (signed_in(listen_log)
             .select("user_id",
                     week_monday(F.to_date(from_epoch_millis("ts"))).alias("week"))
             .distinct())
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (weeks.join(cohorts, "user_id")
                   .select("cohort_week",
                           (F.datediff("week", "cohort_week") / 7).cast("int")
                            .alias("week_offset"))
                   .groupBy("cohort_week", "week_offset")
                   .agg(F.count(F.lit(1)).alias("active_users")))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "active_users", "cohort_size")


def user_platforms(listen_log: DataFrame) -> DataFrame:
    return (listen_log.select(platform("user_agent").alias("platform"), "user_id")
                      .groupBy("platform")
                      .agg(F.count_distinct("user_id").alias("n_users"),
                           F.count(F.lit(1)).alias("n_events")))


def error_rate_by_page(listen_log: DataFrame) -> DataFrame:
    return (listen_log.groupBy("page")
                      .agg(F.count(F.lit(1)).alias("n_events"),
                           F.count_if(F.col("status") >= 400).alias("n_errors"))
                      .withColumn("error_rate", F.col("n_errors") / F.col("n_events")))


def latest_by_event_order():
    """``max_by`` key ordering events by time, then session, then position."""
    return F.struct(F.col("ts"), F.col("session_id"), F.col("item_in_session"))


def user_activity_summary(listen_log: DataFrame) -> DataFrame:
    """First and last activity, events, plays, sessions and latest level per user."""
    return (signed_in(listen_log).groupBy("user_id")
            .agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"),
                 F.count(F.lit(1)).alias("n_events"),
                 F.count_if(is_play("page")).alias("n_plays"),
                 F.count_distinct("session_id").alias("n_sessions"),
                 F.max_by("level", latest_by_event_order()).alias("current_level"))
            .select("user_id", from_epoch_millis("_lo").alias("first_seen"),
                    from_epoch_millis("_hi").alias("last_seen"), "n_events", "n_plays",
                    "n_sessions", "current_level"))


def sessionize_by_inactivity(listen_log: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Per user, sessions that end after ``gap_ms`` without activity."""
    events = signed_in(listen_log).select("user_id", "ts", "page")
    tagged = gap_sessions(events, "user_id", "ts", gap_ms)
    return (tagged.groupBy("user_id", "session_start_ms")
                  .agg(F.max("ts").alias("_hi"), F.count(F.lit(1)).alias("n_events"),
                       F.count_if(is_play("page")).alias("n_plays"))
                  .select("user_id", from_epoch_millis("session_start_ms").alias("session_start"),
                          from_epoch_millis("_hi").alias("session_end"), "n_events", "n_plays"))


def level_change_points(listen_log: DataFrame) -> DataFrame:
    """Events that open a level period: a user's first event and each level change."""
    events = signed_in(listen_log).select("user_id", "ts", "session_id", "item_in_session",
                                          "level")
    order = ["ts", "session_id", "item_in_session"]
    prev = previous_in_group(events, ["user_id"], order, ["level"], time_bucket("ts"))
    changed = F.col("prev_level").isNull() | ~F.col("prev_level").eqNullSafe(F.col("level"))
    return prev.where(changed).select("user_id", "level", "ts", "session_id", "item_in_session")


def level_periods(change_points: DataFrame) -> DataFrame:
    """Validity periods from change points: each lasts until the next change."""
    order = ["ts", "session_id", "item_in_session"]
    nxt = next_in_group(change_points, ["user_id"], order, ["ts"], time_bucket("ts"))
    return nxt.select("user_id", "level", from_epoch_millis("ts").alias("valid_from"),
                      from_epoch_millis("next_ts").alias("valid_to"),
                      F.col("next_ts").isNull().alias("is_current"))


def user_level_history(listen_log: DataFrame) -> DataFrame:
    """Each user's subscription level as periods, closed when the level changes."""
    return level_periods(level_change_points(listen_log))


def latest_user_rows(listen_log: DataFrame) -> DataFrame:
    """Per signed-in user, the profile and level of their latest event."""
    attrs = F.struct("first_name", "last_name", "gender", "level")
    latest = (signed_in(listen_log).groupBy("user_id")
              .agg(F.max_by(attrs, latest_by_event_order()).alias("_a")))
    return latest.select("user_id", "_a.first_name", "_a.last_name", "_a.gender", "_a.level")


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of a table for a look by eye (fewer when it holds fewer)."""
    return df.limit(n)


SIMULTANEOUS_STREAMS_SQL = """
WITH p AS (
  SELECT DISTINCT user_id, session_id, ts, ts + 1000 * length AS stop FROM listen_log
  WHERE page LIKE '%NextSong%' AND user_id IS NOT NULL AND isfinite(length) AND length > 0
),
c AS (
  SELECT a.user_id, a.ts, count(DISTINCT b.session_id) AS n
  FROM p a JOIN p b ON a.user_id = b.user_id AND b.ts <= a.ts AND a.ts < b.stop
  GROUP BY a.user_id, a.ts
),
m AS (SELECT user_id, max(n) AS peak FROM c GROUP BY user_id HAVING max(n) >= 2)
SELECT m.user_id, peak AS peak_sessions, make_timestamp(min(ts) * 1000) AS peak_start
FROM m JOIN c ON c.user_id = m.user_id AND c.n = m.peak GROUP BY m.user_id, peak
"""


def simultaneous_streams(listen_log: DataFrame) -> DataFrame:
    """Users who played in two sessions or more at one moment, with the most sessions at once
    and when that first was so.

    Plays open and close a session's playing state, and these changes open and close streams
    of the user. Both are running totals over time, so no play is compared with another.
    """
    hour = F.col("at") - F.col("at") % HOUR_MS
    begins, lasts = F.col("ts").cast("double"), F.col("length") * 1000
    plays = listen_log.where(is_play("page") & F.col("user_id").isNotNull() & (F.col("length") > 0)
                             & (F.col("length") < float("inf")))
    edges = (plays.select("user_id", "session_id", F.explode(F.array(
                        F.struct(begins.alias("at"), F.lit(1).alias("change")),
                        F.struct((begins + lasts).alias("at"), F.lit(-1).alias("change")))).alias("e"))
                  .groupBy("user_id", "session_id", "e.at").agg(F.sum("e.change").alias("change")))
    playing = running_total(edges, ["user_id", "session_id"], "at", "change", hour, "running")
    turns = (F.col("running") > 0).cast("int") - (F.col("running") > F.col("change")).cast("int")
    switches = (playing.select("user_id", "at", turns.alias("change")).where("change <> 0")
                       .groupBy("user_id", "at").agg(F.sum("change").alias("change")))
    streams = running_total(switches, ["user_id"], "at", "change", hour, "sessions")
    return (streams.groupBy("user_id")
                   .agg(F.max(F.struct("sessions", (-F.col("at")).alias("before"))).alias("peak"))
                   .where("peak.sessions >= 2")
                   .select("user_id", F.col("peak.sessions").alias("peak_sessions"),
                           from_epoch_millis((-F.col("peak.before")).cast("bigint")).alias("peak_start")))


UPGRADE_ADVERTS_SQL = """
WITH u AS (SELECT DISTINCT user_id, ts FROM listen_log WHERE page = 'Submit Upgrade' AND user_id IS NOT NULL),
a AS (SELECT user_id, ts FROM listen_log WHERE page = 'Roll Advert')
SELECT u.user_id, make_timestamp(u.ts * 1000) AS upgraded_at, make_timestamp(max(a.ts) * 1000) AS advert_at,
       u.ts - max(a.ts) AS wait_ms
FROM u LEFT JOIN a ON a.user_id = u.user_id AND a.ts < u.ts GROUP BY u.user_id, u.ts
"""


def upgrade_adverts(listen_log: DataFrame) -> DataFrame:
    """Each upgrade with the last advert that its user heard before it, in whatever session.

    An advert at the very moment of the upgrade does not count. Upgrades without one have NULLs.
    """
    upgrades = signed_in(listen_log).where("page = 'Submit Upgrade'").select("user_id", "ts").distinct()
    adverts = signed_in(listen_log).where("page = 'Roll Advert'").select("user_id", "ts")
    credited = last_before(upgrades, adverts, ["user_id"], "ts", "heard", time_bucket("ts"))
    return credited.select("user_id", from_epoch_millis("ts").alias("upgraded_at"),
                           from_epoch_millis("heard").alias("advert_at"), (F.col("ts") - F.col("heard")).alias("wait_ms"))


PLAYS_ROLLUP_SQL = f"""
WITH p AS (
  SELECT CAST(date_trunc('month', {TS}) AS DATE) AS month, level, user_id,
         CASE WHEN strpos(location, ', ') > 0
                AND regexp_full_match(substr(location, strpos(location, ', ') + 2, 2), '[A-Z]{{2}}')
              THEN substr(location, strpos(location, ', ') + 2, 2) END AS state
  FROM listen_log WHERE page LIKE '%NextSong%'
)
SELECT CAST(3 - CASE grouping(month, level, state) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER)
         AS depth, month, level, state, count(*) AS n_plays, count(DISTINCT user_id) AS n_listeners
FROM p GROUP BY ROLLUP (month, level, state) HAVING count(*) > 0
"""


def plays_rollup(listen_log: DataFrame) -> DataFrame:
    """Plays and listeners by month, level and state, with subtotals and a grand total.

    ``depth`` is the number of columns that a row is told apart by, so a NULL state at depth 3 stands
    for plays without a state and at a lower depth for all states. Plays are first counted per
    listener, and only these counts are repeated for the subtotals.
    """
    counts = (listen_log.where(is_play("page"))
              .groupBy(F.trunc(F.to_date(from_epoch_millis("ts")), "month").alias("month"), "level",
                       state_code("location").alias("state"), "user_id").agg(F.count("*").alias("n")))
    depth = 3 - F.bit_count(F.grouping_id())
    return (counts.rollup("month", "level", "state")
                  .agg(depth.cast("int").alias("depth"), F.sum("n").alias("n_plays"),
                       F.count_distinct("user_id").alias("n_listeners"))
                  .select("depth", "month", "level", "state", "n_plays", "n_listeners"))


FRUSTRATED_EXITS_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_log),
e AS (
  SELECT session_id, ts, item_in_session, page, page IN ('Logout', 'Cancellation Confirmation') AS leaves,
         CASE WHEN page LIKE '%NextSong%' THEN 0 WHEN page IN ('Thumbs Down', 'Roll Advert') THEN 1 END AS annoyed
  FROM d
),
s AS (
  SELECT *, sum(annoyed) OVER w AS n, last_value(annoyed IGNORE NULLS) OVER w AS latest FROM e
  WINDOW w AS (PARTITION BY session_id ORDER BY ts, item_in_session, page
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT session_id, make_timestamp(min(ts) * 1000) AS left_at,
       CAST(arg_min(n, (ts, item_in_session, page)) AS BIGINT) AS n_annoyances
FROM s WHERE leaves AND n >= 2 AND latest = 1 GROUP BY session_id
"""


def frustrated_exits(listen_log: DataFrame) -> DataFrame:
    """Sessions left right after an annoyance that was not the first, with the first such exit.

    Annoyances are a thumbs down and an advert; a play in between means that the listener got over
    the last one. What an exit must know of the session before it, the number of annoyances and
    whether one or a play came last, adds up over the session's hours, so each hour is read by itself.
    """
    leaves = F.col("page").isin("Logout", "Cancellation Confirmation")
    annoyed = F.when(is_play("page"), 0).when(F.col("page").isin("Thumbs Down", "Roll Advert"), 1)
    order, keys = ["ts", "item_in_session", "page"], ["session_id", "hour"]
    steps = (distinct_rows_on(listen_log.where(leaves | annoyed.isNotNull()), ["session_id", *order])
             .select("session_id", *order, time_bucket("ts").alias("hour"), leaves.alias("leaves"),
                     annoyed.alias("annoyed")))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("session_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (steps.where("annoyed is not null").groupBy(*keys)
             .agg(F.sum("annoyed").alias("n"), F.max_by("annoyed", F.struct(*order)).alias("latest"))
             .unionByName(steps.where("leaves").select(*keys).distinct(), allowMissingColumns=True)
             .groupBy(*keys).agg(F.sum("n").alias("n"), F.max("latest").alias("latest"))
             .select(*keys, F.sum("n").over(across).alias("n_before"),
                     F.last("latest", ignorenulls=True).over(across).alias("latest_before")))
    exits = (steps.withColumn("n", F.sum("annoyed").over(within))
                  .withColumn("latest", F.last("annoyed", ignorenulls=True).over(within))
                  .where("leaves").join(hours, keys))
    n = F.coalesce("n", F.lit(0)) + F.coalesce("n_before", F.lit(0))
    return (exits.withColumn("n", n).where((F.col("n") >= 2) & (F.coalesce("latest", "latest_before") == 1))
                 .groupBy("session_id").agg(F.min(F.struct(*order, "n")).alias("first"))
                 .select("session_id", from_epoch_millis("first.ts").alias("left_at"),
                         F.col("first.n").alias("n_annoyances")))
