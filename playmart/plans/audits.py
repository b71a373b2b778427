"""Load checks and data-quality audits.

Declared keys are not enforced by the storage, so these audits report repeated and
orphaned keys instead of rejecting a load. Each audit is one or a few aggregations with
partial (map-side) combining; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import from_epoch_millis, is_play, normalize_text
from playmart.plans.reports import FACT_SQL

# ------------------------------------------------------------------ DuckDB statements

TABLE_COUNTS_SQL = FACT_SQL + """
SELECT 'staging_events' AS table_name, (SELECT count(*) FROM listen_log) AS row_count
UNION ALL SELECT 'staging_songs', (SELECT count(*) FROM song_records)
UNION ALL SELECT 'songplays', (SELECT count(*) FROM fact)
UNION ALL SELECT 'users', (SELECT count(*) FROM users)
UNION ALL SELECT 'songs', (SELECT count(*) FROM songs)
UNION ALL SELECT 'artists', (SELECT count(*) FROM artists)
UNION ALL SELECT 'time', (SELECT count(DISTINCT start_time) FROM fact)
"""

USER_KEY_COUNTS_SQL = FACT_SQL + """
SELECT count(user_id) AS n_keys, count(DISTINCT user_id) AS n_distinct FROM users
"""

SONG_KEY_COUNTS_SQL = FACT_SQL + """
SELECT count(song_id) AS n_keys, count(DISTINCT song_id) AS n_distinct FROM songs
"""

DUPLICATE_KEY_AUDIT_SQL = FACT_SQL + """
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS n_rows
FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'songs', song_id, count(*) FROM songs WHERE song_id IS NOT NULL
GROUP BY song_id HAVING count(*) > 1
UNION ALL
SELECT 'artists', artist_id, count(*) FROM artists WHERE artist_id IS NOT NULL
GROUP BY artist_id HAVING count(*) > 1
"""

ORPHAN_KEY_AUDIT_SQL = FACT_SQL + """
SELECT 'user_id' AS fk_name, CAST(f.user_id AS VARCHAR) AS key_value, count(*) AS n_rows
FROM fact f WHERE f.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM prior_users u WHERE u.user_id = f.user_id)
GROUP BY f.user_id
UNION ALL
SELECT 'song_id', f.song_id, count(*) FROM fact f WHERE f.song_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM songs s WHERE s.song_id = f.song_id)
GROUP BY f.song_id
UNION ALL
SELECT 'artist_id', f.artist_id, count(*) FROM fact f WHERE f.artist_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = f.artist_id)
GROUP BY f.artist_id
"""

NOT_NULL_VIOLATIONS_SQL = FACT_SQL + """
SELECT * FROM (
  SELECT 'songplays' AS table_name, 'level' AS column_name,
         count(*) FILTER (WHERE level IS NULL) AS n_null FROM fact
  UNION ALL SELECT 'songplays', 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM fact
  UNION ALL SELECT 'songplays', 'user_agent', count(*) FILTER (WHERE user_agent IS NULL) FROM fact
  UNION ALL SELECT 'users', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM users
  UNION ALL SELECT 'users', 'level', count(*) FILTER (WHERE level IS NULL) FROM users
  UNION ALL SELECT 'songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM songs
  UNION ALL SELECT 'songs', 'title', count(*) FILTER (WHERE title IS NULL) FROM songs
  UNION ALL SELECT 'songs', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM songs
  UNION ALL SELECT 'artists', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM artists
  UNION ALL SELECT 'artists', 'name', count(*) FILTER (WHERE name IS NULL) FROM artists
) WHERE n_null > 0
"""

DUPLICATE_EVENT_AUDIT_SQL = """
SELECT source_file, session_id, item_in_session, ts, count(*) AS n_copies
FROM listen_log
GROUP BY ts, user_id, session_id, item_in_session, page, auth, level, artist, song, length,
         first_name, last_name, gender, location, registration, user_agent, method, status,
         source_file
HAVING count(*) > 1
"""

LATE_EVENT_AUDIT_SQL = """
WITH r AS (
  SELECT source_file,
         CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date,
         CAST(make_timestamp(ts * 1000) AS DATE) AS event_date
  FROM listen_log
)
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE event_date < file_date) AS n_late,
       CAST(coalesce(max(CASE WHEN event_date < file_date
                              THEN date_diff('day', event_date, file_date) END), 0) AS INTEGER)
         AS max_lag_days
FROM r GROUP BY source_file
"""

CATALOG_QUALITY_AUDIT_SQL = """
SELECT (SELECT count(*) FROM song_records) AS n_rows,
       (SELECT count(DISTINCT song_id) FROM song_records) AS n_distinct_song_ids,
       (SELECT count(*) FROM song_records)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM song_records)) AS n_repeated_rows,
       (SELECT count(*) FROM song_records WHERE year = 0 OR year IS NULL) AS n_year_unknown,
       (SELECT count(*) FROM song_records
         WHERE artist_latitude IS NULL OR artist_longitude IS NULL) AS n_no_coordinates,
       (SELECT count(*) FROM song_records
         WHERE artist_location IS NULL OR regexp_full_match(artist_location, '\\s*'))
         AS n_blank_location,
       (SELECT count(*) FROM (SELECT artist_name, title FROM song_records
                              GROUP BY artist_name, title
                              HAVING count(DISTINCT song_id) > 1)) AS n_shared_titles
"""

ARTIST_NAME_VARIANTS_SQL = """
WITH v AS (
  SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
  FROM song_records
)
SELECT artist_id, count(*) AS n_variants, list_sort(list_distinct(list(artist_name))) AS names
FROM v GROUP BY artist_id HAVING count(*) > 1
"""

UNMATCHED_PLAYS_SQL = """
SELECT p.artist, p.song, count(*) AS n_plays
FROM listen_log p
WHERE p.page LIKE '%NextSong%'
  AND NOT EXISTS (SELECT 1 FROM song_records s
                  WHERE s.artist_name = p.artist AND s.title = p.song)
GROUP BY p.artist, p.song
"""

PLAY_MATCH_RATE_BY_DAY_SQL = """
WITH p AS (
  SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS play_date,
         EXISTS (SELECT 1 FROM song_records s
                 WHERE s.artist_name = l.artist AND s.title = l.song) AS matched
  FROM listen_log l WHERE page LIKE '%NextSong%'
)
SELECT play_date, count(*) AS n_plays, count(*) FILTER (WHERE matched) AS n_matched,
       count(*) FILTER (WHERE matched) / count(*) AS match_rate
FROM p GROUP BY play_date
"""

NORMALIZED_PLAY_MATCH_SQL = """
WITH u AS (
  SELECT p.artist, p.song FROM listen_log p
  WHERE p.page LIKE '%NextSong%' AND p.artist IS NOT NULL AND p.song IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM song_records s
                    WHERE s.artist_name = p.artist AND s.title = p.song)
),
g AS (SELECT artist, song, count(*) AS n_plays FROM u GROUP BY artist, song),
c AS (
  SELECT DISTINCT song_id,
         lower(trim(regexp_replace(artist_name, '\\s+', ' ', 'g'))) AS na,
         lower(trim(regexp_replace(title, '\\s+', ' ', 'g'))) AS nt
  FROM song_records
)
SELECT g.artist, g.song, c.song_id, g.n_plays
FROM g JOIN c ON c.na = lower(trim(regexp_replace(g.artist, '\\s+', ' ', 'g')))
             AND c.nt = lower(trim(regexp_replace(g.song, '\\s+', ' ', 'g')))
"""

# ------------------------------------------------------------------ load checks


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, in the mapping's order."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values next to distinct key values; a gap means repeated keys."""
    return df.agg(F.count(key).alias("n_keys"), F.count_distinct(key).alias("n_distinct"))


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by more than one row, as text, with their row counts."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
              .where(F.col("n_rows") > 1)
              .select(F.lit(table_name).alias("table_name"),
                      F.col(key).cast("string").alias("key_value"), "n_rows"))


def orphan_keys(fact: DataFrame, key: str, dimension: DataFrame,
                dimension_key: str | None = None) -> DataFrame:
    """Fact key values that no dimension row holds; NULL is never an orphan.

    The fact is first reduced to (key, rows) with a partial aggregate, so the anti join
    only moves one row per distinct key.
    """
    dimension_key = dimension_key or key
    per_key = (fact.where(F.col(key).isNotNull()).groupBy(key)
                   .agg(F.count(F.lit(1)).alias("n_rows")))
    keys = dimension.select(F.col(dimension_key).alias("_dim_key")).distinct()
    return (per_key.join(keys, F.col(key) == F.col("_dim_key"), "left_anti")
                   .select(F.lit(key).alias("fk_name"),
                           F.col(key).cast("string").alias("key_value"), "n_rows"))


def not_null_violations(candidates: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per table and required column, the number of candidate rows holding NULL there.

    Each table is scanned once: all its required columns are counted in one aggregate
    and unpivoted, and only columns with at least one NULL are kept.
    """
    parts = []
    for table, (df, required) in candidates.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        stacked = counts.unpivot([], list(required), "column_name", "n_null")
        parts.append(stacked.select(F.lit(table).alias("table_name"), "column_name",
                                    F.col("n_null").cast("bigint").alias("n_null")))
    return reduce(DataFrame.unionByName, parts).where(F.col("n_null") > 0)


# ------------------------------------------------------------------ raw data audits


def duplicate_events(listen_log: DataFrame) -> DataFrame:
    """Log rows that occur more than once, equal in every column (NULL equal to NULL).

    Rows are grouped on the four reported columns plus a 128-bit fingerprint of the
    others (with NULL flags), so the shuffle does not carry long user-agent strings.
    """
    from playmart.plans.activity import fingerprint

    shown = ["source_file", "session_id", "item_in_session", "ts"]
    h1, h2 = fingerprint(listen_log, shown)
    return (listen_log.groupBy(*shown, h1.alias("_h1"), h2.alias("_h2"))
                      .agg(F.count(F.lit(1)).alias("n_copies"))
                      .where(F.col("n_copies") > 1)
                      .select(*shown, "n_copies"))


def late_events(listen_log: DataFrame) -> DataFrame:
    """Per log file: rows, rows dated before the file's date, and the largest lag in days."""
    file_date = F.to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1))
    event_date = F.to_date(from_epoch_millis("ts"))
    lag = F.datediff(F.col("file_date"), F.col("event_date"))
    late = F.col("event_date") < F.col("file_date")
    return (listen_log.select("source_file", file_date.alias("file_date"),
                              event_date.alias("event_date"))
                      .groupBy("source_file")
                      .agg(F.count(F.lit(1)).alias("n_rows"),
                           F.count_if(late).alias("n_late"),
                           F.coalesce(F.max(F.when(late, lag)), F.lit(0)).cast("int")
                            .alias("max_lag_days")))


def catalog_quality(song_records: DataFrame) -> DataFrame:
    """One-row profile of the song records."""
    cols = song_records.columns
    base = song_records.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("song_id").alias("n_distinct_song_ids"),
        F.count_if((F.col("year") == 0) | F.col("year").isNull()).alias("n_year_unknown"),
        F.count_if(F.col("artist_latitude").isNull() | F.col("artist_longitude").isNull())
         .alias("n_no_coordinates"),
        F.count_if(F.col("artist_location").isNull()
                   | F.col("artist_location").rlike(r"^\s*$")).alias("n_blank_location"),
    )
    distinct_rows = song_records.groupBy(*cols).count().agg(
        F.count(F.lit(1)).alias("n_distinct_rows"))
    shared = (song_records.groupBy("artist_name", "title")
                          .agg(F.count_distinct("song_id").alias("ids"))
                          .agg(F.count_if(F.col("ids") > 1).alias("n_shared_titles")))
    # Three one-row aggregates, stacked as (metric, value) rows and pivoted into one row.
    metrics = [c for c in base.columns]
    stacked = reduce(DataFrame.unionByName, [
        base.unpivot([], metrics, "metric", "value"),
        distinct_rows.unpivot([], ["n_distinct_rows"], "metric", "value"),
        shared.unpivot([], ["n_shared_titles"], "metric", "value"),
    ])
    names = metrics + ["n_distinct_rows", "n_shared_titles"]
    wide = stacked.groupBy().pivot("metric", names).agg(F.first("value"))
    return wide.select(
        F.col("n_rows").cast("bigint"), F.col("n_distinct_song_ids").cast("bigint"),
        (F.col("n_rows") - F.col("n_distinct_rows")).cast("bigint").alias("n_repeated_rows"),
        *[F.col(c).cast("bigint") for c in ("n_year_unknown", "n_no_coordinates",
                                             "n_blank_location", "n_shared_titles")])


def artist_name_variants(song_records: DataFrame) -> DataFrame:
    """Artist ids whose records disagree on name, location or coordinates."""
    variants = song_records.select("artist_id", "artist_name", "artist_location",
                                   "artist_latitude", "artist_longitude").distinct()
    return (variants.groupBy("artist_id")
                    .agg(F.count(F.lit(1)).alias("n_variants"),
                         F.array_sort(F.collect_set("artist_name")).alias("names"))
                    .where(F.col("n_variants") > 1))


def _song_keys(catalog: DataFrame) -> DataFrame:
    return catalog.select("artist_name", "title").distinct()


def unmatched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays with no song record of the same artist name and title, per (artist, song).

    Plays are counted per (artist, song) first, so the anti join against the catalog
    moves one row per distinct pair and a hit song is only a partial count per task.
    """
    per_pair = (events.where(is_play("page")).groupBy("artist", "song")
                      .agg(F.count(F.lit(1)).alias("n_plays")))
    keys = _song_keys(catalog)
    return per_pair.join(keys, (per_pair["artist"] == keys["artist_name"])
                         & (per_pair["song"] == keys["title"]), "left_anti")


def match_rate_by_day(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC day, plays and the share the catalog can match (each play counted once)."""
    per_pair = (events.where(is_play("page"))
                      .groupBy(F.to_date("ts").alias("play_date"), "artist", "song")
                      .agg(F.count(F.lit(1)).alias("n")))
    keys = _song_keys(catalog).withColumn("_hit", F.lit(True))
    tagged = per_pair.join(keys, (per_pair["artist"] == keys["artist_name"])
                           & (per_pair["song"] == keys["title"]), "left")
    return (tagged.groupBy("play_date")
                  .agg(F.sum("n").alias("n_plays"),
                       F.sum(F.when(F.col("_hit"), F.col("n")).otherwise(0)).alias("n_matched"))
                  .select("play_date", F.col("n_plays").cast("bigint"),
                          F.col("n_matched").cast("bigint"),
                          (F.col("n_matched") / F.col("n_plays")).alias("match_rate")))


def normalized_matches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays that miss the exact match but hit a song once case and spacing are normalized.

    Unmatched plays are first reduced to (artist, song, plays), so the normalized join
    moves one row per distinct pair rather than one per play.
    """
    missing = unmatched_plays(events, catalog).where(
        F.col("artist").isNotNull() & F.col("song").isNotNull())
    keyed = missing.select("artist", "song", "n_plays",
                           normalize_text("artist").alias("_na"),
                           normalize_text("song").alias("_nt"))
    songs = catalog.select("song_id", normalize_text("artist_name").alias("_ca"),
                           normalize_text("title").alias("_ct")).distinct()
    return (keyed.join(songs, (keyed["_na"] == songs["_ca"]) & (keyed["_nt"] == songs["_ct"]))
                 .select("artist", "song", "song_id", "n_plays"))
