"""Load orchestration: staging, the five star-table appends, and incremental variants.

A full run writes seven tables in order: staging_events, staging_songs, songplays,
users, songs, artists and time. Each write is its own commit. A failure keeps the
tables written before it and skips those after it, and a rerun is not idempotent
(staging, the fact and the time table append again) unless the idempotent variants
are used.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart import schemas, session
from playmart.operators.keys import anti_join_rows, assign_ids, new_rows, next_id, not_in
from playmart.plans.activity import latest_user_rows, user_level_history
from playmart.plans.star import (FACT_COLUMNS, new_artist_rows, new_song_rows, new_user_rows,
                                 artist_rows, song_rows, songplay_matches, songplay_rows, time_rows,
                                 user_rows)
from playmart.warehouse import NotNullViolation, Warehouse

# Columns of the fact as files per play date.
FACT_BY_DATE = T.StructType([f for f in schemas.SONGPLAYS.schema.fields if f.name in FACT_COLUMNS]
                            + [T.StructField("play_date", T.DateType())])


# The fact is divided by these, so that even a moment with very many plays fills several tasks.
FACT_RANGE = FACT_COLUMNS[:4]
DAY_MS = 86_400_000


@dataclass
class LoadReport:
    """Which tables a run wrote, and the write that stopped it, if any."""

    written: list[str] = field(default_factory=list)
    stopped_at: str | None = None
    error: str | None = None


def load_staging(wh: Warehouse, events: DataFrame, songs: DataFrame) -> None:
    """Append staged events, then staged songs."""
    wh.append("staging_events", events)
    wh.append("staging_songs", songs)


def append_songplays(wh: Warehouse, events: DataFrame, catalog: DataFrame,
                     idempotent: bool = False, scope_to_new_times: bool = False) -> None:
    """Append the distinct fact rows with dense ids above the stored maximum.

    Rows are range-partitioned by start time and sorted by the eight data columns, so
    the stored files follow the declared sort key and ids follow that order. With
    ``idempotent`` only rows not already stored (all eight data columns equal, NULL
    equal to NULL) are appended. ``scope_to_new_times`` first narrows the stored side to
    the new rows' start-time range (and NULL start times), which suits small batches:
    an equal stored row must share the start time, so only those rows can match.
    """
    stored = wh.table("songplays")
    rows = songplay_matches(events, catalog)
    scope = None
    if idempotent:
        scope = stored
        if scope_to_new_times:
            rows = songplay_rows(events, catalog).checkpoint()
            lo, hi = rows.agg(F.min("start_time"), F.max("start_time")).first()
            in_range = F.col("start_time").between(lo, hi) if lo is not None else F.lit(False)
            scope = stored.where(F.col("start_time").isNull() | in_range)
    start = next_id(stored, "songplay_id")
    wh.append("songplays", assign_ids(new_rows(rows, FACT_RANGE, scope), "songplay_id", start, order_by=FACT_COLUMNS,
                                      ranged=True),
              presorted=True)


def append_users(wh: Warehouse, events: DataFrame) -> None:
    wh.append("users", new_user_rows(events, wh.table("users")))


def append_songs(wh: Warehouse, catalog: DataFrame) -> None:
    wh.append("songs", new_song_rows(catalog, wh.table("songs")))


def append_artists(wh: Warehouse, catalog: DataFrame) -> None:
    wh.append("artists", new_artist_rows(catalog, wh.table("artists")))


def append_time(wh: Warehouse, idempotent: bool = False) -> None:
    """Append calendar rows for the distinct start times of the stored fact."""
    rows = time_rows(wh.table("songplays"))
    if idempotent:
        rows = anti_join_rows(rows, wh.table("time"), ["start_time"])
    wh.append("time", rows)


def load_star(wh: Warehouse, idempotent_fact: bool = False,
              report: LoadReport | None = None) -> LoadReport:
    """Build the fact, users, songs, artists, then time from the staging tables."""
    report = report or LoadReport()
    events, catalog = wh.table("staging_events"), wh.table("staging_songs")
    steps = [
        ("songplays", lambda: append_songplays(wh, events, catalog, idempotent_fact)),
        ("users", lambda: append_users(wh, events)),
        ("songs", lambda: append_songs(wh, catalog)),
        ("artists", lambda: append_artists(wh, catalog)),
        ("time", lambda: append_time(wh, idempotent_fact)),
    ]
    for name, step in steps:
        try:
            step()
        except NotNullViolation as exc:
            report.stopped_at, report.error = name, str(exc).splitlines()[0]
            return report
        report.written.append(name)
    return report


def run(wh: Warehouse, events: DataFrame, songs: DataFrame) -> LoadReport:
    """The whole load: staging, then the star schema. No table is ever cleared."""
    report = LoadReport()
    for name, df in (("staging_events", events), ("staging_songs", songs)):
        try:
            wh.append(name, df)
        except NotNullViolation as exc:
            report.stopped_at, report.error = name, str(exc).splitlines()[0]
            return report
        report.written.append(name)
    return load_star(wh, report=report)


def record_counts(wh: Warehouse, run_number: int) -> None:
    """Append each load table's row count to the load audit log."""
    counts = wh.count_rows(schemas.LOAD_ORDER).withColumn("run", F.lit(run_number))
    wh.append("load_audit", counts)


# ------------------------------------------------------------------ incremental loads


def pending_log_rows(log_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows of log files the ledger does not record as loaded at least once."""
    done = ledger.where(F.col("status") == "loaded").select("source_file").distinct()
    return log_rows.join(done, "source_file", "left_anti")


def resume_log_load(wh: Warehouse, staged_log: DataFrame) -> DataFrame:
    """Stage only log files not yet loaded, then record them in the ledger.

    ``staged_log`` has the staging_events columns (with ``source_file``). A file counts
    as loaded when the ledger says so or when staging already holds its rows; the latter
    covers a run stopped between its append and its ledger entry, whose ledger entry is
    written now instead of loading the file twice. The staged rows are checkpointed so
    the append and the ledger entries describe the same rows. Returns the rows appended.
    """
    staged_files = wh.table("staging_events").select("source_file").distinct()
    ledger = wh.table("load_ledger")
    unrecorded = staged_files.join(
        ledger.where(F.col("status") == "loaded").select("source_file"), "source_file",
        "left_anti").checkpoint(eager=True)
    if not unrecorded.isEmpty():
        wh.append("load_ledger", unrecorded.select(
            "source_file", F.current_timestamp().alias("loaded_at"),
            F.lit("loaded").alias("status")))
    pending = pending_log_rows(staged_log, wh.table("load_ledger")).checkpoint(eager=True)
    wh.append("staging_events", pending)
    files = (pending.select("source_file").distinct()
                    .select("source_file", F.current_timestamp().alias("loaded_at"),
                            F.lit("loaded").alias("status")))
    wh.append("load_ledger", files)
    return pending


def merge_users_latest(events: DataFrame, stored: DataFrame) -> DataFrame:
    """One user row per id: latest event's attributes, else the stored row.

    For stored users without events, a user with a free and a paid row keeps paid.
    """
    latest = latest_user_rows(events)
    attrs = F.struct("first_name", "last_name", "gender")
    kept = (stored.join(latest.select("user_id"), "user_id", "left_anti")
                  .groupBy("user_id")
                  .agg(F.max_by(attrs, F.col("level") == "paid").alias("_a"),
                       F.max(F.col("level") == "paid").alias("_paid"),
                       F.max("level").alias("_level"))
                  .select("user_id", "_a.first_name", "_a.last_name", "_a.gender",
                          F.when(F.col("_paid"), F.lit("paid")).otherwise(F.col("_level"))
                           .alias("level")))
    return latest.unionByName(kept)


def merge_level_history(stored: DataFrame, log: DataFrame, arrived: DataFrame) -> DataFrame:
    """History after the events in ``arrived``, which ``log`` holds with all earlier ones.

    Users with new events get their periods from all their events, since a late event can
    split a closed period; a level change closes the open one. Other users keep their stored
    periods. The order of deliveries does not matter, and repeating one changes nothing.
    """
    touched = arrived.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    # Matched per day, so that the events of a busy user spread over many tasks.
    dated = log.withColumn("_day", F.floor(F.col("ts") / DAY_MS))
    days = dated.select("user_id", "_day").distinct().join(touched, "user_id", "left_semi")
    renewed = user_level_history(dated.join(days, ["user_id", "_day"], "left_semi").drop("_day"))
    return stored.join(touched, "user_id", "left_anti").unionByName(renewed)


def complete_rows(wh: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """``rows`` that have every value table ``name`` requires. Each other row is noted once in the
    set_aside table, for every column it lacks."""
    checked = session.stored(rows.withColumn("_lacks", _lacking(wh, name, rows.columns)), name)
    return _set_aside(wh, name, checked, rows.columns)


def _lacking(wh: Warehouse, name: str, columns: list[str]) -> Column:
    """Which of ``columns`` have no value although table ``name`` requires one."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c))
                                     for c in wh.spec(name).required if c in columns]))


def _set_aside(wh: Warehouse, name: str, checked: DataFrame, columns: list[str]) -> DataFrame:
    """Note the rows with ``_lacks`` in the set_aside table and return the others."""
    aside = checked.where(F.size("_lacks") > 0).select(
        F.lit(name).alias("table_name"), F.explode("_lacks").alias("column_name"),
        F.to_json(F.struct(*columns)).alias("row"))
    wh.append("set_aside", anti_join_rows(aside, wh.table("set_aside"), aside.columns))
    return checked.where(F.size("_lacks") == 0).drop("_lacks")


def add_new_rows(wh: Warehouse) -> None:
    """Bring the star tables up to date with all of staging, however often it is called.

    Each table gains the rows it does not hold yet. Rows that lack a required value are set
    aside and stop nothing.
    """
    events, catalog = wh.table("staging_events"), wh.table("staging_songs")
    fact = wh.table("songplays")
    # Ids are given before incomplete plays are set aside, while the plays still lie in order.
    plays = new_rows(songplay_matches(events, catalog), FACT_RANGE, fact).withColumn(
        "_lacks", _lacking(wh, "songplays", FACT_COLUMNS))
    plays = assign_ids(plays, "songplay_id", next_id(fact, "songplay_id"), order_by=FACT_COLUMNS, ranged=True,
                       only=F.size("_lacks") == 0)
    wh.append("songplays", _set_aside(wh, "songplays", plays, FACT_COLUMNS), presorted=True)
    for name, rows in (("users", user_rows(events)), ("songs", song_rows(catalog)), ("artists", artist_rows(catalog))):
        key, = wh.spec(name).key
        keyed = not_in(rows.where(F.col(key).isNotNull()), key, wh.table(name))
        wh.append(name, complete_rows(wh, name, keyed.unionByName(rows.where(F.col(key).isNull()))))
    wh.append("time", complete_rows(wh, "time", anti_join_rows(
        time_rows(wh.table("songplays")), wh.table("time"), ["start_time"])))


def refresh_play_days(wh: Warehouse, path: str, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the plays of log files not yet loaded to the fact that ``export_by_date`` wrote to ``path``.

    Only days that gain a play are written again; the files of other days stay as they are.
    The files are then recorded in the ledger, so a run stopped before that adds nothing twice.
    Returns (play_date, rows_before, rows_after) of the days written.
    """
    pending = pending_log_rows(log, wh.table("load_ledger"))
    old = log.sparkSession.read.schema(FACT_BY_DATE).option("basePath", path).parquet(path)
    gained = session.stored(new_rows(songplay_matches(pending, catalog), FACT_RANGE, old)
                    .withColumn("play_date", F.to_date("start_time")), "gained-plays")
    kept = old.join(gained.select("play_date").distinct(), "play_date", "left_semi")
    days = session.stored(kept.withColumn("_new", F.lit(False)).unionByName(gained.withColumn("_new", F.lit(True))),
                  "play-days")
    export_by_date(days.drop("_new", "play_date"), path, replace_days=True)
    wh.append("load_ledger", session.stored(pending.select("source_file").distinct().select(
        "source_file", F.current_timestamp().alias("loaded_at"), F.lit("loaded").alias("status")), "ledger"))
    return days.groupBy("play_date").agg(F.count_if(~F.col("_new")).alias("rows_before"),
                                         F.count("*").alias("rows_after"))


def export_by_date(fact: DataFrame, path: str, replace_days: bool = False) -> None:
    """Write fact rows as Parquet folders per play date, sorted by start time in each file.

    With ``replace_days`` the days in ``fact`` take the place of those in ``path``, and other
    days stay; otherwise ``path`` must be new.

    Range partitioning on (date, start time) splits a busy date over several tasks,
    each writing its own sorted file into that date's folder.
    """
    dated = fact.withColumn("play_date", F.to_date("start_time"))
    (dated.repartitionByRange("play_date", "start_time")
          .sortWithinPartitions("play_date", "start_time")
          .write.mode("overwrite" if replace_days else "errorifexists")
          .option("partitionOverwriteMode", "dynamic").partitionBy("play_date").parquet(path))


def staging_as_log(staged: DataFrame) -> DataFrame:
    """Staging event rows under the activity-log column names and order."""
    return staged.select(
        "ts", "user_id", "session_id", F.col("iteminSession").alias("item_in_session"),
        "page", "auth", "level", "artist", "song", "length", "first_name", "last_name",
        "gender", "location", "registration", "user_agent", "method", "status",
        "source_file")


def erase_listener(wh: Warehouse, user_id: int) -> dict[str, int]:
    """Erase one listener from the warehouse; returns the rows deleted from each table.

    Their events, plays and user rows go, and then the calendar rows of start times at which nobody
    else played. Songs, artists and rows without a user stay, as do all ids. An unknown listener
    or a second call changes nothing.
    """
    own = F.col("user_id") == user_id

    def unplayed(rows: DataFrame) -> DataFrame:
        return rows.join(wh.table("songplays").select("start_time").distinct(), "start_time", "left_anti")

    picks = {"staging_events": own, "songplays": own, "users": own, "time": unplayed}
    return {name: wh.delete_rows(name, pick) for name, pick in picks.items()}
