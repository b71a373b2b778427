"""The star-schema transforms: the song-play fact and the four dimensions.

Each builder is a pure ``DataFrame -> DataFrame`` function over the staging tables
(``events`` has the staging_events columns, ``catalog`` the staging_songs columns) and
returns the rows a load appends. Keys and storage are handled by the warehouse layer.

Semantics kept on purpose:

* a play is an event whose page contains ``NextSong`` (case-sensitive substring);
* plays match song records exactly on artist name and title; a play matching two
  records gives two fact rows, and an unmatched play gives none;
* the fact's ``location`` is the song record's artist location;
* DISTINCT compares whole rows, so a user seen as free and as paid has two user rows,
  and an artist with two names or locations has two artist rows;
* users, songs and artists are insert-only: keys already stored are never updated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions import is_play, iso_week, weekday_sunday0
from playmart.operators.keys import not_in

FACT_COLUMNS = list(schemas.SONGPLAY_DATA_COLUMNS)


def play_events(events: DataFrame) -> DataFrame:
    """Events whose page contains ``NextSong``."""
    return events.where(is_play("page"))


def song_lookup(catalog: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """The catalog columns the fact needs, and those in ``also``, for records that can match a play.

    Repeated catalog records only repeat joined rows that the fact's DISTINCT removes,
    so they are kept here rather than removed with an extra shuffle.
    """
    return (catalog.select("artist_name", "title", "song_id", "artist_id", "artist_location", *also)
                   .where(F.col("artist_name").isNotNull() & F.col("title").isNotNull()))


def matched_plays(events: DataFrame, catalog: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Every (play, song record) pair with artist_name = artist and title = song.

    Equality is exact (case and spaces count) and NULL matches nothing. Spark chooses between
    a broadcast and a shuffle join by its own size limits; in a shuffle join adaptive
    execution splits the partitions of hit songs.
    """
    plays = play_events(events).select(
        "ts", "user_id", "level", "session_id", "user_agent", "location", "artist", "song")
    songs = song_lookup(catalog, also)
    return plays.join(songs, (plays["artist"] == songs["artist_name"])
                      & (plays["song"] == songs["title"]), "inner")


def songplay_matches(events: DataFrame, catalog: DataFrame,
                     listener_location: bool = False, also: Sequence[str] = ()) -> DataFrame:
    """The fact rows of one load, without ids, as often as plays and song records repeat.

    ``listener_location=True`` takes the event's own location instead of the artist's.
    ``also`` names further columns of the catalog to keep.
    """
    loc = F.col("location") if listener_location else F.col("artist_location")
    return matched_plays(events, catalog, also).select(
        F.col("ts").alias("start_time"), "user_id", "level", "song_id", "artist_id",
        "session_id", loc.alias("location"), "user_agent", *also,
    )


def songplay_rows(events: DataFrame, catalog: DataFrame,
                  listener_location: bool = False) -> DataFrame:
    """The distinct fact rows of one load, without ids."""
    return songplay_matches(events, catalog, listener_location).distinct()


def user_rows(events: DataFrame) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) over play events."""
    return play_events(events).select(*schemas.USERS.columns).distinct()


def song_rows(catalog: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) of the song records."""
    return catalog.select(*schemas.SONGS.columns).distinct()


def artist_rows(catalog: DataFrame) -> DataFrame:
    """Distinct artist attribute rows, with the ``artist_`` prefix dropped."""
    return catalog.select(
        "artist_id", F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def time_rows(songplays: DataFrame) -> DataFrame:
    """Each distinct start time of a fact table with its calendar parts.

    ``week`` is the ISO week beside the calendar ``year`` (2018-12-31 is week 1 of
    2018) and ``weekday`` runs from Sunday = 0. A NULL start time is kept, so the NOT
    NULL check of the time table reports it.
    """
    ts = F.col("start_time")
    return songplays.select("start_time").distinct().select(
        ts, F.hour(ts).alias("hour"), F.dayofmonth(ts).alias("day"),
        iso_week(ts).alias("week"), F.month(ts).alias("month"), F.year(ts).alias("year"),
        weekday_sunday0(ts).alias("weekday"),
    )


def new_user_rows(events: DataFrame, stored: DataFrame | None) -> DataFrame:
    """User rows whose id the stored users table lacks (NOT IN semantics)."""
    rows = user_rows(events)
    return rows if stored is None else not_in(rows, "user_id", stored)


def new_song_rows(catalog: DataFrame, stored: DataFrame | None) -> DataFrame:
    rows = song_rows(catalog)
    return rows if stored is None else not_in(rows, "song_id", stored)


def new_artist_rows(catalog: DataFrame, stored: DataFrame | None) -> DataFrame:
    rows = artist_rows(catalog)
    return rows if stored is None else not_in(rows, "artist_id", stored)


class Star:
    """The star tables of one load into empty tables, built lazily from staging."""

    def __init__(self, events: DataFrame, catalog: DataFrame):
        self.events = events
        self.catalog = catalog

    @cached_property
    def songplays(self) -> DataFrame:
        """Fact rows without ids (reports need no surrogate key). Built once, so the
        time rows and the fact share one plan and Spark can reuse its exchanges."""
        return songplay_rows(self.events, self.catalog)

    @property
    def users(self) -> DataFrame:
        return user_rows(self.events)

    @property
    def songs(self) -> DataFrame:
        return song_rows(self.catalog)

    @property
    def artists(self) -> DataFrame:
        return artist_rows(self.catalog)

    @property
    def time(self) -> DataFrame:
        return time_rows(self.songplays)


def wide_songplays(star: Star) -> DataFrame:
    """Each fact row once, with its listener's, song's, artist's and calendar attributes.

    Dimensions may hold several rows for a key; every play of that key shows the smallest.
    Song and artist attributes join the catalog, which is far smaller than the fact, and come along
    when plays meet it. Listeners are matched per day, so that the plays of a busy one spread over many tasks.
    """
    def one_each(rows: DataFrame, key: str, **columns: str) -> DataFrame:
        values = F.struct(*[F.col(source).alias(name) for name, source in columns.items()])
        return rows.groupBy(key).agg(F.min(values).alias(f"_{key}_values"))

    def day(time: str) -> Column:
        return F.coalesce(F.dayofyear(time), F.lit(0)).alias("_day")

    users = one_each(star.users, "user_id", first_name="first_name", last_name="last_name", gender="gender")
    songs = one_each(star.songs, "song_id", title="title", duration="duration", song_year="year")
    artists = one_each(star.artists, "artist_id", artist_name="name")
    catalog = star.catalog.join(songs, "song_id", "left").join(artists, "artist_id", "left")
    plays = songplay_matches(star.events, catalog, also=["_song_id_values", "_artist_id_values"])
    listeners = play_events(star.events).select("user_id", day("ts")).distinct().join(users, "user_id")
    # One shuffle serves to find equal plays and to match their listeners.
    return (plays.select("*", day("start_time")).repartition("user_id", "_day").distinct()
                 .join(listeners, ["user_id", "_day"], "left")
                 .select(*FACT_COLUMNS, "_user_id_values.*", "_song_id_values.*", "_artist_id_values.*",
                         F.hour("start_time").alias("hour"), weekday_sunday0("start_time").alias("weekday")))
