"""Table descriptions: raw inputs, staging tables and the star schema.

Schemas are fixed and applied on read and on write; nothing is inferred. Each star
table carries its required (NOT NULL) columns, its declared key and its storage layout.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: schema, required columns, declared key and layout."""

    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    buckets: int = 0
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


# ---------------------------------------------------------------- raw inputs

LISTEN_LOG = struct(
    ("ts", L), ("user_id", L), ("session_id", L), ("item_in_session", I), ("page", S),
    ("auth", S), ("level", S), ("artist", S), ("song", S), ("length", D),
    ("first_name", S), ("last_name", S), ("gender", S), ("location", S),
    ("registration", D), ("user_agent", S), ("method", S), ("status", I),
    ("source_file", S),
)

LOG_LINES = struct(("source_file", S), ("line_no", L), ("line", S))

SONG_RECORDS = struct(
    ("song_id", S), ("num_songs", I), ("title", S), ("artist_id", S), ("artist_name", S),
    ("artist_location", S), ("artist_latitude", D), ("artist_longitude", D),
    ("duration", D), ("year", I),
)

SONG_FILES = struct(("path", S), ("body", S))

PRIOR_USERS = struct(("user_id", L), ("first_name", S), ("last_name", S), ("gender", S),
                     ("level", S))

LOAD_LEDGER = struct(("source_file", S), ("loaded_at", T.TimestampType()), ("status", S))

PAST_PLAYS = struct(("play_id", L), ("user_id", L), ("song_id", S), ("ts", L), ("seconds", D))

SERVER_REQUESTS = struct(("request_id", L), ("received_at", L), ("sent_at", L), ("user_id", L),
                         ("page", S), ("status", I))

SONG_SEARCHES = struct(("search_id", L), ("ts", L), ("user_id", L), ("artist", S), ("title", S))

SOURCES = {
    "listen_log": LISTEN_LOG,
    "log_lines": LOG_LINES,
    "song_records": SONG_RECORDS,
    "song_files": SONG_FILES,
    "prior_users": PRIOR_USERS,
    "load_ledger": LOAD_LEDGER,
    "past_plays": PAST_PLAYS,
    "server_requests": SERVER_REQUESTS,
    "song_searches": SONG_SEARCHES,
}

# ------------------------------------------------------------- staging tables

# Staging keeps the warehouse's column names. Integer ids are widened to 64 bits so
# that large fact tables never overflow; the JSON loader still enforces the 32-bit
# range of the declared INTEGER columns. ``source_file`` records each row's log file.
STAGING_EVENTS = TableSpec(
    name="staging_events",
    schema=struct(
        ("artist", S), ("auth", S), ("first_name", S), ("gender", S), ("iteminSession", I),
        ("last_name", S), ("length", D), ("level", S), ("location", S), ("method", S),
        ("page", S), ("registration", D), ("session_id", L), ("song", S), ("status", I),
        ("ts", TS), ("user_agent", S), ("user_id", L), ("source_file", S),
    ),
)

STAGING_SONGS = TableSpec(
    name="staging_songs",
    schema=struct(
        ("num_songs", I), ("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
        ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S),
        ("duration", D), ("year", I),
    ),
)

# ----------------------------------------------------------------- star tables

SONGPLAYS = TableSpec(
    name="songplays",
    schema=struct(
        ("songplay_id", L), ("start_time", TS), ("user_id", L), ("level", S), ("song_id", S),
        ("artist_id", S), ("session_id", L), ("location", S), ("user_agent", S),
    ),
    required=("songplay_id", "level", "session_id", "user_agent"),
    key=("songplay_id",),
    sort_by=("start_time",),
    foreign_keys={
        "start_time": ("time", "start_time"),
        "user_id": ("users", "user_id"),
        "song_id": ("songs", "song_id"),
        "artist_id": ("artists", "artist_id"),
    },
)

SONGPLAY_DATA_COLUMNS = ("start_time", "user_id", "level", "song_id", "artist_id",
                         "session_id", "location", "user_agent")

USERS = TableSpec(
    name="users",
    schema=struct(("user_id", L), ("first_name", S), ("last_name", S), ("gender", S),
                  ("level", S)),
    required=("user_id", "level"),
    key=("user_id",),
    sort_by=("user_id",),
    bucket_by=("user_id",),
    buckets=8,
)

SONGS = TableSpec(
    name="songs",
    schema=struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I),
                  ("duration", D)),
    required=("song_id", "title", "artist_id"),
    key=("song_id",),
)

ARTISTS = TableSpec(
    name="artists",
    schema=struct(("artist_id", S), ("name", S), ("location", S), ("latitude", D),
                  ("longitude", D)),
    required=("artist_id", "name"),
    key=("artist_id",),
)

TIME = TableSpec(
    name="time",
    schema=struct(("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", I),
                  ("year", I), ("weekday", I)),
    required=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    key=("start_time",),
    sort_by=("start_time",),
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
# Creation order: staging, then dimensions, then the fact that references them.
ALL_TABLES = (STAGING_EVENTS, STAGING_SONGS, TIME, USERS, ARTISTS, SONGS, SONGPLAYS)
# Load order of one full run: staging, then the fact, users, songs, artists and time.
LOAD_ORDER = ("staging_events", "staging_songs", "songplays", "users", "songs", "artists",
              "time")
TABLES = {spec.name: spec for spec in ALL_TABLES}
