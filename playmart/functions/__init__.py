"""Column expressions shared by the loads and reports.

Every function returns a built-in Spark expression, so it runs inside whole-stage code
generation and never calls into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The page value that marks a song play. Matching is a case-sensitive substring test.
PLAY_PAGE = "NextSong"


def _ntz_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_millis(c: str | Column) -> Column:
    """Epoch milliseconds to a zone-free timestamp (UTC wall-clock time), keeping the
    milliseconds and independent of the session time zone."""
    return F.timestamp_add("MILLISECOND", col(c), _ntz_epoch())


def utc_date_of_millis(c: str | Column) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.to_date(from_epoch_millis(c))


def is_play(page: str | Column = "page") -> Column:
    """True for song-play events: the page contains ``NextSong`` (case-sensitive)."""
    return col(page).contains(PLAY_PAGE)


def weekday_sunday0(ts: str | Column) -> Column:
    """Day of the week with Sunday = 0 up to Saturday = 6."""
    return F.dayofweek(col(ts)) - 1


def iso_week(ts: str | Column) -> Column:
    """ISO 8601 week number, 1 to 53."""
    return F.weekofyear(col(ts))


def state_code(location: str | Column) -> Column:
    """The two capitals right after the first ", " of a "Town, ST" location, else NULL.

    "Town-Town, NY-NJ" gives NY. No match, or a NULL location, gives NULL.
    """
    loc = col(location)
    pos = F.instr(loc, ", ")
    code = F.substring(loc, pos + 2, 2)
    return F.when((pos > 0) & code.rlike("^[A-Z]{2}$"), code)


# Client platforms, in the order their substrings are tested against the user agent.
PLATFORM_RULES = (
    ("ios", ("iPhone", "iPad")),
    ("android", ("Android",)),
    ("windows", ("Windows",)),
    ("mac", ("Mac OS X",)),
    ("linux", ("Linux",)),
)


def platform(user_agent: str | Column) -> Column:
    """Client platform from a user agent: the first matching rule wins; NULL is unknown."""
    ua = col(user_agent)
    expr = F.when(ua.isNull(), F.lit("unknown"))
    for name, needles in PLATFORM_RULES:
        cond = None
        for needle in needles:
            test = ua.contains(needle)
            cond = test if cond is None else (cond | test)
        expr = expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("other"))


def normalize_text(c: str | Column) -> Column:
    """Trim, collapse inner white space to one space and lower-case by Unicode rules."""
    collapsed = F.regexp_replace(col(c), r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.lower(trimmed)


def week_monday(d: str | Column) -> Column:
    """The Monday that starts the ISO week of a date."""
    day = col(d)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)
