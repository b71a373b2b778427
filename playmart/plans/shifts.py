"""Days on which a song's share of all plays changes level."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import utc_date_of_millis
from playmart.session import stored

#: How unlikely a steady share must be, as twice a difference of log-likelihoods, for a day to be a shift.
EVIDENCE = 30.0


def shifts(song: np.ndarray, everyone: np.ndarray, first: int = 0) -> Iterator[tuple[int, float, float]]:
    """(day, share before, share after) of each shift in a song's daily plays, next to those of all songs.

    The day that divides a period best is a shift if the evidence suffices; both parts are then
    examined in the same way. Of equally good days the earliest is taken.
    """
    a, everyone_before = np.cumsum(song)[:-1], np.cumsum(everyone)[:-1]
    b, everyone_after = song.sum() - a, everyone.sum() - everyone_before
    usable = (everyone_before > 0) & (everyone_after > 0)
    if not usable.any() or not song.any():
        return
    rate = song.sum() / everyone.sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = 2 * sum(np.where(n > 0, n * np.log(n / (of * rate)), 0.0) for n, of in (
            (a, everyone_before), (b, everyone_after)))
    gain = np.where(usable, gain, -1.0)
    best = int(np.argmax(gain))
    if gain[best] < EVIDENCE:
        return
    at = best + 1
    yield from shifts(song[:at], everyone[:at], first)
    yield first + at, a[best] / everyone_before[best], b[best] / everyone_after[best]
    yield from shifts(song[at:], everyone[at:], first + at)


def song_level_shifts(past_plays: DataFrame, songplays: DataFrame, first_day: str = "2026-08-01",
                      last_day: str = "2027-01-31") -> DataFrame:
    """Shifts of every song from ``first_day`` to ``last_day``, over two seasons' plays.

    Plays are counted per song and day before songs are looked at one by one, so a task holds a
    number per day and song; days without plays count as zero.
    """
    start, end = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    days = (end - start).days + 1
    plays = past_plays.select("song_id", utc_date_of_millis("ts").alias("day")).unionByName(
        songplays.select("song_id", F.to_date("start_time").alias("day")))
    counts = stored(plays.where(F.col("song_id").isNotNull() & F.col("day").between(F.lit(start), F.lit(end)))
                         .groupBy("song_id", F.datediff("day", F.lit(start)).alias("day")).agg(F.count("*").alias("n")),
                    "daily-plays")
    everyone = np.zeros(days)
    for row in counts.groupBy("day").agg(F.sum("n").alias("n")).collect():
        everyone[row.day] = row.n

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for song_id, at, n in zip(batch["song_id"], batch["day"], batch["n"]):
                song = np.zeros(days)
                song[at] = n
                rows += [(song_id, start + dt.timedelta(day), *shares) for day, *shares in shifts(song, everyone)]
            yield pd.DataFrame(rows, columns=["song_id", "shift_date", "share_before", "share_after"])

    series = counts.groupBy("song_id").agg(F.collect_list(F.struct("day", "n")).alias("s"))
    return series.select("song_id", F.col("s.day").alias("day"), F.col("s.n").alias("n")).mapInPandas(
        search, "song_id string, shift_date date, share_before double, share_after double")
