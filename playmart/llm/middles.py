"""Fill-in-the-middle training texts: documents cut in three parts, with the middle moved last.

Cuts fall between words, so a task must count the words of each text and find the place of the
k-th one. Texts are chunked where a rolling hash of their last characters says so; copied
passages therefore give the same chunks, wherever they stand. Each task remembers for every chunk
how many words start in it and whether words cross its edges. These summaries add up to a text's
word count, and only the chunk that holds a cut is read again. Chunks are looked up by their
content, so a remembered summary always belongs to an equal chunk.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from playmart.session import fresh_name

#: White space that separates words: the space and the characters from tab to carriage return.
WORD = re.compile("[^ \t-\r]+")
SPACE = re.compile("[ \t-\r]")
#: Characters that decide whether a chunk ends, a power of two.
WINDOW = 32
#: Of 2 to this power places, one ends a chunk.
CHUNK_BITS = 8
REMEMBERED = 100_000
TEXT_AT_ONCE = 1 << 20


def chunk_ends(text: str) -> np.ndarray:
    """Places in ``text`` where the hash of the last WINDOW characters ends a chunk."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    hashed, power, span = (codes + np.uint32(1)) * np.uint32(0x9E3779B1), 0x01000193, 1
    while span < WINDOW:
        wider = hashed.copy()
        wider[span:] += hashed[:-span] * np.uint32(power)
        hashed, power, span = wider, power * power % 2**32, 2 * span
    hashed ^= hashed >> np.uint32(15)
    return np.flatnonzero(hashed * np.uint32(0x85EBCA77) < 2 ** (32 - CHUNK_BITS)) + 1


class Words:
    """Counts words of texts and finds cuts between them, remembering chunks."""

    def __init__(self):
        self.known: dict[str, tuple[int, bool, bool]] = {}

    def summary(self, chunk: str) -> tuple[int, bool, bool]:
        """Runs of word characters in a chunk, and whether one touches its start and its end."""
        found = self.known.get(chunk)
        if found is None:
            found = (len(WORD.findall(chunk)), not SPACE.match(chunk), not SPACE.match(chunk[-1]))
            self.known[chunk] = found
        return found

    def cuts(self, text: str, ends: Sequence[int], shares: tuple[int, int]) -> tuple[int, int, int]:
        """The number n of units in a text, and where two of its prefixes end.

        A unit is a word with the white space before it; white space at the end is one more. The
        prefixes have ``share % (n + 1)`` units each, the shorter one first.
        """
        edges = [0, *ends, len(text)]
        started, inside = [], False
        for a, b in zip(edges, edges[1:]):
            runs, at_start, at_end = self.summary(text[a:b]) if a < b else (0, False, inside)
            started.append(runs - (inside and at_start))
            inside = at_end
        started = list(accumulate(started))
        words = started[-1]
        n = words + (bool(text) and not inside)
        first, second = sorted(share % (n + 1) for share in shares)

        def end(unit: int) -> int:
            if unit == 0 or unit > words:
                return 0 if unit == 0 else len(text)
            i = bisect_left(started, unit)
            a, before = edges[i], started[i - 1] if i else 0
            continued = a > 0 and not SPACE.match(text[a - 1]) and not SPACE.match(text[a])
            for nth, run in enumerate(WORD.finditer(text, a), before + 1 - continued):
                if nth == unit:
                    return run.end()
            raise AssertionError("a chunk holds the word that its summary counts")

        return n, end(first), end(second)

    def all_cuts(self, texts: list[str], shares: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """``cuts`` of many texts, hashed together."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        start = np.cumsum([0, *map(len, texts)])
        ends = chunk_ends("".join(texts))
        low = np.searchsorted(ends, start[:-1] + WINDOW)
        high = np.searchsorted(ends, start[1:])
        return [self.cuts(text, (ends[i:j] - at).tolist(), share)
                for text, at, i, j, share in zip(texts, start, low, high, shares)]


@functools.cache
def _words() -> Words:
    return Words()


@F.pandas_udf(StructType([StructField(name, LongType()) for name in ("n", "first", "second")]))
def _cuts(text: pd.Series, a: pd.Series, b: pd.Series) -> pd.DataFrame:
    texts, shares, found, i = text.fillna("").tolist(), list(zip(a.tolist(), b.tolist())), [], 0
    while i < len(texts):
        j, size = i, 0
        while j < len(texts) and (j == i or size + len(texts[j]) <= TEXT_AT_ONCE):
            size, j = size + len(texts[j]), j + 1
        found += _words().all_cuts(texts[i:j], shares[i:j])
        i = j
    return pd.DataFrame(found, columns=["n", "first", "second"])


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, rate: int = 50,
                   suffix_first: int = 80, marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> DataFrame:
    """``docs`` with their texts rearranged in ``output``, and how: n, form, prefix_chars, middle_chars.

    ``rate`` percent of the texts are rearranged, of these ``suffix_first`` percent to suffix, prefix,
    middle (form ``spm``) and the others to prefix, suffix, middle (``psm``), each part after its mark.
    The rest stays as it is (``plain``, without lengths), as do empty texts and those that hold a mark.
    n counts the text's units, as described at ``Words.cuts``. All draws come from a hash of ``seed``
    and ``key``, so reruns agree and rows with one key are cut alike. NULL texts count as empty, and a
    NULL key draws like an empty one. Columns that have the name of a result are replaced.
    """
    made = ["n", "form", "prefix_chars", "middle_chars", "output"]
    kept = [c for c in docs.columns if c not in made]
    whole, drawn, cut, form = (fresh_name(x) for x in ("whole", "drawn", "cut", "form"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = docs.withColumns({whole: F.coalesce(F.col(text), F.lit("")), drawn: F.array(*draws)})
    rows = rows.withColumn(cut, _cuts(F.col(whole), F.col(drawn)[0], F.col(drawn)[1]))
    stays = (F.col(whole) == "") | (F.col(drawn)[2] % 100 >= rate)
    for mark in marks:
        stays |= F.contains(F.col(whole), F.lit(mark))
    rows = rows.withColumn(form, F.when(stays, "plain").when(F.col(drawn)[3] % 100 < suffix_first, "spm")
                           .otherwise("psm"))
    first, second = F.col(cut)["first"], F.col(cut)["second"]
    prefix = F.concat(F.lit(marks[0]), F.substring(F.col(whole), F.lit(1), first.cast("int")))
    suffix = F.concat(F.lit(marks[1]), F.substring(F.col(whole), (second + 1).cast("int"), F.length(F.col(whole))))
    middle = F.concat(F.lit(marks[2]), F.substring(F.col(whole), (first + 1).cast("int"), (second - first).cast("int")))
    moved = F.col(form) != "plain"
    return rows.select(
        *[F.col(f"`{c}`") for c in kept], F.col(cut)["n"].alias("n"), F.col(form).alias("form"),
        F.when(moved, first).alias("prefix_chars"), F.when(moved, second - first).alias("middle_chars"),
        F.when(~moved, F.col(whole)).when(F.col(form) == "psm", F.concat(prefix, suffix, middle))
         .otherwise(F.concat(suffix, prefix, middle)).alias("output"))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, "|".join(map(re.escape, marks)))
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
             .otherwise(F.concat(parts[2], parts[3], parts[1])))
