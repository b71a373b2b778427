"""Repeated byte strings found in a distributed suffix order and cut out of documents.

Every byte that lies in a string of ``width`` bytes which also starts somewhere else is removed.
Sorting the suffixes at all positions would multiply the corpus by ``width``, so only anchors
take part: each window of ``width`` bytes names the position in its first half whose next bytes
hash lowest. Equal windows name the same place, so repeats always meet at their anchors, one
for about every hundred bytes. A bitmap of hashes that occur twice leaves most others out early.

The rest is a merge sort. Tasks sort the suffixes at their anchors into runs and send them
front-coded: each suffix as the length it shares with the one before and the bytes that follow.
A loser tree merges the runs by these lengths and never compares a known common prefix again.
Neighbours in the merged order that share too little cannot repeat; the windows of the others are
compared exactly, by hashes of all their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import marks
from playmart.session import stored

GRAM = 8
RUN_BYTES = 1 << 23
PART_ANCHORS = 20_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x5851F42D4C957F2D
_BASE_BACK = pow(_BASE, -1, 1 << 64)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def anchors(raw: bytes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows of ``width`` bytes: (place, first window, last window)."""
    windows, reach = len(raw) - width + 1, width // 2
    if windows <= 0:
        return (np.zeros(0, np.int64),) * 3
    used = windows + reach - 1
    data = np.frombuffer(raw, np.uint8)
    grams = np.lib.stride_tricks.sliding_window_view(data[:used + GRAM - 1], GRAM)
    mixed = np.ascontiguousarray(grams).view("<u8").ravel() * _MIX
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MIX
    # The hash in the upper half, the place in the lower: the minimum is the leftmost lowest.
    ranked = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(used, dtype=np.uint64)
    padded = np.full(-(-used // reach) * reach, np.iinfo(np.uint64).max)
    padded[:used] = ranked
    blocks = padded.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(behind[:windows], ahead[reach - 1:reach - 1 + windows])
    place = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return place[first], first, np.concatenate([first[1:], [windows]]) - 1


def shared(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are known."""
    n = min(len(a), len(b))
    if a[known:n] == b[known:n]:
        return n
    apart = np.frombuffer(a, np.uint8, n - known, known) != np.frombuffer(b, np.uint8, n - known, known)
    return known + int(apart.argmax())


class LoserTree:
    """Merges sorted runs of (common length with the one before, bytes that follow it).

    Each waiting suffix carries the length it shares with the last one put out. Of two waiting
    suffixes the one sharing more comes first; only at equal lengths are bytes compared, from that
    length on.
    """

    def __init__(self, runs: list[Iterator[tuple[int, bytes]]]):
        self.runs = runs
        self.size = 1 << max(0, (len(runs) - 1).bit_length())
        self.text: list[bytes | None] = [None] * self.size
        self.common = [0] * self.size
        for i in range(len(runs)):
            self._next(i)
        self.loser = [0] * self.size
        self.winner = self._play(1)

    def _next(self, i: int) -> None:
        found = next(self.runs[i], None)
        if found is None:
            self.text[i] = None
        else:
            self.common[i] = found[0]
            self.text[i] = (self.text[i] or b"")[:found[0]] + found[1]

    def _loses(self, a: int, b: int) -> bool:
        """Whether ``a`` comes after ``b``; the later one then keeps what it shares with the other."""
        x, y = self.text[a], self.text[b]
        if x is None or y is None:
            return x is None
        if self.common[a] != self.common[b]:
            return self.common[a] < self.common[b]
        n = shared(x, y, self.common[a])
        after = (x[n:n + 1], len(x), a) > (y[n:n + 1], len(y), b)
        self.common[a if after else b] = n
        return after

    def _play(self, node: int) -> int:
        if node >= self.size:
            return node - self.size
        a, b = self._play(2 * node), self._play(2 * node + 1)
        if self._loses(a, b):
            a, b = b, a
        self.loser[node] = b
        return a

    def __iter__(self) -> Iterator[tuple[int, int, bytes]]:
        """(run, length shared with the suffix before, suffix) in order."""
        while self.text[self.winner] is not None:
            best = self.winner
            yield best, self.common[best], self.text[best]
            self._next(best)
            node = (best + self.size) // 2
            while node:
                if self._loses(best, self.loser[node]):
                    best, self.loser[node] = self.loser[node], best
                node //= 2
            self.winner = best


def _coded_run(found: dict[tuple[bytes, bytes], list[tuple[int, int]]]) -> dict:
    """One sorted run, front-coded: (suffix, bytes before it) -> all its (row, first window)."""
    items = sorted(found.items())
    common = [0] + [shared(a[0][0], b[0][0]) for a, b in zip(items, items[1:])]
    return {"common": np.array(common, "<i4").tobytes(),
            "rests": [x[0][n:] for (x, _), n in zip(items, common)],
            "before": [x[1] for x, _ in items],
            "marks": [np.array(places, "<i8").tobytes() for _, places in items]}


def _repeats(runs: pd.DataFrame, width: int) -> pd.DataFrame:
    """Merge the runs of one part and return its repeated stretches (row, start, stop)."""
    tree = LoserTree([iter(list(zip(np.frombuffer(c, "<i4").tolist(), r)))
                      for c, r in zip(runs.common, runs.rests)])
    place, order, common = [0] * len(runs), [], []
    for run, n, suffix in tree:
        i = place[run]
        place[run] += 1
        order.append((runs.before.iat[run][i], suffix, runs.marks.iat[run][i]))
        common.append(n)
    near = np.array([*common, 0]) > width // 2
    near[0] = False
    many = np.array([len(m) > 16 for _, _, m in order], bool)  # two marks or more of 16 bytes
    chosen = [x for x, keep in zip(order, near[:-1] | near[1:] | many) if keep]
    if not chosen:
        return pd.DataFrame({"row": [], "start": [], "stop": []}, dtype="int64")
    places = [np.frombuffer(m, "<i8").reshape(-1, 2) for _, _, m in chosen]
    copies = np.array([len(m) for m in places])
    data = np.frombuffer(b"".join(part for b, s, _ in chosen for part in (b, s)), np.uint8)
    begin = np.cumsum([0, *(len(b) + len(s) for b, s, _ in chosen)])[:-1]
    powers = np.full(len(data), _BASE, np.uint64).cumprod()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * powers)])
    count = np.array([len(b) + len(s) for b, s, _ in chosen]) - width + 1
    owner = np.repeat(np.arange(len(chosen)), count)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = begin[owner] + step
    back = np.full(len(data), _BASE_BACK, np.uint64).cumprod()
    value = (sums[at + width] - sums[at]) * back[at]
    _, same = np.unique(value, return_inverse=True)
    twice = np.flatnonzero(np.bincount(same, copies[owner])[same] > 1)
    # Neighbouring repeated windows make one stretch, which every copy of the string has.
    new = np.concatenate([[True], np.diff(twice) != 1])[:len(twice)] | (step[twice] == 0)
    first = twice[new]
    last = twice[np.concatenate([np.flatnonzero(new)[1:], [len(twice)]])[:len(first)] - 1]
    found = [(places[i], a, b + width) for i, a, b in
             zip(owner[first].tolist(), step[first].tolist(), step[last].tolist())]
    both = np.concatenate([m for m, _, _ in found] or [np.zeros((0, 2), np.int64)])
    times = [len(m) for m, _, _ in found]
    return pd.DataFrame({"row": both[:, 0],
                         "start": both[:, 1] + np.repeat([a for _, a, _ in found], times).astype(np.int64),
                         "stop": both[:, 1] + np.repeat([b for _, _, b in found], times).astype(np.int64)})


def _keys(raw: bytes, place: np.ndarray, width: int) -> list[int]:
    """A hash of the bytes that follow each anchor in every window it stands for."""
    return [xxhash.xxh64_intdigest(raw[i:i + width // 2 + 1]) for i in place.tolist()]


def repeated_stretches(texts: DataFrame, width: int) -> DataFrame:
    """(row, start, stop) of stretches of ``texts(row, text)`` made of repeated strings."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [k for raw in map(_bytes, batch.text) for k in _keys(raw, anchors(raw, width)[0], width)]
            yield pd.DataFrame({"key": np.array(keys, np.uint64).view(np.int64)})

    bits, repeated = marks.repeated(texts.select("text").mapInPandas(find, "key long"))
    bits = texts.sparkSession.sparkContext.broadcast(bits)
    parts = max(1, -(-repeated // PART_ANCHORS))

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, dict[tuple[bytes, bytes], list[tuple[int, int]]]] = {}
        size = 0
        for batch in batches:
            for row, text in zip(batch.row, batch.text):
                raw = _bytes(text)
                place, first, last = anchors(raw, width)
                key = np.array(_keys(raw, place, width), np.uint64)
                wanted = np.flatnonzero(marks.marked(bits.value, key))
                for part, p, i, j in zip((key[wanted] % np.uint64(parts)).tolist(), place[wanted].tolist(),
                                         first[wanted].tolist(), last[wanted].tolist()):
                    found = raw[p:j + width], raw[i:p]
                    places = waiting.setdefault(part, {}).setdefault(found, [])
                    size += 100 if places else j + width - i
                    places.append((row, i))
                if size >= RUN_BYTES:
                    yield pd.DataFrame([{"part": p, **_coded_run(x)} for p, x in waiting.items()])
                    waiting, size = {}, 0
        if waiting:
            yield pd.DataFrame([{"part": p, **_coded_run(x)} for p, x in waiting.items()])

    runs = texts.mapInPandas(
        sort, "part long, common binary, rests array<binary>, before array<binary>, marks array<binary>")
    return runs.groupBy("part").applyInPandas(lambda part: _repeats(part, width),
                                              "row long, start long, stop long")


def _cut(raw: bytes, spans: list | None) -> tuple[int, int, bytes]:
    """Bytes removed, number of maximal removed runs, and the bytes that stay."""
    kept, end, removed, runs = [], 0, 0, 0
    for start, stop in sorted((s["start"], s["stop"]) for s in (spans if spans is not None else [])):
        if start > end or not runs:
            kept.append(raw[end:start])
            runs += 1
            end = start
        removed += max(0, stop - end)
        end = max(end, stop)
    return removed, runs, b"".join([*kept, raw[end:]])


def without_repeats(docs: DataFrame, width: int = 400) -> DataFrame:
    """Cut every string of ``width`` bytes that starts more than once out of ``docs(doc_id, text)``.

    Strings are judged on the input and may overlap; they never cross documents, and a repeat
    within one document counts. Returns one row per input row: (doc_id, n_bytes, n_removed,
    n_spans, kept), ``kept`` being the remaining UTF-8 bytes. NULL is an empty text; repeated rows
    are repeats of each other. Other columns are ignored.
    """
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "texts")
    spans = (repeated_stretches(texts.select("row", "text"), width)
             .groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = [_bytes(t) for t in batch.text]
            parts = [_cut(r, s) for r, s in zip(raw, batch.spans)]
            yield pd.DataFrame({"doc_id": batch.doc_id, "n_bytes": [len(r) for r in raw],
                                "n_removed": [p[0] for p in parts], "n_spans": [p[1] for p in parts],
                                "kept": [p[2] for p in parts]})

    schema = "doc_id string, n_bytes long, n_removed long, n_spans long, kept binary"
    # Ids travel as text, since pandas would turn a column with NULLs into floats.
    named = texts.join(spans, "row", "left").select(F.col("doc_id").cast("string"), "text", "spans")
    return (named.mapInPandas(cut, schema)
                 .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)))
