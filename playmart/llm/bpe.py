"""Byte-pair encoding and decoding of whole documents: speculate, verify, repair.

For each new word a greedy longest match proposes tokens. A sequence of tokens is what the
merge rules produce exactly when every two neighbours are compatible, so one vectorised
check over all neighbouring pairs of a batch accepts most words at once. Only words with an
incompatible pair go through the merge rules themselves. Accepted words are remembered, up
to a bounded number per task.

Reads the JSON files of byte-level BPE tokenizers with word-end suffixes: text is composed
(NFC) and lower-cased, split into contractions, letter runs, single digits and symbol runs,
and white space is dropped. Special tokens that occur in a text keep their own ids.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

NEVER = np.int64(1) << 40
NO_MERGE = (1 << 40, -1)
SCANNED = 64
REMEMBERED = 400_000
TEXT_AT_ONCE = 1 << 20
#: The separators that Python's split() treats as white space and Unicode does not.
SEPARATORS = re.compile("[\x1c-\x1f]")
SPACE = regex.compile(r"\p{White_Space}+")


def _byte_names() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Tokenizer:
    """Encodes words by speculation and verification. ``spec`` is the tokenizer's JSON text."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        vocab, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                     if p["type"] == "Split")
        self.pieces = regex.compile(split).findall
        self.names = _byte_names()
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.text = np.full(size, "", object)
        for name, i in [*vocab.items(), *self.special.items()]:
            self.text[i] = name
        self.vocab = vocab
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ")
                                      for m in model["merges"]):
            i, j, made = vocab[a], vocab[b], vocab[a + b]
            self.merges[i, j] = rank, made
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, i, j
        codes = np.array([i * size + j for i, j in self.merges], np.int64)
        order = np.argsort(codes)
        self.size, self.codes = size, codes[order]
        self.code_rank = np.array([r for r, _ in self.merges.values()], np.int64)[order]
        self.proposed = self._reachable()
        self.reach: dict[str, int] = {}
        for name in self.proposed:
            name = name.removesuffix(self.suffix)
            self.reach[name[:2]] = max(len(name), self.reach.get(name[:2], 1))
        self.known: dict[str, bytes] = {}

    def _reachable(self) -> dict[str, int]:
        """Tokens that the merge rules make of their own characters."""
        made = np.flatnonzero(self.rank >= 0)
        made = made[np.argsort(self.rank[made])]
        fits = self.compatible(self.left[made], self.right[made], 2 * self.rank[made])
        whole = np.ones(self.size, bool)
        for i, fit in zip(made.tolist(), fits.tolist()):
            whole[i] = fit and whole[self.left[i]] and whole[self.right[i]]
        return {name: i for name, i in self.vocab.items() if whole[i]}

    def compatible(self, left: np.ndarray, right: np.ndarray,
                   before: np.ndarray | None = None) -> np.ndarray:
        """Whether merging leaves each pair (left, right) as it is.

        Undoes the merges of both tokens, latest first. If at any moment the two tokens at
        the border had a merge of their own that came before the one just undone, the rules
        would have joined them. Of equal merges the leftmost comes first, so ranks count
        double and an undone merge on the right gets one more.
        """
        left, right = left.copy(), right.copy()
        limit = np.full(len(left), NEVER) if before is None else before.copy()
        fits = np.ones(len(left), bool)
        at = np.arange(len(left))
        while len(at):
            code = left[at] * self.size + right[at]
            i = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            joined = (self.codes[i] == code) & (2 * self.code_rank[i] < limit[at])
            fits[at[joined]] = False
            a, b = self.rank[left[at]], self.rank[right[at]]
            go_on = ~joined & ((a >= 0) | (b >= 0))
            at, a, b = at[go_on], a[go_on], b[go_on]
            undo_left = a > b
            limit[at] = np.where(undo_left, 2 * a, 2 * b + 1)
            left[at] = np.where(undo_left, self.right[left[at]], left[at])
            right[at] = np.where(undo_left, right[at], self.left[right[at]])
        return fits

    def _propose(self, piece: str) -> list[int]:
        """Greedy longest match; ``piece`` is written in byte names, without the suffix."""
        ids, i, n = [], 0, len(piece)
        while i < n:
            j = min(n, i + self.reach.get(piece[i:i + 2], 1))
            while True:
                name = piece[i:j] + self.suffix if j == n else piece[i:j]
                token = self.proposed.get(name)
                if token is not None:
                    break
                j -= 1
            ids.append(token)
            i = j
        return ids

    def merge(self, piece: str) -> list[int]:
        """Apply the merge rules to one piece, lowest rank first, leftmost first."""
        ids = [self.vocab[c] for c in piece[:-1]] + [self.vocab[piece[-1] + self.suffix]]
        if len(ids) > SCANNED:
            return self._merge_long(ids)
        merge = self.merges.get
        found = [merge(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while found and (best := min(found)) is not NO_MERGE:
            i = found.index(best)
            ids[i:i + 2] = best[1:]
            del found[i]
            if i:
                found[i - 1] = merge((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(found):
                found[i] = merge((ids[i], ids[i + 1]), NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same rules with a queue, for pieces too long to scan again at each merge."""
        after, ahead = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(*self.merges[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:]))
                 if pair in self.merges]
        heapq.heapify(queue)
        while queue:
            _, made, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[j] < len(ids):
                ahead[after[j]] = i
            for x in (ahead[i], i):
                if x >= 0 and after[x] < len(ids):
                    pair = ids[x], ids[after[x]]
                    if pair in self.merges:
                        heapq.heappush(queue, (*self.merges[pair], x, *pair))
        return [i for i in ids if i >= 0]

    def learn(self, words: Iterable[str]) -> None:
        """Encode new words together and remember them."""
        words = list(words)
        pieces = [["".join(map(self.names.__getitem__, p.encode())) for p in self.pieces(w)]
                  for w in words]
        new = list(dict.fromkeys(p for parts in pieces for p in parts))
        ids = [self._propose(p) for p in new]
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for x in ids for i in x), np.int64, int(count.sum()))
        owner = np.repeat(np.arange(len(ids)), count)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pair, of = np.unique(flat[inside] * self.size + flat[inside + 1], return_inverse=True)
        fits = self.compatible(pair // self.size, pair % self.size)[of]
        raw, ends = flat.astype("<i4").tobytes(), (4 * np.cumsum(count)).tolist()
        coded = {p: raw[i:j] for p, i, j in zip(new, [0, *ends], ends)}
        for i in np.unique(owner[inside[~fits]]).tolist():
            coded[new[i]] = np.array(self.merge(new[i]), "<i4").tobytes()
        for word, parts in zip(words, pieces):
            self.known[word] = b"".join(map(coded.__getitem__, parts))

    def words(self, text: str) -> list[str]:
        """The text's words between white space, special tokens standing alone."""
        parts = self.special_pattern.split(text) if self.special and "<" in text else [text]
        found = []
        for part in parts:
            if part in self.special:
                found.append(part)
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            found += SPACE.split(part) if SEPARATORS.search(part) else part.split()
        return found

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text."""
        texts = [self.words(t or "") for t in texts]
        wanted = set().union(*texts)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if not self.known:
            self.known.update((s, np.array([i], "<i4").tobytes()) for s, i in self.special.items())
        self.learn(wanted - self.known.keys())
        return [np.frombuffer(b"".join(map(self.known.__getitem__, t)), "<i4") for t in texts]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own texts joined by one space, as tokenizers without a decoder do."""
        return " ".join(self.text[ids].tolist())


@functools.lru_cache(maxsize=2)
def _tokenizer(spec: str) -> Tokenizer:
    return Tokenizer(spec)


def _sliced(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Batches cut so that ``column`` holds about TEXT_AT_ONCE bytes, or one row."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * TEXT_AT_ONCE / max(1, batch.column(column).nbytes)))
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def _with(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text",
           ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the array of token ids of each whole text as one more column.

    The tokenizer's file, a few megabytes, is read here and sent to the tasks. NULL and empty
    texts give an empty array. Row count, repeated rows and other columns stay as they are; a
    column already called ``ids_col`` is replaced.
    """
    spec = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_file))
    docs = docs.drop(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec.value)
        for batch in _sliced(batches, text_col):
            ids = tokenizer.encode(batch.column(text_col).to_pylist())
            ends = np.cumsum([0, *map(len, ids)])
            flat = np.concatenate(ids) if ids else np.zeros(0, "<i4")
            yield _with(batch, ids_col, pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(flat, pa.int32())))

    schema = StructType([*docs.schema.fields, StructField(ids_col, ArrayType(IntegerType()))])
    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, tokenizer_file: str, ids_col: str = "token_ids",
           text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of each array of token ids; NULL arrays give an empty text."""
    spec = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_file))
    docs = docs.drop(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec.value)
        for batch in _sliced(batches, ids_col):
            ids = batch.column(ids_col)
            flat = ids.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum([0, *(n or 0 for n in ids.value_lengths().to_pylist())])
            texts = [tokenizer.decode(flat[i:j]) for i, j in zip(ends, ends[1:])]
            yield _with(batch, text_col, pa.array(texts, pa.string()))

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(text_col, StringType())]))
