"""Token ids of a whole corpus as compact files, in document order, with direct access.

Ids are stored in blocks of 256, each with patched frames of reference: the block's smallest id is
subtracted, the rest is packed at the width that nine of ten ids need, and the few larger ones
follow as a list of exceptions. An index of block starts lets a reader unpack only the blocks that
a window of ids touches.

Spark writes the packed ids as the ``ids`` column of Parquet rows, each a run of whole documents.
So its commit protocol covers them: they lie on any storage that Spark reaches, and a task that is
run again leaves no second copy. A packed value is self-contained::

    uint32 ids, uint32 blocks, uint32 start of each block, then per block:
    uint32 smallest id, uint8 width, uint8 exceptions, 256 packed values,
    uint8 place of each exception, uint32 value of each exception

All numbers are little-endian, and values are relative to the smallest id.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer as LibraryTokenizer
from tokenizers import normalizers

from playmart.llm import bpe

BLOCK = 256
#: Share of a block's ids that its packing width must hold.
TYPICAL = 0.9
#: Ids after which a row of packed documents is closed.
ROW_IDS = 1 << 18
#: Bytes of a block ahead of its packed values.
HEAD = 6


# ------------------------------------------------------------------ packing


def _put(out: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
    """Write each row of ``values``, as bytes, to ``out`` from the place given in ``at``."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(len(at), values.nbytes // max(1, len(at)))
    out[at[:, None] + np.arange(raw.shape[1])] = raw


def _get(raw: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    return raw[at[:, None] + np.arange(size)]


def pack(ids: np.ndarray) -> bytes:
    """``ids``, unsigned 32-bit numbers, in the packed form."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    grid = np.zeros(blocks * BLOCK, np.uint32)
    grid[:n] = ids
    grid[n:] = ids[-1] if n else 0
    grid = grid.reshape(blocks, BLOCK)
    low = grid.min(axis=1, initial=np.uint32(2**32 - 1))
    rest = grid - low[:, None]
    at = int(np.ceil(TYPICAL * BLOCK)) - 1
    width = np.frexp(np.partition(rest, at, axis=1)[:, at].astype(np.float64))[1].astype(np.int64)
    row, place = np.nonzero(rest.astype(np.uint64) >> width[:, None].astype(np.uint64))
    exceptions = np.bincount(row, minlength=blocks)
    packed_size = BLOCK // 8 * width
    size = HEAD + packed_size + 5 * exceptions
    start = 8 + 4 * blocks + np.cumsum(size) - size
    out = np.zeros(8 + 4 * blocks + int(size.sum()), np.uint8)
    out[:8 + 4 * blocks] = np.concatenate([[n, blocks], start]).astype("<u4").view(np.uint8)
    _put(out, start, low.astype("<u4"))
    out[start + 4], out[start + 5] = width, exceptions
    for w in np.unique(width[width > 0]).tolist():
        same = np.flatnonzero(width == w)
        bits = np.unpackbits(rest[same].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1,
                             count=w, bitorder="little")
        _put(out, start[same] + HEAD, np.packbits(bits.reshape(len(same), -1), axis=1, bitorder="little"))
    first = np.cumsum(exceptions) - exceptions
    nth = np.arange(len(row)) - first[row]
    tail = (start + HEAD + packed_size)[row]
    out[tail + nth] = place
    _put(out, tail + exceptions[row] + 4 * nth, rest[row, place].astype("<u4"))
    return out.tobytes()


def unpack(packed: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from ``first`` up to ``last`` of a packed value, reading only their blocks."""
    raw = np.frombuffer(packed, np.uint8)
    n, blocks = np.frombuffer(packed, "<u4", 2).tolist()
    last = n if last is None else min(last, n)
    if first >= last:
        return np.zeros(0, np.uint32)
    begin, end = first // BLOCK, -(-last // BLOCK)
    start = np.frombuffer(packed, "<u4", blocks, 8)[begin:end].astype(np.int64)
    width, exceptions = raw[start + 4].astype(np.int64), raw[start + 5].astype(np.int64)
    rest = np.zeros((end - begin, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        same = np.flatnonzero(width == w)
        bits = np.unpackbits(_get(raw, start[same] + HEAD, BLOCK // 8 * w), axis=1, bitorder="little")
        wide = np.zeros((len(same) * BLOCK, 32), np.uint8)
        wide[:, :w] = bits.reshape(-1, w)
        rest[same] = np.packbits(wide, axis=1, bitorder="little").view("<u4").reshape(-1, BLOCK)
    row = np.repeat(np.arange(end - begin), exceptions)
    nth = np.arange(len(row)) - (np.cumsum(exceptions) - exceptions)[row]
    tail = (start + HEAD + BLOCK // 8 * width)[row]
    values = _get(raw, tail + exceptions[row] + 4 * nth, 4)
    rest[row, raw[tail + nth]] = np.ascontiguousarray(values).view("<u4").ravel()
    low = np.ascontiguousarray(_get(raw, start, 4)).view("<u4")
    return (rest + low).ravel()[first - begin * BLOCK:last - begin * BLOCK]


# ------------------------------------------------------------------ encoding


class WordTokenizer(bpe.Tokenizer):
    """Encodes new words with the tokenizers library, many at once, and remembers them."""

    def __init__(self, spec: str):
        self.library = LibraryTokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.plain = LibraryTokenizer.from_str(self.library.to_str())
        self.plain.normalizer = normalizers.Sequence([])
        self.special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        spec = json.loads(spec)
        self.pieces = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                                         if p["type"] == "Split")).findall
        vocabulary, suffix = self.library.get_vocab(with_added_tokens=True), spec["model"]["end_of_word_suffix"]
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for name, i in vocabulary.items() if name.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        """Ids of words that are composed and in lower case already. Only characters that Python may not
        know, which are not printable, go through the library's own rules for that once more."""
        library = self.plain if text.isprintable() else self.library
        return np.array(library.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<i4")

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words as one text and cut it after each word's last piece, which its token shows."""
        words = list(words)
        pieces = np.cumsum([1 if w.isalpha() else len(self.pieces(w)) for w in words], dtype=np.int64)
        ids = self._ids(" ".join(words))
        ends = np.flatnonzero(self.ends[ids]) + 1
        if not words or len(ends) != pieces[-1]:
            self.known.update((w, self._ids(w).tobytes()) for w in words)
            return
        raw, cuts = ids.tobytes(), (4 * ends[pieces - 1]).tolist()
        self.known.update((w, raw[i:j]) for w, i, j in zip(words, [0, *cuts], cuts))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text."""
        texts = [self.words(t or "") for t in texts]
        if len(self.known) > bpe.REMEMBERED:
            self.known.clear()
        if not self.known:
            self.known.update((s, np.array([i], "<i4").tobytes()) for s, i in self.special.items())
        self.learn(set().union(*texts).difference(self.known))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, t)), "<i4") for t in texts]


@functools.lru_cache(maxsize=2)
def _tokenizer(spec: str) -> WordTokenizer:
    return WordTokenizer(spec)


# ------------------------------------------------------------------ files


def write(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id",
          text: str = "text") -> None:
    """Encode every whole text and write the ids to ``path``, a new folder, in ascending order of ``key``.

    Each document ends with ``end_id``, so NULL and empty texts have one id. NULL keys come first;
    rows with one key lie next to each other in the order of a hash of their texts. Other columns are
    not read. The order comes from range partitions, so no task sees more than its share, and a key
    that very many rows repeat is still divided by the hash.
    """
    spec = docs.sparkSession.sparkContext.broadcast(bpe._read(tokenizer_file))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    rows = (rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie")
                .select(F.spark_partition_id().alias("part"), "key", "text"))
    kind = rows.schema["key"].dataType
    schema = StructType([StructField("part", IntegerType()), StructField("first", LongType()),
                         StructField("keys", ArrayType(kind)), StructField("ends", ArrayType(LongType())),
                         StructField("ids", BinaryType())])
    end = np.array([end_id], "<i4")

    def packed(part: int, first: int, keys: list[pa.Array], texts: list[np.ndarray]) -> pa.RecordBatch:
        keys = pa.concat_arrays(keys)
        ends = pa.array(np.cumsum([len(t) + 1 for t in texts]))
        ids = np.concatenate([x for t in texts for x in (t, end)]).astype(np.uint32)
        whole = pa.array([0, len(keys)], pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([first]), pa.ListArray.from_arrays(whole, keys),
             pa.ListArray.from_arrays(whole, ends), pa.array([pack(ids)], pa.binary())], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec.value)
        first, part, waiting, keys, texts = 0, 0, 0, [], []
        for batch in bpe._sliced(batches, "text"):
            part = batch.column("part")[0].as_py()
            new = tokenizer.encode(batch.column("text").to_pylist())
            keys.append(batch.column("key"))
            texts += new
            waiting += len(new) + sum(map(len, new))
            if waiting >= ROW_IDS:
                yield packed(part, first, keys, texts)
                first, waiting, keys, texts = first + waiting, 0, [], []
        if texts:
            yield packed(part, first, keys, texts)

    rows.mapInArrow(run, schema).write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The documents of files that ``write`` made: (key, start, n_tokens, ids).

    ``start`` counts the ids of all documents before, and ``ids`` holds a document's own ids as
    little-endian unsigned 32-bit numbers.
    """
    files = spark.read.parquet(path)
    # One row per task that wrote: a bounded table.
    sizes = files.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rows = files.join(F.broadcast(offsets), "part").select(
        (F.col("before") + F.col("first")).alias("first"), "keys", "ends", "ids")
    schema = StructType([StructField("key", files.schema["keys"].dataType.elementType),
                         StructField("start", LongType()), StructField("n_tokens", LongType()),
                         StructField("ids", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ends = row.column("ends").flatten().to_numpy()
                starts = np.concatenate([[0], ends[:-1]])
                ids = unpack(row.column("ids")[0].as_py()).astype("<u4")
                own = pa.Array.from_buffers(pa.large_binary(), len(ends), [
                    None, pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [row.column("keys").flatten(), pa.array(starts + row.column("first")[0].as_py()),
                     pa.array(ends - starts), own.cast(pa.binary())], schema.names)

    return rows.mapInArrow(run, schema)
