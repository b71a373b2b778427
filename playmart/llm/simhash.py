"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Every document gets a 64-bit fingerprint of its word shingles. Two fingerprints that
differ in at most ``radius`` bits link their documents; linked documents form groups.

Finding the links: with the 64 bits cut into ``radius + 1`` blocks, two fingerprints
within the radius agree on at least one whole block. So fingerprints are sharded by each
block's value, each shard is indexed as a BK-tree (children keyed by their Hamming distance
to the parent), and a search follows only edges within the radius of the distance at hand.
A shard with many members is cut into chunks of bounded size; each chunk's tree is sent to
the tasks that hold the shard's other chunks, so no task holds an unbounded shard. Tasks
return a spanning forest of what they linked, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.graph import linked_groups
from playmart.session import stored

BITS = 64
CHUNK = 1024
PAIRS_AT_ONCE = 1 << 21
HASH_SEED = 42


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of one text as a signed 64-bit number; 0 when it has no words.

    Only A-Z are lower-cased; words are runs of anything but ASCII white space. A bit is set
    when more than half of the shingles' hashes have it, repeated shingles counting again.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.array([digest(line[i:j], HASH_SEED) for i, j in spans], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text, shingle: int = 3):
    """``text_fingerprint`` as a column."""
    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return of_batch(text)


class BKForest:
    """One BK-tree per shard, built and searched level by level over whole arrays."""

    def __init__(self, shard: np.ndarray, value: np.ndarray):
        self.value = value
        n = len(value)
        code = np.full(n, -1, np.int64)
        rest = np.arange(n)
        group = shard.astype(np.int64)
        self.shards, self.roots = np.unique(shard, return_index=True)
        while len(rest):
            _, first, of = np.unique(group, return_index=True, return_inverse=True)
            parent = rest[first][of]
            keep = parent != rest
            rest, parent = rest[keep], parent[keep]
            group = parent * (BITS + 1) + np.bitwise_count(value[rest] ^ value[parent])
            code[rest] = group  # the last write is the edge to the item's own parent
        child = np.flatnonzero(code >= 0)
        child = child[np.argsort(code[child], kind="stable")]
        self.edge, self.child = code[child], child

    def search(self, shard: np.ndarray, value: np.ndarray, radius: int) -> Iterator[tuple]:
        """Arrays (query, member) of pairs within ``radius`` in the query's shard."""
        query = np.arange(len(value))
        node = self.roots[np.searchsorted(self.shards, shard)]
        while len(query):
            apart = np.bitwise_count(value[query] ^ self.value[node]).astype(np.int64)
            near = apart <= radius
            yield query[near], node[near]
            low = node * (BITS + 1) + np.maximum(apart - radius, 0)
            high = node * (BITS + 1) + np.minimum(apart + radius, BITS)
            i = np.searchsorted(self.edge, low, "left")
            count = np.searchsorted(self.edge, high, "right") - i
            query = np.repeat(query, count)
            step = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
            node = self.child[np.repeat(i, count) + step]


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked items of ``label`` their smallest label, in place."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = label[label]
            if (up == label).all():
                break
            label[:] = up


def _forest_links(sides: list[tuple[np.ndarray, np.ndarray]], radius: int) -> pd.DataFrame:
    """Links, as a spanning forest, between the two chunks of each (tree, queries) pair."""
    tree = np.concatenate([t for t, _ in sides])
    asked = np.concatenate([q for _, q in sides])
    tree_shard = np.repeat(np.arange(len(sides)), [len(t) for t, _ in sides])
    asked_shard = np.repeat(np.arange(len(sides)), [len(q) for _, q in sides])
    forest = BKForest(tree_shard, tree.view(np.uint64))
    label = np.arange(len(tree) + len(asked))
    largest = max(len(t) for t, _ in sides)
    step = max(1, PAIRS_AT_ONCE // largest)
    for i in range(0, len(asked), step):
        part = slice(i, i + step)
        for query, node in forest.search(asked_shard[part], asked[part].view(np.uint64), radius):
            _merge(label, query + i + len(tree), node)
    value = np.concatenate([tree, asked])
    links = pd.DataFrame({"a": value, "b": value[label]})
    return links[links.a != links.b].drop_duplicates()


def fingerprint_groups(values: DataFrame, radius: int = 3, chunk: int = CHUNK) -> DataFrame:
    """Group the distinct, non-NULL ``fingerprint`` values of a DataFrame.

    Returns (node, component) for every fingerprint within ``radius`` bits of another.
    """
    edges = [round(i * BITS / (radius + 1)) for i in range(radius + 2)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    shards = F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(signed)])).alias("s")
    keyed = values.select("fingerprint", shards).select("fingerprint", "s.*")
    shared = (keyed.groupBy("block", "bits").agg(F.count("*").alias("n")).where("n > 1")
                   .select("block", "bits", F.ceil(F.col("n") / chunk).cast("int").alias("parts")))
    chunks = (keyed.join(shared, ["block", "bits"])
                   .groupBy("block", "bits", "parts",
                            F.expr("pmod(xxhash64(fingerprint), parts)").alias("part"))
                   .agg(F.collect_list("fingerprint").alias("members")))
    other = F.explode(F.expr("sequence(0, parts - 1)")).alias("other")
    sides = (chunks.select("*", other)
                   .groupBy("block", "bits", F.least("part", "other").alias("low"),
                            F.greatest("part", "other").alias("high"))
                   .agg(F.collect_list("members").alias("sides")).select("sides"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            waiting, size = [], 0
            for pair in batch.sides:
                waiting.append((np.asarray(pair[0]), np.asarray(pair[-1])))
                size += len(pair[0])
                if size >= 1 << 16:
                    yield _forest_links(waiting, radius)
                    waiting, size = [], 0
            if waiting:
                yield _forest_links(waiting, radius)

    return linked_groups(sides.mapInPandas(link, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, transitively.

    Returns one row per input row: (doc_id, text_key, fingerprint, component_id,
    component_key). ``component_id`` is the smallest id of the group, the document itself
    included. ``text_key`` is a hash of the text; (component_id, component_key) names exactly
    one distinct document of each group, also when ids are NULL or repeat. NULL and empty
    texts have fingerprint 0 and group like any other. A NULL id never wins over another; a
    group of NULL ids alone has a NULL component_id. An empty input gives no rows, and other
    columns of the input are ignored.
    """
    marked = stored(docs.select(F.col(id_col).alias("doc_id"),
                                F.xxhash64(F.col(text_col)).alias("text_key"),
                                fingerprint(F.col(text_col), shingle).alias("fingerprint")),
                    "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    values = stored(marked.groupBy("fingerprint").agg(first.alias("first")), "fingerprints")
    groups = stored(fingerprint_groups(values, radius), "groups")
    named = (values.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                   .select("fingerprint", "first",
                           F.coalesce("component", "fingerprint").alias("component")))
    heads = named.groupBy("component").agg(F.min("first").alias("head"))
    heads = stored(named.join(heads, "component").select("fingerprint", "head"), "groups")
    return marked.join(heads, "fingerprint").select(
        "doc_id", "text_key", "fingerprint", F.col("head.doc_id").alias("component_id"),
        F.col("head.text_key").alias("component_key"))


def keep_one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs(doc_id, text, ...)`` with one document of each near-duplicate group.

    The document with the smallest id stays, whole and with all its columns; of rows that
    repeat its id and text, one stays.
    """
    keys = near_duplicates(docs, shingle, radius)
    heads = keys.select(F.col("component_id").alias("_id"),
                        F.col("component_key").alias("_key")).distinct()
    key = F.xxhash64(docs["text"])
    kept = docs.withColumn("_text_key", key).join(
        heads, F.col("doc_id").eqNullSafe(heads["_id"]) & (F.col("_text_key") == heads["_key"]),
        "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")
