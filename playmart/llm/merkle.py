"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each row.

Rows are the leaves of one binary tree per group (say, language), in key order; the groups' roots are the
leaves of a last tree. While a tree has several nodes, every two neighbours become the digest of
their digests, and a node left over becomes the digest of its own.

Trees are stored as aligned subtrees of up to 2^12 leaves, one row each, whose roots are the leaves
of the next subtrees up. Inside a row the nodes lie in van Emde Boas order: the tree is split at half
its height, the upper half stored first and then each lower subtree, and all of these in the same way.
So the nodes on a path from leaf to root lie close together for any size of memory page, and a
node's address follows from arithmetic alone, both when the tree is built and when a leaf's
siblings are looked up.

Spark orders the leaves by range partitions and hands each subtree to a task; a subtree's size is
fixed, so a group with most of the rows only has more of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from playmart.operators.keys import assign_ids
from playmart.session import stored

#: Levels below the root of a stored subtree.
HEIGHT = 12
#: A row's proof: for each level, the digests that stand before and after its own.
PROOF = ArrayType(StructType().add("before", StringType()).add("after", StringType()))


# ------------------------------------------------------------------ digests and addresses


def row_digest(columns: Sequence[str]) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and the value, or "-" for NULL."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, at: F.sha2(F.concat(at["before"], own, at["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf up."""
    return F.array_join(F.transform(proof, lambda at: F.concat(at["before"], at["after"])), "")


def address(depth: int, places: np.ndarray, levels: int) -> np.ndarray:
    """Van Emde Boas addresses of the nodes ``places`` at ``depth`` in a tree of ``levels`` levels."""
    at = np.zeros(len(places), np.int64)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        depth, levels = depth - upper, levels - upper
        at += (1 << upper) - 1 + (places >> depth) * ((1 << levels) - 1)
        places = places & ((1 << depth) - 1)
    return at


def subtree(leaves: list[str], height: int) -> bytes:
    """All nodes above and with up to 2^height leaves, given as hex digests; absent nodes are zero."""
    nodes = np.zeros((2 ** (height + 1) - 1, 32), np.uint8)
    for depth in range(height, -1, -1):
        at = address(depth, np.arange(len(leaves)), height + 1)
        nodes[at] = np.frombuffer(bytes.fromhex("".join(leaves)), np.uint8).reshape(-1, 32)
        if depth:
            leaves = [sha256("".join(leaves[i:i + 2]).encode()).hexdigest() for i in range(0, len(leaves), 2)]
    return nodes.tobytes()


def _proofs(nodes: bytes, places: np.ndarray, leaves: int, height: int, above: list[dict]) -> pa.Array:
    """Proofs of the leaves ``places`` of a subtree, continued by what its root's own proof says."""
    levels = height + len(above)
    texts = np.frombuffer((nodes.hex() + "".join(at["before"] + at["after"] for at in above)).encode(), "S64")
    wanted = np.zeros((len(places), levels), np.int64)
    before, after = np.zeros(wanted.shape, bool), np.zeros(wanted.shape, bool)
    for level in range(height):
        other = places >> level ^ 1
        before[:, level] = other & 1 == 0
        after[:, level] = (other & 1 == 1) & (other < -(-leaves >> level))
        wanted[:, level] = address(height - level, np.minimum(other, (1 << height - level) - 1), height + 1)
    at = 2 ** (height + 1) - 1
    for level, step in enumerate(above, height):
        before[:, level], after[:, level] = bool(step["before"]), bool(step["after"])
        wanted[:, level] = min(at, len(texts) - 1)
        at += bool(step["before"] or step["after"])

    def column(shown: np.ndarray) -> pa.Array:
        ends = np.concatenate([[0], 64 * np.cumsum(shown.ravel())]).astype(np.int32)
        return pa.StringArray.from_buffers(shown.size, pa.py_buffer(ends), pa.py_buffer(texts[wanted[shown]]))

    steps = pa.StructArray.from_arrays([column(before), column(after)], ["before", "after"])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1) * levels, pa.int32()), steps)


# ------------------------------------------------------------------ trees in Spark


def _subtrees(leaves: DataFrame, height: int) -> DataFrame:
    """Stored subtrees (tree, place, size, nodes) over leaves (tree, place, size, digest), where
    ``size`` counts the tree's nodes on that level."""
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        size = rows["size"][0].as_py()
        nodes = subtree(rows["digest"].to_pylist(), min(height, (size - 1).bit_length()))
        return pa.table({"tree": rows["tree"][:1], "place": [rows["place"][0].as_py() >> height],
                         "size": [-(-size >> height)], "nodes": [nodes]})

    return stored(leaves.select("tree", "place", "size", "digest")
                        .groupBy("tree", F.shiftright("place", height).alias("subtree"))
                        .applyInArrow(build, "tree long, place long, size long, nodes binary"), "subtrees")


def _root(nodes: str = "nodes") -> Column:
    return F.lower(F.hex(F.substring(nodes, 1, 32)))


def _climbed(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Subtrees over ``leaves``, over their roots, and so on until each tree has one."""
    levels = [_subtrees(leaves, height)]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        levels.append(_subtrees(levels[-1].withColumn("digest", _root()), height))
    return levels


def _proven(leaves: DataFrame, subtrees: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``leaves`` with their proofs. ``above`` has the proofs of the subtrees' roots: (tree, place, proof)."""
    tops = subtrees.select("tree", "place", "nodes").join(above.select("tree", "place", "proof"), ["tree", "place"])
    schema = StructType([*leaves.schema.fields, StructField("proof", PROOF)])

    def look_up(rows: pa.Table, top: pa.Table) -> pa.Table:
        size, places = rows["size"][0].as_py(), rows["place"].to_numpy()
        proofs = _proofs(top["nodes"][0].as_py(), places & (1 << height) - 1, rows.num_rows,
                         min(height, (size - 1).bit_length()), top["proof"][0].as_py())
        return rows.append_column("proof", proofs)

    own = leaves.groupBy("tree", F.shiftright("place", height).alias("subtree"))
    return own.cogroup(tops.groupBy("tree", F.col("place").alias("subtree"))).applyInArrow(look_up, schema)


def _all_proven(leaves: DataFrame, levels: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """Proofs from the top of ``levels`` down to ``leaves``."""
    for below, subtrees in zip([*levels[-2::-1], leaves], levels[::-1]):
        if below is not leaves:
            below = below.drop("nodes")
        above = _proven(below, subtrees, above, height)
    return above


@dataclass(frozen=True)
class Manifest:
    """A stored manifest: the leaves (tree, place, size, group, key, digest and what came with them),
    the subtrees of each level, and the same of the tree over the groups."""

    leaves: DataFrame
    levels: list[DataFrame]
    groups: DataFrame
    group_levels: list[DataFrame]
    height: int

    def root(self) -> DataFrame:
        """One row with the digest of the whole dataset; none if it is empty."""
        return self.group_levels[-1].select(_root().alias("root"))

    def proofs(self) -> DataFrame:
        """Each leaf with its group's root and its proof up to the root of all."""
        start = self.group_levels[-1].select("tree", "place", F.array().cast(PROOF).alias("proof"))
        groups = _all_proven(self.groups, self.group_levels, start, self.height)
        groups = stored(groups.select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("place"), "proof",
                                      F.col("digest").alias("subroot")), "group-proofs")
        proven = _all_proven(self.leaves, self.levels, groups, self.height)
        return proven.join(groups.select("tree", "subroot"), "tree").drop("tree", "place", "size")


def build(leaves: DataFrame, height: int = HEIGHT) -> Manifest:
    """The manifest of ``leaves(group, key, digest, ...)``, hex digests of rows as ``row_digest`` gives.

    Groups and keys ascend, NULL first and texts by their bytes; rows with one key follow their digests.
    Stored subtrees have ``height`` levels below their roots. Other columns stay with their leaf. An empty table has no subtrees and no root.
    """
    leaves = stored(leaves, "leaves")
    order = ["group", "key", "digest"]
    ranked = stored(assign_ids(leaves, "id", order_by=order, range_by=order), "ranked-leaves")
    sizes = stored(ranked.groupBy("group").agg(F.min("id").alias("tree"), F.count("*").alias("size")), "trees")
    leaves = ranked.join(sizes.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group")))
    leaves = leaves.select("tree", (F.col("id") - F.col("tree")).alias("place"), "size",
                           *[c for c in ranked.columns if c != "id"])
    levels = _climbed(leaves, height)
    roots = assign_ids(levels[-1].select(F.col("tree").alias("id"), _root().alias("digest")), "place", order_by=["id"])
    groups = stored(roots.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(sizes.count()).cast("long")
                                 .alias("size"), "id", "digest"), "groups")
    return Manifest(leaves, levels, groups, _climbed(groups, height), height)
