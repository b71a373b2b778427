"""Exact top-k vectors by inner product, searched best first in M-trees.

Vectors are scaled to whole numbers, so scores are exact and ties well defined. One more
coordinate gives all vectors of a shard the same length, which turns the largest inner product
into the smallest distance and lets a metric tree answer the search.

Each shard of the vectors becomes one M-tree: nodes are pages of entries around a routing
vector, and every entry stores its distance to that vector and, for inner entries, the radius
that covers all below it. A search opens nodes by their least possible distance, stops when no
node can still matter, and by the triangle inequality leaves out entries without computing their
distance. Queries search in blocks, so reading a page is one matrix product. Trees and blocks have
a bounded size and meet in one task each; equal vectors are stored once with only the ids that can
appear in a result.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import stored

SHARD = 8192
QUERIES = 1024
PAGE = 512
FANOUT = 16
#: Slack for rounding in distances; scores themselves are exact.
SLACK = 1e-6
NOTHING = np.iinfo(np.int64).min // 2


class MTree:
    """An M-tree over distinct vectors ``points`` (rows), each with the smallest id it stands for."""

    def __init__(self, points: np.ndarray, first_id: np.ndarray):
        self.points = points.astype(np.float64)
        self.by_rank = np.argsort(first_id, kind="stable")
        self.rank = np.argsort(self.by_rank)
        norms = (self.points ** 2).sum(axis=1)
        self.square = float(norms.max())
        self.lift = np.sqrt(self.square - norms)
        self.pages: list[tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray | None]] = []
        self.top = self._most_central(np.arange(len(points)))
        self.root = self._build(np.arange(len(points)), self.top)

    def _apart(self, router: int, members: np.ndarray) -> np.ndarray:
        product = (self.points[members] @ self.points[router]
                   + self.lift[members] * self.lift[router])
        return np.sqrt(np.maximum(2 * (self.square - product), 0))

    def _most_central(self, members: np.ndarray) -> int:
        middle = self.points[members].mean(axis=0)
        return int(members[np.argmax(self.points[members] @ middle - (self.points[members] ** 2).sum(axis=1) / 2)])

    def _build(self, members: np.ndarray, router: int) -> int:
        """Store a page for ``members`` and everything below it; returns the page's number."""
        if len(members) <= PAGE:
            self.pages.append((members, self._apart(router, members), None, None))
            return len(self.pages) - 1
        # Routing vectors far from each other, then every member to its nearest one.
        routers = [int(members[np.argmax(self._apart(router, members))])]
        near = self._apart(routers[0], members)
        owner = np.zeros(len(members), np.int64)
        while len(routers) < FANOUT:
            routers.append(int(members[np.argmax(near)]))
            apart = self._apart(routers[-1], members)
            closer = apart < near
            near[closer], owner[closer] = apart[closer], len(routers) - 1
        if np.bincount(owner).max() == len(members):
            owner = np.arange(len(members)) % FANOUT
        groups = [members[owner == i] for i in range(len(routers))]
        groups = [g for g in groups if len(g)]
        inner = np.array([self._most_central(g) for g in groups])
        radius = np.array([self._apart(r, g).max() for r, g in zip(inner, groups)])
        below = np.array([self._build(g, r) for r, g in zip(inner, groups)])
        self.pages.append((inner, self._apart(router, inner), radius, below))
        return len(self.pages) - 1

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best points of each query (rows) by (inner product, smaller id), best first, and
        their products. Places for which there are no points hold -1.

        Queries walk the tree together. A page is opened in the order of its least distance to any of
        them, and read only for those that it can still matter to.
        """
        n, size = len(self.points), (queries ** 2).sum(axis=1) + self.square
        # Products and ranks in one number: the larger, the better.
        best = np.full((len(queries), k), NOTHING)
        worst = np.full(len(queries), np.inf)
        to_top = np.sqrt(np.maximum(size - 2 * (queries @ self.points[self.top]), 0))
        queue, pushed = [(0.0, 0, self.root, np.arange(len(queries)), np.zeros(len(queries)), to_top)], 0
        while queue:
            _, _, page, asking, bound, to_router = heapq.heappop(queue)
            keep = bound <= worst[asking]
            asking, bound, to_router = asking[keep], bound[keep], to_router[keep]
            members, to_parent, radius, below = self.pages[page]
            least = np.abs(to_router[:, None] - to_parent) - (0 if radius is None else radius)
            open_ = np.flatnonzero((least <= worst[asking, None]).any(axis=0))
            if not len(open_):
                continue
            product = queries[asking] @ self.points[members[open_]].T
            if below is not None:
                apart = np.sqrt(np.maximum(size[asking, None] - 2 * product, 0))
                bounds = np.maximum(apart - radius[open_], bound[:, None])
                for i, node in enumerate(below[open_].tolist()):
                    pushed += 1
                    heapq.heappush(queue, (float(bounds[:, i].min()), pushed, node, asking, bounds[:, i], apart[:, i]))
                continue
            found = product.astype(np.int64) * n + (n - 1 - self.rank[members[open_]])
            found = np.concatenate([best[asking], found], axis=1)
            best[asking] = found = np.partition(found, found.shape[1] - k, axis=1)[:, -k:]
            last = found[:, 0]
            limit = np.sqrt(np.maximum(size[asking] - 2.0 * (last // n), 0)) + SLACK * np.sqrt(size[asking]) + SLACK
            worst[asking] = np.where(last == NOTHING, np.inf, limit)
        best = -np.sort(-best[:, ::-1], axis=1)
        points = np.where(best == NOTHING, -1, self.by_rank[n - 1 - best % n])
        return points, best // n


def whole_vectors(vectors: DataFrame, scale: int = 64, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """(id, vector) with components floor(scale * x); vectors that are NULL, empty or hold a NULL
    or non-finite component are left out."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector_col, lambda x: F.floor(scale * x.cast("double")).cast("long"))
    return (vectors.where((F.size(vector_col) > 0) & finite)
                   .select(F.col(id_col).alias("id"), scaled.alias("vector")))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, shard: int = SHARD) -> DataFrame:
    """The ``k`` largest inner products of each query with every other vector.

    ``queries`` and ``vectors`` are (id, vector) as from ``whole_vectors``. A vector never answers
    the query of its own id; ties go to the smaller id, and fewer rows come back where there are
    fewer vectors. Only vectors as long as the query are compared. Rows with a NULL id take no
    part, and a repeated id with the same vector counts once. Returns (query_id, rank, id, score).
    """
    wide = Window.partitionBy("vector").orderBy("id")
    distinct = (vectors.where("id is not null").distinct()
                       .withColumn("_n", F.row_number().over(wide)).where(F.col("_n") <= k + 1)
                       .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    distinct = stored(distinct.withColumn("length", F.size("vector")), "vectors")
    sizes = {r.length: -(-r["count"] // shard) for r in distinct.groupBy("length").count().collect()}
    if not sizes:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    parts = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("length"))
    place = F.pmod(F.xxhash64("vector"), parts).cast("int").alias("part")

    def plant(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("ids", key=lambda ids: ids.str[0])
        tree = MTree(np.stack(group.vector.to_list()), group.ids.str[0].to_numpy())
        return pd.DataFrame({"length": [key[0]], "part": [key[1]],
                             "tree": [pickle.dumps((tree, group.ids.to_list()))]})

    trees = (distinct.select("length", place, "vector", "ids").groupBy("length", "part")
                     .applyInPandas(plant, "length int, part int, tree binary"))
    asked = queries.where("id is not null").distinct().withColumn("length", F.size("vector"))
    blocks = F.greatest(F.lit(1), F.ceil(F.lit(asked.count() / QUERIES))).cast("int")
    asked = (asked.groupBy("length", F.pmod(F.xxhash64("id"), blocks).alias("block"))
                  .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
                  .where(F.col("length").isin(list(sizes)))
                  .withColumn("part", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int")))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for packed, block in zip(batch.tree, batch.queries):
                tree, ids = pickle.loads(packed)
                best, scores = tree.search(np.array([q["vector"] for q in block], np.float64), k + 1)
                found = [(query["id"], i, score) for query, points, own in zip(block, best.tolist(), scores.tolist())
                         for point, score in zip(points, own) if point >= 0 for i in ids[point] if i != query["id"]]
                yield pd.DataFrame(found, columns=["query_id", "id", "score"])

    pairs = (asked.join(trees, ["length", "part"]).select("tree", "queries")
                  .mapInPandas(search, "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "id", "score"))
