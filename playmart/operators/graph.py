"""Iterative graph algorithms as DataFrame joins and aggregations.

Each iteration is one join of the edge list with the current node values and one
aggregation per destination (combined per task before the shuffle, so a node with a
huge degree is not a hot spot). Its result is stored, so long runs neither grow their
plans nor depend on old shuffle files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.keys import assign_ids
from playmart.session import stored


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-9, max_iter: int = 150) -> DataFrame:
    """PageRank of ``nodes(node)`` over weighted ``edges(src, dst, w)``.

    rank(v) = (1 - d)/N + d * (sum over u->v of rank(u) w(u,v)/W(u) + D/N), where W(u) is
    u's total outgoing weight and D the rank held by nodes without outgoing edges.
    Iterates until the L1 change is below ``tol``. Returns (node, rank).
    """
    ids = stored(assign_ids(nodes.select("node"), "id"), "nodes")
    n = ids.count()
    if n == 0:
        return ids.select("node", F.lit(0.0).alias("rank"))
    edges = stored(edges.select("src", "dst", "w"), "edges")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    shares = (edges.join(out_w, "src").join(ids.toDF("a", "src"), "src").join(ids.toDF("b", "dst"), "dst")
                   .select("a", "b", (F.col("w") / F.col("_W")).alias("p"),
                           F.lit(None).cast("boolean").alias("ends")))
    # One more row for each node hands its rank to itself, for nodes that no edge leads to.
    own = ids.join(out_w, F.col("node") == F.col("src"), "left").select(
        F.col("id").alias("a"), F.col("id").alias("b"), F.lit(0.0).alias("p"), F.col("_W").isNull().alias("ends"))
    steps = stored(shares.unionByName(own), "steps")
    ranks = stored(ids.select("id", F.lit(1.0 / n).alias("rank")), "ranks")
    dangling = steps.where("ends").count() / n
    for _ in range(max_iter):
        base = (1.0 - damping) / n + damping * dangling / n
        # Stored ranks have a known size, so Spark sends small ones to the edges, which then stay in place.
        new = stored(steps.join(ranks.select(F.col("id").alias("a"), F.col("rank").alias("_old")), "a")
                          .groupBy(F.col("b").alias("id"))
                          .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("_old") * F.col("p"))).alias("rank"),
                               F.max(F.when(F.col("ends").isNotNull(), F.col("_old"))).alias("old"),
                               F.max("ends").alias("ends")), "ranks")
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                        F.coalesce(F.sum(F.when(F.col("ends"), F.col("rank"))), F.lit(0.0)).alias("dangling")).first()
        ranks, dangling = new, stats["dangling"]
        if stats["delta"] < tol:
            return ids.join(ranks, "id").select("node", "rank")
    raise RuntimeError(f"ranks still change by {stats['delta']:.2g} after {max_iter} rounds")


def linked_groups(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph in a logarithmic number of rounds.

    ``edges(a, b)`` links nodes of one ordered type. Each round rewires every node's larger
    neighbours to its smallest one, then its smaller neighbours likewise, so that trees
    flatten towards stars whatever the graph's diameter. Minima are combined per task
    before the shuffle, and the joins are plain equi-joins that adaptive execution splits
    at hubs. NULL ends and self links are ignored. Returns (node, component) for every
    linked node, component being the smallest node it can reach.
    """
    def towards_minimum(links: DataFrame, smaller_only: bool) -> DataFrame:
        seen = links if smaller_only else links.union(links.select("b", "a"))
        lowest = seen.groupBy("a").agg(F.min("b").alias("_low"))
        lowest = lowest.select("a", F.least("a", "_low").alias("_low"))
        moved = seen.join(lowest, "a")
        if smaller_only:
            ends = F.explode(F.array("a", "b"))
        else:
            moved, ends = moved.where("b > a"), F.col("b")
        return (moved.select(ends.alias("a"), F.col("_low").alias("b"))
                     .where("a <> b").distinct())

    def mark(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                          .first())

    links = stored(edges.where("a <> b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before = mark(links)
    while True:
        wide = stored(towards_minimum(links, smaller_only=False), "links")
        links = stored(towards_minimum(wide, smaller_only=True), "links")
        after = mark(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                 .union(roots.select("node", F.col("node").alias("component"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """Groups of left nodes that share right nodes, directly or through others.

    ``edges(left, right)``; every left node is linked to the smallest one at each of its right
    nodes, which keeps the groups and needs no pairs. Returns (left, component), component
    being the smallest left node reachable.
    """
    links = edges.select("left", "right").distinct()
    first = links.groupBy("right").agg(F.min("left").alias("b"))
    groups = linked_groups(links.join(first, "right").select(F.col("left").alias("a"), "b"))
    return (edges.select("left").distinct()
                 .join(groups.withColumnRenamed("node", "left"), "left", "left")
                 .select("left", F.coalesce("component", "left").alias("component")))
