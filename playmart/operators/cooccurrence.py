"""Exact co-occurrence counts of items.

Items are numbered by how many entities hold them. Each entity hands every item of its own, with
the more frequent ones that it also holds, to the task that counts the pairs of that item. Frequent
items thus have short lists, and no pair is shuffled as a row of its own.

The few entities with the most items would have most of the pairs: one that holds everything has
them all. Their pairs are never built. There are fewer of them than ``min_count``, so that every
wanted pair is also held by another entity, and two items only need to say which of them hold both.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.keys import assign_ids
from playmart.session import stored

# At most so many entities are set apart, one bit for each.
APART_BITS = 8


def co_occurrence(pairs: DataFrame, entity: str, item: str, min_count: int = 1,
                  item_block: int = 512, entity_block: int = 2048) -> DataFrame:
    """Item pairs (item_a < item_b) held together by at least ``min_count`` entities.

    ``pairs`` has an ``entity`` and an ``item`` column; repeats are ignored.
    Returns (item_a, item_b, n) with n the number of distinct entities holding both.
    A list handed over has at most ``item_block`` items, and a task counts about as many pairs as
    ``entity_block`` entities have.
    """
    links = stored(pairs.select(F.col(entity).alias("e"), F.col(item).alias("item")).where(
        F.col("e").isNotNull() & F.col("item").isNotNull()).distinct(), "links")
    most = links.groupBy("e").count().orderBy(F.desc("count"), "e").limit(min(min_count - 1, APART_BITS))
    apart = [row.e for row in most.collect()]
    bit = F.coalesce(*[F.when(F.col("e") == e, 1 << i) for i, e in enumerate(apart)], F.lit(0))
    held = links.groupBy("item").agg(F.count("*").alias("n"), F.sum(bit).alias("apart")).where(
        F.col("n") >= min_count)
    items = stored(assign_ids(held, "number", order_by=["n", "item"], range_by=["n", "item"]).select(
        "item", (F.col("number") * (1 << APART_BITS) + F.col("apart")).alias("code")), "items")
    own = (links.where(~F.col("e").isin(apart)).join(items, "item")
                .groupBy("e").agg(F.sort_array(F.collect_list("code")).alias("codes")))
    lists = (own.select("codes", F.posexplode("codes").alias("at", "a"))
                .where(F.col("at") + 2 <= F.size("codes"))
                .withColumn("start", F.explode(F.sequence(F.col("at") + 2, F.size("codes"), F.lit(item_block))))
                .select("a", F.slice("codes", F.col("start"), item_block).alias("others")))
    tasks = math.ceil(links.agg(F.approx_count_distinct("e")).first()[0] / entity_block) or 1
    both_apart = F.bit_count(F.col("a").bitwiseAND(F.col("b")).bitwiseAND(F.lit((1 << APART_BITS) - 1)))
    totals = (lists.repartition(tasks, "a").select("a", F.explode("others").alias("b"))
                   .groupBy("a", "b").agg(F.count("*").alias("n"))
                   .select("a", "b", (F.col("n") + both_apart).alias("n")).where(F.col("n") >= min_count))
    first = items.select(F.col("code").alias("a"), F.col("item").alias("_a"))
    second = items.select(F.col("code").alias("b"), F.col("item").alias("_b"))
    return totals.join(first, "a").join(second, "b").select(
        F.least("_a", "_b").alias("item_a"), F.greatest("_a", "_b").alias("item_b"), "n")
