"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words. Among all ways to repeat or thin out its
documents that meet the target, entropy balancing picks the one that changes the documents'
rates least (in relative entropy) while none exceeds a limit. Its solution tilts each
document's rate exponentially with its share of the words: rate = min(limit, exp(lambda *
size)), with one multiplier per source that solves a convex dual. Newton steps find all
multipliers at once, each step one aggregation over the corpus's (source, size) cells.

Rates then become whole copies. Per source, cells are settled from the longest documents to
the shortest, each taking over what rounding left of the words so far, so a source misses
its target by about one short document. Within a cell, the documents with the lowest hashes get
the extra copy; the hash that ends them is found by counting ever finer ranges of hashes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import stored

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 53
RANGE_BITS = 12
ALL = (1 << HASH_BITS) - 1
NEWTON_STEPS = 60


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, share: float, limit: float) -> DataFrame:
    """Add ``target`` to ``totals(source, source_size, weight)``.

    ``share`` of all words is split by weight. No source gets more than ``limit`` times its
    own words; what is above goes to the others by weight. Sources fill up in the order of
    their room per weight, so running sums over the one row per source give the final level.
    """
    room = F.col("source_size") * limit
    order = Window.orderBy(F.col("_room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = ((share * F.sum("source_size").over(every) - F.coalesce(F.sum("_room").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    filled = totals.withColumn("_room", room).withColumn("_level", level)
    open_level = F.max(F.when(F.col("_level") * F.col("weight") <= F.col("_room"),
                              F.col("_level"))).over(every)
    target = F.least("_room", F.coalesce(open_level * F.col("weight"), "_room"))
    return filled.withColumn("target", target).drop("_room", "_level")


def _multipliers(cells: DataFrame, targets: DataFrame, limit: float,
                 tolerance: float) -> DataFrame:
    """Each source's multiplier: (source, lambda, full); ``full`` sources take the limit."""
    state = stored(targets.select(
        "source", "target", (F.col("target") >= F.col("source_size") * limit).alias("full"),
        (F.col("squares") / F.greatest("source_size", F.lit(1))).alias("scale"),
        F.lit(0.0).alias("tilt"), F.lit(-1e9).alias("low"), F.lit(1e9).alias("high")), "mix")
    for _ in range(NEWTON_STEPS):
        lean = F.col("size") / F.col("scale")
        rate = F.exp(F.least(F.col("tilt") * lean, F.lit(float(np.log(limit)))))
        words = F.col("n") * F.col("size") * rate
        free = F.col("tilt") * lean < float(np.log(limit))
        open_cells = cells.where("size > 0").withColumnRenamed("source", "_source")
        sums = (open_cells.join(state.where("not full and target > 0"),
                                F.col("_source").eqNullSafe(F.col("source")))
                          .groupBy("source", "target", "full", "scale", "tilt", "low", "high")
                          .agg(F.sum(words).alias("value"),
                               F.sum(F.when(free, words * lean).otherwise(0.0)).alias("slope")))
        low = F.when(F.col("value") < F.col("target"), F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("value") > F.col("target"), F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") + (F.col("target") - F.col("value")) / F.col("slope")
        middle = (F.col("low") + F.col("high")) / 2
        inside = (F.col("slope") > 0) & (newton > F.col("low")) & (newton < F.col("high"))
        moved = stored(sums.withColumn("low", low).withColumn("high", high)
                           .withColumn("gap", F.abs(F.col("value") / F.col("target") - 1))
                           .withColumn("tilt", F.when(F.col("gap") <= tolerance, F.col("tilt"))
                                       .when(inside, newton).otherwise(middle))
                           .drop("value", "slope"), "mix")
        worst = moved.agg(F.max("gap")).first()[0]
        state = moved.drop("gap").unionByName(state.where("full or target <= 0"))
        if worst is None or worst <= tolerance:
            return state
    raise RuntimeError(f"the mix is still {worst:.2g} away from a target")


def _whole_copies(cells: pd.DataFrame, limit: float) -> pd.DataFrame:
    """Settle one source: how often each cell's documents are taken, and how many of them are
    taken once more."""
    cells = cells.sort_values("size", ascending=False)
    owed, base, more = 0.0, [], []
    for size, n, rate in zip(cells["size"], cells.n, cells.rate):
        owed += n * size * rate
        wanted = min(max(owed / size if size else n, 0.0), n * limit)
        times = min(int(wanted // n), int(limit))
        extra = round(wanted - times * n) if times < limit else 0
        owed -= size * (times * n + extra)
        base.append(times)
        more.append(extra)
    return pd.DataFrame({"source": cells.source, "size": cells["size"], "n": cells.n, "base": base,
                         "extra": more})


def _cuts(places: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``cut`` to ``plan(source, size, n, extra, ...)``: the hash up to which ``places(source,
    size, _place)`` has ``extra`` rows of the cell.

    Each pass counts the rows of every open cell in ranges of hashes and goes on within the range
    where the cut lies. Rows with equal hashes stay together.
    """
    cell = ["_source", "_size"]
    waiting = plan.where("extra > 0 and extra < n").select(
        F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("extra").alias("rank"),
        F.lit(0).cast("long").alias("range"))
    found, above = None, HASH_BITS
    while above and not waiting.isEmpty():
        shift = max(0, above - RANGE_BITS)
        inside = (F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
                  & (F.shiftright("_place", above) == F.col("range")))
        counted = (places.join(waiting, inside).groupBy(*cell, "rank", F.shiftright("_place", shift).alias("range"))
                         .agg(F.count("*").alias("here"), F.min("_place").alias("low"),
                              F.max("_place").alias("high")))
        upto = F.sum("here").over(Window.partitionBy(*cell).orderBy("range"))
        hit = stored(counted.withColumn("upto", upto).where("upto >= rank and upto - here < rank"), "mix")
        nearest = F.when(F.col("upto") - F.col("rank") <= F.col("rank") - F.col("upto") + F.col("here"),
                         F.col("high")).otherwise(F.col("low") - 1)
        done = hit.where("upto = rank or low = high").select(*cell, nearest.alias("cut"))
        found = done if found is None else found.unionByName(done)
        waiting = hit.where("upto > rank and low < high").select(
            *cell, (F.col("rank") - F.col("upto") + F.col("here")).alias("rank"), "range")
        above = shift
    edge = F.when(F.col("extra") == 0, F.lit(-1)).otherwise(F.lit(ALL)).cast("long")
    if found is None:
        return plan.withColumn("cut", edge)
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    return (plan.join(found.withColumnRenamed("cut", "_cut"), same, "left")
                .withColumn("cut", F.coalesce("_cut", edge)).drop(*cell, "_cut"))


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, limit: int = 2,
        tolerance: float = 1e-6) -> DataFrame:
    """Decide how often to take each document of ``docs(doc_id, text, source, ...)``.

    ``weights(source, weight)`` has one row per source, NULL being a source like any other;
    sources without a positive weight are left out of the mix. ``share`` of all words is the
    size of the mix and no document is taken more than ``limit`` times. Returns the documents
    with ``size`` (words), ``source_size``, ``target`` (words for the source) and ``copies``,
    replacing columns of these names. NULL and empty texts have size 0 and are taken once.
    Rows that repeat an id and text are decided alike. The same input gives the same mix.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    place = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(ALL))
    sized = docs.withColumn("size", word_count(F.col("text"))).withColumn("_place", place)
    places = stored(sized.select("source", "size", "_place"), "mix")
    cells = stored(places.groupBy("source", "size").agg(F.count("*").alias("n")), "mix")
    weights = weights.where("weight > 0").select(F.col("source").alias("_source"), "weight")
    words = F.col("n") * F.col("size")
    totals = (cells.groupBy("source").agg(F.sum(words).alias("source_size"),
                                          F.sum(words * F.col("size").cast("double")).alias("squares"))
                   .join(weights, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    targets = stored(source_targets(totals, share, limit), "mix")
    tilts = _multipliers(cells, targets, limit, tolerance).select(
        F.col("source").alias("_source"), "full", "scale", "tilt", "target")
    rate = (F.when(F.col("size") == 0, F.lit(1.0)).when(F.col("full"), F.lit(float(limit)))
             .when(F.col("target") <= 0, F.lit(0.0))
             .otherwise(F.exp(F.least(F.col("tilt") * F.col("size") / F.col("scale"),
                                      F.lit(float(np.log(limit)))))))
    rated = (cells.join(tilts, F.col("source").eqNullSafe(F.col("_source")))
                  .select("source", "size", "n", rate.alias("rate")))
    plan = stored(rated.groupBy("source").applyInPandas(
        lambda cells: _whole_copies(cells, limit), "source string, size long, n long, base int, extra long"), "mix")
    plan = _cuts(places, plan).drop("n", "extra")
    plan = plan.join(targets.select(F.col("source").alias("_source"), "source_size", "target"),
                     F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    plan = stored(plan, "mix").withColumnsRenamed(
        {"source": "_source", "size": "_size", "base": "_base", "cut": "_cut"})
    chosen = sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))
                        & (F.col("size") == F.col("_size")))
    copies = F.col("_base") + (F.col("_place") <= F.col("_cut")).cast("int")
    return chosen.select(*docs.columns, "size", "source_size", "target", copies.alias("copies"))


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """(source, weight) with the weights dealt to the sources in turn, by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.element_at(F.array(*map(F.lit, map(float, cycle))), (place % len(cycle) + 1).cast("int"))
    return docs.select("source").distinct().withColumn("weight", dealt)


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as its ``copies`` says."""
    times = F.explode(F.expr("sequence(1, copies)"))
    return mixed.where("copies > 0").select("*", times.alias("_copy")).drop("_copy")
