"""Mixing of sources to target shares by fitting a word budget.

Sources, ordered by name with null last, get the given weights in turn and
share a total of as many words as all documents have.  No document is taken
more than ``max_repeats`` times, so a source's target stops at that multiple of
its size and the excess goes to the others by weight.

Within a source every document is taken as often as the target covers the whole
source.  The rest of the budget is met by a subset of documents: their exact
sizes are counted, the same share of every size is taken, and a bounded knapsack
over the remaining counts fits what is left.  Which documents of a size are
taken follows from a seeded hash of ``doc_id``, so reruns agree.

Rows that share ``doc_id`` and source are taken together.  Null texts have size
0; such documents are never counted as taken words.  An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.llm.stored import stored
from txnflow.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"
# Parts into which the documents of one source and size are split before they are ranked.
RANK_PARTS = 64


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """``source``, ``source_size`` and the words that the mix takes from it (``target``)."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights)))
               .withColumn("most", F.col("source_size") * float(max_repeats)))
    # A common level times its weight is a source's target until that reaches the source's most.
    # Seen from the source that is full first, the level rises while full ones drop out and falls after.
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    return (sources.withColumn("level", left / F.sum("weight").over(after))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target")))


def fit_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each size to take so that their sizes sum to about ``budget``.

    ``counts`` gives the documents there are of each positive size.  All are taken
    if they hold less than ``budget``.
    """
    taken = dict.fromkeys(counts, 0)
    if not any(counts.values()) or budget <= 0:
        return taken
    whole = sum(size * n for size, n in counts.items())
    fitted = min(budget, 4 * max(counts) + 1000)  # left to the knapsack
    even, due, used = budget - fitted, 0.0, 0
    for size in sorted(counts, reverse=True):
        due += size * counts[size] * even / whole
        taken[size] = min(counts[size], max(0, int((due - used) // size)))
        used += taken[size] * size
    goal = budget - used
    # bit s of reach[k] is set when the first k sizes can sum to s
    limit = (1 << (goal + max(counts) + 1)) - 1
    reach, sizes = [1], []
    for size in sorted(counts):
        free, sums, step = counts[size] - taken[size], reach[-1], 1
        free = min(free, (goal + max(counts)) // size)
        while free > 0:
            n = min(step, free)
            sums |= (sums << (n * size)) & limit
            free, step = free - n, step * 2
        reach.append(sums)
        sizes.append(size)
        if sums >> goal & 1:
            break
    below = (reach[-1] & ((1 << (goal + 1)) - 1)).bit_length() - 1
    above = reach[-1] >> goal
    above = goal + (above & -above).bit_length() - 1 if above else below
    total = below if goal - below <= above - goal or above < goal else above
    for k in range(len(sizes) - 1, -1, -1):
        while not reach[k] >> total & 1:
            total -= sizes[k]
            taken[sizes[k]] += 1
    return taken


def _picks(group: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size of one source are taken once more than all are, twice more, and so on."""
    source_size, target, max_repeats = int(group["source_size"].iloc[0]), float(group["target"].iloc[0]), int(group["max_repeats"].iloc[0])
    rounds = int(target // source_size)
    left, counts, layers = round(target - rounds * source_size), dict(zip(group["size"], group["n"], strict=True)), []
    while left > 0 and len(layers) < max_repeats - rounds:  # a second layer only where one large document leaves a gap
        counts = fit_budget(counts, left)
        layers.append(counts)
        left -= sum(size * n for size, n in counts.items())
    return group[["source", "size"]].assign(rounds=rounds, picked=[[layer[size] for layer in layers] for size in group["size"]])


def plan_mix(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3, seed: int = 1) -> DataFrame:
    """How often each document is taken, from a table of ``doc_id``, ``source`` and ``size`` in words.

    Adds ``source_size``, ``target`` and ``copies``, one row per ``doc_id`` and source.
    """
    ship_package(sizes.sparkSession)
    items = stored(sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
                   .withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
                   .withColumn("part", F.pmod("order", F.lit(RANK_PARTS)).cast("int")), "mix-sizes")
    targets = stored(source_targets(items, weights, max_repeats), "mix-targets")
    counts = stored(items.where("size > 0").groupBy("source", "size", "part").agg(F.count("*").alias("n")), "mix-counts")
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    same_source = F.col("a.source").eqNullSafe(F.col("b.source"))
    lengths = counts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    picks = (lengths.alias("a").join(targets.alias("b"), same_source)
             .select("a.*", "source_size", "target", F.lit(max_repeats).alias("max_repeats")).groupBy("source")
             .applyInPandas(_picks, items.select("source", "size").schema.add("rounds", T.IntegerType()).add("picked", T.ArrayType(T.LongType()))))
    chosen = starts.alias("a").join(picks.alias("b"), same_source & (F.col("a.size") == F.col("b.size"))).select("a.*", "rounds", "picked")
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("order", "doc_id"))
    ranked = items.withColumn("rank", rank)
    planned = (ranked.alias("a")
               .join(chosen.alias("b"), same_source & (F.col("a.size") == F.col("b.size")) & (F.col("a.part") == F.col("b.part")), "left")
               .select("a.doc_id", "a.source", "a.size",
                       F.coalesce(F.col("rounds") + F.size(F.filter("picked", lambda n: F.col("before") + F.col("rank") <= n)), F.lit(0)).alias("copies")))
    return (planned.alias("a").join(targets.alias("b"), same_source)
            .select("a.doc_id", "a.source", "a.size", "source_size", "target", "copies"))


def word_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the number of words of each text."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3, seed: int = 1) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the plan takes it."""
    plan = plan_mix(word_sizes(docs), weights, max_repeats, seed).where("copies > 0")
    return (docs.alias("a")
            .join(plan.alias("b"), F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & F.col("a.source").eqNullSafe(F.col("b.source")))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("b.copies"))))
            .select("a.*"))
