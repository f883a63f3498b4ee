"""Connected components of a graph given as a table of links.

Links are rewired step by step until every node points at the smallest node of
its component.  Each step is a minimum per node and an equi-join, so neither a
node with very many links nor a large component has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.stored import stored


def _smallest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, joined back to all its links."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node")


def _settled(links: DataFrame) -> bool:
    """Whether every node points at one smaller node only, and at none that points further."""
    ends = F.explode(F.array(F.struct(F.col("node").alias("at"), F.lit(1).alias("out"), F.lit(0).alias("into")),
                             F.struct(F.col("other").alias("at"), F.lit(0).alias("out"), F.lit(1).alias("into")))).alias("x")
    return links.select(ends).groupBy("x.at").agg(F.sum("x.out").alias("out"), F.max("x.into").alias("into")).where("out + into > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked with, for every node but those smallest ones.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links of a
    node with itself do not matter.
    """
    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    while not _settled(now):
        # larger neighbours move to the smallest neighbour, then smaller ones do
        both = now.union(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        outward = (_smallest(both).where("other > node")
                   .select(F.col("other").alias("node"), F.least("least", "node").alias("other")).distinct())
        inward = (_smallest(outward)
                  .select(F.explode(F.array(F.struct("other", "least"), F.struct(F.col("node").alias("other"), "least"))).alias("x"))
                  .select(F.col("x.other").alias("node"), F.col("x.least").alias("other")).where("node <> other").distinct())
        now = stored(inward, "links")
    return now.select("node", F.col("other").alias("component"))
