"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.llm.frames import saved


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: columns ``node`` and ``component``.

    ``links`` has long columns ``a`` and ``b``, in one direction or both; repeated
    links and links of a node with itself do no harm.  Each round lets every node
    and its parent take the smallest grandparent among the neighbours, so trees
    merge and halve in height: the rounds grow with the logarithm of the longest
    path.  Parents only ever decrease; a round that leaves their sum alone is the last.
    """
    edges = saved(
        links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"),
                                                                  F.col("a").alias("b")))).alias("e"))
        .select("e.*").distinct(), "links")
    parents = saved(edges.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.col("a"), F.min("b")).alias("parent")), "parents")
    total = None
    while total != (total := parents.agg(F.sum(F.col("parent").cast("decimal(38,0)"))).first()[0]):
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        family = parents.join(above, "parent")
        nearest = (
            edges.join(family.select(F.col("node").alias("b"), "grand"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("grand").alias("least"))
        )
        offers = family.join(nearest, "node").select(F.explode(F.array(
            F.struct("node", F.least("grand", "least").alias("offer")),
            F.struct(F.col("parent").alias("node"), F.col("least").alias("offer")))).alias("o"))
        parents = saved(offers.select("o.*").groupBy("node").agg(F.min("offer").alias("parent")),
                        "parents")
    return parents.withColumnRenamed("parent", "component")
