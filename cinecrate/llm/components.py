"""Connected components of a link table, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecrate.sources.sinks import stage


def _settled(pairs: DataFrame) -> bool:
    """Whether every node has one smaller id, which itself has none: then that is its component."""
    ends = pairs.select(F.inline(F.array(
        F.struct(F.col("node").alias("id"), F.lit(1).alias("above"), F.lit(0).alias("below")),
        F.struct(F.col("low").alias("id"), F.lit(0).alias("above"), F.lit(1).alias("below")))))
    counts = ends.groupBy("id").agg(F.sum("above").alias("above"), F.sum("below").alias("below"))
    return counts.filter("above > 1 OR above = 1 AND below > 0").count() == 0


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every linked id: (node, component), component being its smallest id.

    Alternates two steps until all nodes hang on the smallest one: every node's larger
    neighbours are hung onto its smallest neighbour, then its smaller ones
    are. Both keep components whole, and each needs one grouped minimum (with
    partial results, so a node with very many links is reduced before the
    shuffle) and one join (whose large partitions adaptive execution splits).
    The number of steps grows with the logarithm of the longest chain; links
    of every node to its component need none, so components that are known
    can be given instead of the links they come from. Links
    to oneself and repeated links are harmless; an empty table gives none.
    """
    pairs = stage(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                  .filter("node <> low").distinct(), "component_links")
    while not _settled(pairs):
        both = pairs.select("node", "low").union(pairs.select("low", "node")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("seen")).select(
            "node", F.least("node", "seen").alias("least"))
        up = both.join(least, "node").filter("next > node").select(
            F.col("next").alias("node"), F.col("least").alias("low")).distinct()
        least = up.groupBy("node").agg(F.min("low").alias("least"))
        down = up.join(least, "node")
        pairs = stage(down.select(F.col("low").alias("node"), F.col("least").alias("low"))
                      .union(least.select("node", "least")).filter("node <> low").distinct(),
                      "component_links")
    return pairs.select("node", F.col("low").alias("component")).union(
        pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
