"""Connected components of a table of links, in Spark jobs whose number grows with the logarithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborline.session import materialize


def _downhill(links: DataFrame) -> DataFrame:
    """Links as (node, lower), each once, without those from a node to itself."""
    return (links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("lower"))
            .distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links ``a, b``; a component is its smallest node.

    Every node first hands its links over to its lowest neighbour, until each has one
    lower neighbour left.  Then the resulting trees are shortened, doubling each step.
    Rounds start from tables in the shared work folder, so a lost executor costs one round.
    """
    spark = links.sparkSession
    edges = materialize(_downhill(links), spark, "links")
    while True:
        lowest = edges.groupBy("node").agg(F.min("lower").alias("root"), F.max("lower").alias("highest"))
        if lowest.where("root < highest").isEmpty():
            break
        joined = edges.join(lowest.select("node", "root"), "node")
        handed = joined.select(F.explode(F.array(F.struct(F.col("node").alias("a"), F.col("root").alias("b")),
                                                 F.struct(F.col("lower").alias("a"), F.col("root").alias("b"))))
                               .alias("link")).select("link.*")
        edges = materialize(_downhill(handed), spark, "links")
    parents = edges.select("node", F.col("lower").alias("root"))
    while True:
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
        stepped = materialize(parents.join(above, "root", "left")
                              .select("node", F.coalesce("above", "root").alias("root"),
                                      F.col("above").isNotNull().alias("moved")), spark, "trees")
        parents = stepped.select("node", "root")
        if stepped.where("moved").isEmpty():
            break
    roots = parents.select(F.col("root").alias("node"), "root").distinct()
    return parents.unionByName(roots).select("node", F.col("root").alias("component"))
