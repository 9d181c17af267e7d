"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.texts import stored


def to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """One round: tie the neighbours of each node to the smallest of them, the node included.

    With `both_ways`, every node ties its larger neighbours; else each node
    ties its smaller neighbours and itself. Both keep what is connected so.
    The smallest neighbour is an aggregate that Spark combines before the
    shuffle, so a node with very many links needs no task of its own.
    """
    if both_ways:
        links = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    tied = links.join(least, "a").where(F.col("b") > F.col("a") if both_ways else F.col("b") != F.col("least"))
    tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not both_ways:
        tied = tied.unionByName(least.select("a", F.col("least").alias("b")))
    return tied.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    `links` has two long columns, a and b, with a > b in each row. Returns a
    row (node, smallest) for every node but the smallest of its component.
    Rounds alternate until every node has one link and it leads to a node
    without; each round is written to the shared folder.
    """
    links = stored(links.distinct(), "links")
    while True:
        state = links.groupBy("a").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0]
        if state is None or state == 1 and links.alias("x").join(links.alias("y"), F.expr("x.b = y.a"), "left_semi").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("smallest"))
        links = stored(to_smallest(to_smallest(links, True), False), "links")
