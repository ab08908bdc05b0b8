"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` (a, b).

    Each round moves every node to the neighbour (or itself) that comes first in an order drawn anew,
    and keeps the links between the places reached. Whatever the shape, long chains included, a
    constant share of links goes per round. Sums per node are combined before the shuffle, so a
    node may have any number of links.
    """
    links = staged(links.where("a <> b").distinct(), "links")
    places = staged(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("place", F.col("node")), "places")
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ranked = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("rank"), F.col(c).alias("node"))
        moves = staged(both.groupBy("a").agg(F.least(F.min(ranked("b")), F.first(ranked("a")))["node"].alias("to")), "moves")
        to = lambda c: moves.select(F.col("a").alias(c), F.col("to").alias(f"{c}_to"))
        links = staged(links.join(to("a"), "a").join(to("b"), "b").select(
            F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).where("a <> b").distinct(), "links")
        places = staged(places.join(to("place"), "place", "left").select("node", F.coalesce("place_to", "place").alias("place")), "places")
    smallest = places.groupBy("place").agg(F.min("node").alias("component"))
    return places.join(smallest, "place").select("node", "component")
