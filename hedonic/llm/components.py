"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.session import reliable_checkpoint


def smallest_neighbour(links: DataFrame) -> DataFrame:
    """For links (a, b): a and the smaller of itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def connect(links: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for every node with a link to another.

    ``links`` has two long columns, a and b. In each round, nodes pass their smallest
    neighbour first to the larger, then to the smaller neighbours, until every node
    hangs on its root. Rounds grow with the logarithm of the longest chain.
    """
    both = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = reliable_checkpoint(links.where("a <> b").select(*both).distinct())
    state = None
    while True:
        mirrored = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = mirrored.join(smallest_neighbour(mirrored), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        least = smallest_neighbour(larger)
        moved = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = reliable_checkpoint(moved.unionByName(least.toDF("a", "b")).distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.toDF("node", "root")
        state = now
