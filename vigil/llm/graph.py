"""Connected components of a large graph, by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import staged


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)``, the component being the smallest node reachable; ``edges`` has columns ``a`` and ``b``.

    Alternates two steps until nothing changes: every node links its larger neighbours to its smallest neighbour
    (large star), then its smaller ones (small star). Both keep connectivity, and a chain shrinks by half each time.
    Rows per step stay within the number of edges, whatever the size of a component. Only a count and a checksum
    reach the driver. Nodes without edges do not appear.
    """
    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        if larger:
            both = pairs.select("a", "b").union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            both = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # the neighbours of a hub are many rows of one key; the other side of the join has one row per key, so that
        # a large partition can be split
        joined = both.join(least, "a")
        if larger:
            out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
                least.select("a", F.col("m").alias("b")))
        return out.where("a != b").distinct()

    current = staged(edges.where("a != b").select("a", "b").distinct(), "components")
    before = None
    while True:
        current = staged(star(star(current, True), False), "components")
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
    return current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
