"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import saved


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hook neighbours to the smallest node around each node.

    With ``larger`` each node's larger neighbours are hooked, else the node itself
    and its smaller neighbours.
    """
    if larger:
        edges = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = edges.join(least, "a")
    if larger:
        hooked = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hooked = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return hooked.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``, longs), root being the smallest node it reaches.

    Alternates two local rewirings until every node hangs on its root; the number of
    passes grows with the logarithm of the longest path.  Each pass is written to the
    shared folder.  Only counts and a checksum of the edges reach the driver.
    """
    pair = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = saved(edges.where("a <> b").select(pair.alias("e")).select("e.*").distinct(), "edges")
    state = None
    while True:
        total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        now = edges.agg(F.count("*"), total).first()
        if now == state:
            break
        state, edges = now, saved(_star(_star(edges, True), False), "edges")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
