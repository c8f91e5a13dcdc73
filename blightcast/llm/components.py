"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blightcast.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns u and v), root being the smallest node it reaches.

    Alternates two star steps: each node hangs its larger neighbours, then its
    smaller ones, on the smallest neighbour it knows.  Edges never become more
    than they were, and the graph turns into stars in a logarithmic number of
    rounds.  Neighbour minima are aggregated before the shuffle, so a hub costs
    no more than other nodes.
    """
    pairs = cut_lineage(edges.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    seen = None
    while True:
        both = pairs.unionAll(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        hung = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        hung = hung.unionAll(lowest.where("low < u").select("u", F.col("low").alias("v"))).distinct()
        lowest = hung.groupBy("u").agg(F.min("v").alias("low"))
        pairs = cut_lineage(
            hung.join(lowest, "u")
            .select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                      F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = pairs.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(roots)
