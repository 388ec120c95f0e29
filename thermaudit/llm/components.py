"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermaudit.llm.tables import pinned


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in `links` (two bigint columns); a component is named
    by its smallest node. NULLs, loops and repeated links are ignored.

    Each round points every node's larger neighbours, then the node itself, at the smallest
    neighbour, which joins the trees of a union-find in parallel. The links become stars after
    a number of rounds that grows with the logarithm of the longest path. Minima are combined
    before shuffling, so a node with very many links costs one row per task.
    """
    a, b = (F.col(c) for c in links.columns)
    links = pinned(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct()
    )
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        smallest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("root"))
        large = (
            both.where("low > node").join(smallest, "node").select(F.col("low").alias("node"), F.col("root").alias("low"))
        ).distinct()
        smallest = large.groupBy("node").agg(F.min("low").alias("root"))
        small = large.join(smallest, "node").where("low != root").select(F.col("low").alias("node"), F.col("root").alias("low"))
        links = pinned(small.unionByName(smallest.withColumnRenamed("root", "low")).distinct())
        before, state = state, _state(links)
        if before == state:
            break
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select("node", F.col("low").alias("component")).unionByName(roots)
