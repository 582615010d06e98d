"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (a, b) the smallest node that it can reach: (node, root), roots left out.

    Each round hangs larger neighbours, then smaller ones, below a node's smallest neighbour,
    until all components are stars. A node's smallest neighbour is found by a partial
    aggregate and joined back, so a hub with very many edges is never gathered in one task.
    """
    def lowest(links: DataFrame) -> DataFrame:
        return links.join(links.groupBy("node").agg(F.min("root").alias("low")), "node")

    def directed(links: DataFrame) -> DataFrame:
        return links.where(F.col("node") > F.col("root")).distinct()

    known, mark = None, None
    links = stored(directed(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))), "links")
    while True:
        before, mark = mark, links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if mark == before or not mark[0]:
            return links
        known = lowest(links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root"))))
        large = directed(known.where(F.col("root") > F.col("node")).select(
            F.col("root").alias("node"), F.least("low", "node").alias("root")))
        small = lowest(large)
        links = stored(directed(small.select(F.col("root").alias("node"), F.col("low").alias("root"))
                                .unionByName(small.select("node", F.col("low").alias("root")))), "links")
