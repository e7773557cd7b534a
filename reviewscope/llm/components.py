"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.llm.storage import stored


def _pointed_at_least(links: DataFrame) -> DataFrame:
    """Link each node's neighbours, and the node, to the smallest of them all.

    ``links`` is a stored ``(node, other)``. Both sides of the join are read
    from files, so adaptive execution can split a node with very many links.
    """
    least = stored(links.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least")), "least-neighbours")
    moved = links.join(least, "node").select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
    return moved.where("node <> other").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that ``links (node long, other long)`` names.

    A component is named by its smallest node. Rounds alternate between moving
    each node's larger neighbours and moving its smaller ones to its least
    neighbour, until every node is linked to its component's name alone; their
    number grows with the logarithm of the graph, not with its size. Links with
    a null end, and links of a node with itself, join nothing.
    """
    links = stored(links.where("node <> other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                   .distinct(), "links")
    state = None
    while True:
        both = stored(links.union(links.select("other", "node")), "links")
        least = stored(both.groupBy("node").agg(F.min("other").alias("least")), "least-neighbours")
        larger = (both.join(least, "node").where("other > node")
                  .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct())
        links = stored(_pointed_at_least(stored(larger, "links")), "links")
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if seen == state:
            names = links.select(F.col("other").alias("node")).distinct()
            return links.select("node", F.col("other").alias("component")).union(names.select("node", F.col("node").alias("component")))
        state = seen
