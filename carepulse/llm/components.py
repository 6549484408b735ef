"""Connected components of a graph held as a table of edges.

Alternates the large-star and small-star steps: each links neighbours to the
smallest node known near them, until every node hangs directly on the smallest
node of its component.  The number of rounds grows with the logarithm of the
longest path, and no node's neighbours are gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from carepulse.llm.stored import stored


def _large_star(edges: DataFrame, within: list[str]) -> DataFrame:
    both = edges.unionByName(edges.select(*within, F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(*within, "a").agg(F.min("b").alias("m")).select(*within, "a", F.least("a", "m").alias("m"))
    return both.join(least, [*within, "a"]).filter("b > a").select(
        *within, F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame, within: list[str]) -> DataFrame:
    """Edges lead from the larger node ``a`` to the smaller ``b``."""
    least = edges.groupBy(*within, "a").agg(F.min("b").alias("m"))
    moved = edges.join(least, [*within, "a"]).filter("b > m").select(
        *within, F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select(*within, "a", F.col("m").alias("b")))


def connected_components(edges: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), its component's smallest node.

    Columns named by ``within`` set graphs apart: edges connect only where those
    are equal, and the result carries them.  Self-loops and repeated edges are
    allowed; edges with a null end are left out.  Nodes that only have
    self-loops are not returned.  Each round is a stored table.
    """
    within = list(within)
    edges = edges.filter("a <> b").select(
        *within, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.distinct(), "edges")
    state = None
    while True:
        edges = stored(_small_star(_large_star(edges, within), within).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64(*within, "a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    smallest = edges.select(*within, F.col("b").alias("a")).distinct().withColumn("b", F.col("a"))
    return edges.unionByName(smallest).select(*within, F.col("a").alias("node"), F.col("b").alias("component"))
