"""Connected components of an undirected edge list, as iterated DataFrame joins.

Alternating star steps: a *large star* links every larger neighbour of a node
to the smallest node the node knows, a *small star* does the same for the
smaller neighbours. Both relink whole neighbourhoods, roots included, so long
chains shrink by a constant factor a round and no bound on the rounds is
needed: the steps stop at a fixed point, where every node points at the
smallest node of its component.

The smallest neighbour is a ``min`` aggregated before the shuffle, written, and
joined back. Both sides of that join are then plain tables, so adaptive execution
can split the edges of a node that has very many over several tasks. Each round's
edges are written below the shared checkpoint folder, which keeps the lineage
one round long.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardfuse.session import staged

log = logging.getLogger("cardfuse")


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """``hi, least``: the smallest neighbour of every node, written once."""
    return staged(edges.groupBy("hi").agg(F.min("lo").alias("least")), "least-neighbours")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = _least_neighbours(both).select("hi", F.least("hi", "least").alias("least"))
    return (both.join(least, "hi").where(F.col("lo") > F.col("hi"))
            .select(F.col("lo").alias("hi"), F.col("least").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = _least_neighbours(edges)
    moved = (edges.join(least, "hi").where(F.col("lo") != F.col("least"))
             .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
    return moved.unionByName(least.select("hi", F.col("least").alias("lo"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node with an edge; ``component`` is the smallest node in it.

    Edges with a NULL end and loops are ignored. Nodes may be of any type with an order.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    links = staged(ends.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links")
    before, rounds = None, 0
    while True:
        # The sum of hashes does not depend on row order; decimals cannot overflow.
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            break
        before, rounds = state, rounds + 1
        links = staged(_small_star(_large_star(links)), "links")
    log.info("components settled after %d rounds", rounds)
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)
