"""Connected components of a graph given as a table of links.

Every round replaces the links by links to smaller nodes: first each node's larger
neighbours, then its smaller ones, are attached to its smallest neighbour.  A
chain halves each round, so the rounds grow with the logarithm of its length,
and the table never gets longer than the links it began with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.runtime import staged


def _attach(links: DataFrame) -> DataFrame:
    """Links (node, to) where each node's neighbours ``to`` now hang on the node's smallest neighbour."""
    smallest = links.groupBy("node").agg(F.min("to").alias("low"))
    return links.join(smallest, "node")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every node in ``links``.

    A row joins the nodes in columns ``a`` and ``b``; nulls are no nodes, and a node
    linked only to itself is a component of its own.
    """
    known = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    state = staged(known.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "components")
    seen = None
    while True:
        size = state.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, to))")).first()
        if size == seen:
            break
        seen = size
        mirrored = state.unionByName(state.select(F.col("to").alias("node"), F.col("node").alias("to")))
        large = (_attach(mirrored).where("to >= node")
                 .select(F.col("to").alias("node"), F.least("low", "node").alias("to")).distinct())
        small = _attach(large)
        state = staged(small.select(F.col("to").alias("node"), F.col("low").alias("to"))
                       .unionByName(small.select("node", F.col("low").alias("to")))
                       .distinct(), "components")
    return state.groupBy("node").agg(F.min("to").alias("component"))
