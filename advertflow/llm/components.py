"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertflow.llm.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b``), component being its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then every node's smaller neighbours
    are.  Both keep components together and shorten paths, so the number of
    passes grows with the logarithm of the longest path.  All minima are
    aggregated before the shuffle; no node's neighbours are gathered.  Edges
    with a null end are ignored; an empty table gives an empty result.
    """
    edges = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("low").alias("a"), "b").where("a != b").distinct()
        # now every edge runs from a smaller node a to a larger node b
        low = large.groupBy("b").agg(F.min("a").alias("low"))
        small = large.join(low, "b").select("low", "a", "b")
        after = stored(
            small.select(F.explode(F.array(F.struct(F.col("low").alias("a"), "b"), F.struct(F.col("low").alias("a"), F.col("a").alias("b")))).alias("e"))
            .select("e.*")
            .where("a != b")
            .distinct(),
            "edges",
        )
        measure = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")]
        if after.agg(*measure).first() == edges.agg(*measure).first():
            break
        edges = after
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(roots)
