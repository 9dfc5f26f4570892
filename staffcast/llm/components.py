"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.llm.storage import Steps


def connected_components(links: DataFrame, steps: Steps, name: str) -> DataFrame:
    """``(node, component)`` of every node of ``links(a, b)``; a component is its smallest node.

    Each round hooks every node's larger neighbours, then its smaller ones, to the smallest
    neighbour.  Both halves are an aggregate and a join, so a node with many links is no single
    task's work.  The edge table is written each round; rounds grow with the logarithm of the size
    of the largest component.  Self links and repeated links change nothing.
    """
    edges = steps.write(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        f"{name}_edges_0",
    )
    seen = _fingerprint(edges)
    for turn in range(1, 1000):
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = steps.write(large, f"{name}_large_{turn}")
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u")
        edges = small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = steps.write(edges.union(low.select("u", F.col("m").alias("v"))).distinct(), f"{name}_edges_{turn}")
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    else:
        raise RuntimeError("components did not settle")
    roots = edges.select(F.col("v").alias("u"), "v").distinct()
    return edges.union(roots).select(F.col("u").alias("node"), F.col("v").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
