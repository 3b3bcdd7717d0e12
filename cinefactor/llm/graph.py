"""Connected components of an edge table, without gathering any node's neighbours in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefactor.llm.storage import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node of an undirected edge table with the smallest node it can reach.

    Returns ``node, component``; nodes without an edge to another node are absent.
    Each turn points all larger neighbours of a node at its smallest one, then
    does the same for the smaller neighbours, which leaves stars after a number
    of turns that grows with the logarithm of the longest path. Edges with a
    null end are ignored.
    """
    up = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    up = stored(up, "edges")
    mark = _fingerprint(up)
    while mark[0]:
        both = up.select("u", "v").unionByName(up.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        up = stored(small.select("e.*").where("u != v").distinct(), "edges")
        before, mark = mark, _fingerprint(up)
        if mark == before:
            break
    members = up.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(up.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free checksum, equal when a turn changed nothing."""
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("bit_xor(hash(v, u))")).first()
    return tuple(row)
