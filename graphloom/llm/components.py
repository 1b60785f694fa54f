"""Connected components by alternating large-star and small-star rounds.

Every round joins each edge with the smallest neighbour of its end, so no task
or driver holds a component, and the number of rounds grows with the logarithm
of the largest component.  Round tables are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from graphloom.llm.scratch import Scratch


def _smallest(edges: DataFrame) -> DataFrame:
    """(v, low): the smallest neighbour of each v in `edges` (u, v), or v itself.

    The key passes through an expression, so the following join shuffles both
    of its sides itself and adaptive execution can split a hot key.
    """
    return (
        edges.groupBy("u")
        .agg(F.min("v").alias("low"))
        .select(F.col("u").bitwiseXOR(F.lit(0)).alias("v0"), F.least("u", "low").alias("low"))
    )


def _star(edges: DataFrame) -> DataFrame:
    return edges.join(_smallest(edges), F.col("u") == F.col("v0")).select("u", "v", "low")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the vertex's smallest neighbour."""
    both = edges.union(edges.select("v", "u"))
    linked = _star(both).where("v > u")
    return linked.select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them; edges point downwards."""
    linked = _star(edges)
    pairs = F.explode(F.array(F.struct("u", "low"), F.struct(F.col("v").alias("u"), "low")))
    return (
        linked.select(pairs.alias("p"))
        .select("p.u", F.col("p.low").alias("v"))
        .where("u != v")
        .distinct()
    )


def components(edges: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """(id, component) for every vertex of `edges` (a long, b long); component is its smallest vertex.

    Repeated edges, loops and either direction are fine; edges with a null end
    are left out.  A vertex without an edge to another one has no row.
    """
    current = edges.where("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    ).distinct()
    before, step = None, 0
    while True:
        seen = Observation()
        step += 1
        current = scratch.save(
            f"{name}-{step}",
            _small_star(_large_star(current)).observe(
                seen,
                F.count(F.lit(1)).alias("n"),
                F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("checksum"),
            ),
        )
        if step > 1:
            scratch.drop(f"{name}-{step - 1}")
        now = (seen.get["n"], seen.get["checksum"])
        if now == before:
            break
        before = now
    roots = current.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
