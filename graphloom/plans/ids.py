"""Dictionary codes for vertex ids in iterative jobs.

Joins and aggregations on long keys are about twice as fast as on text ids,
and a persisted matrix of longs is smaller.  `write_codes` numbers every
endpoint of an edge table once (`monotonically_increasing_id` over the
distinct ids, written so the numbers are fixed), `encode_edges` replaces both
endpoints by their numbers and `decode` turns coded columns back into ids.
Hot endpoints are salted in every join (see `skew_join`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.joins import hot_keys, skew_join
from graphloom.plans.rounds import RoundStore


def write_codes(edges: DataFrame, store: RoundStore, name: str = "ids") -> DataFrame:
    """Number the distinct endpoints of `edges` and store the `(id, n)` table under `name`."""
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    store.write(name, ends.withColumn("n", F.monotonically_increasing_id()))
    return store.read(name)


def encode_edges(edges: DataFrame, codes: DataFrame) -> DataFrame:
    """Edges with both endpoints replaced by their codes."""
    by_src = codes.select(F.col("id").alias("_s"), F.col("n").alias("_sn"))
    by_dst = codes.select(F.col("id").alias("_d"), F.col("n").alias("_dn"))
    e = skew_join(edges, by_src, "src", "_s")
    e = skew_join(e, by_dst, "dst", "_d", hot=hot_keys(edges, "dst"))
    return e.select(F.col("_sn").alias("src"), F.col("_dn").alias("dst"))


def decode(df: DataFrame, codes: DataFrame, *columns: str) -> DataFrame:
    """`df` with each coded column in `columns` replaced by the original id."""
    out = df
    for c in columns:
        lookup = codes.select(F.col("n").alias(f"_{c}_n"), F.col("id").alias(f"_{c}_id"))
        out = skew_join(out, lookup, c, f"_{c}_n").drop(c, f"_{c}_n").withColumnRenamed(f"_{c}_id", c)
    return out
