"""Equi-joins that stay balanced when a few keys hold a large share of the rows.

Link graphs are heavily skewed: one product can be the destination of a tenth
(or a third) of all links.  A plain shuffle join sends every row of such a key
to one task.  `skew_join` counts rows per key on the big side (a map-side
combined aggregate), spreads each hot key's big-side rows over several salts
and replicates the small side's rows of that key once per salt.

A key is hot when it holds more than half of an even partition's share of all
rows: total / (2 * shuffle partitions).  So at most twice as many keys as
partitions can be hot, which bounds the list that is broadcast, and no key needs
more salts than that.  Keys below `graphloom.skew.keyRows` rows are never
salted, as one task reads them at once.  Other keys join exactly as before;
results never change, only balance.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_ROWS_CONF = "graphloom.skew.keyRows"
_DEFAULT_KEY_ROWS = 10_000


def hot_keys(df: DataFrame, key: str, total: int | None = None) -> list[tuple[object, int]]:
    """Hot keys of `df[key]`, with a salt count each.

    `total` is the row count of `df` when known; otherwise it is summed from
    the same counts per key.
    """
    conf = df.sparkSession.conf
    floor = int(conf.get(KEY_ROWS_CONF, str(_DEFAULT_KEY_ROWS)))
    if total is not None and total < floor:
        return []
    pieces = 2 * int(conf.get("spark.sql.shuffle.partitions", "200"))
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    rows = counts.agg(F.sum("n")).scalar() if total is None else F.lit(total)
    share = F.greatest(F.lit(floor), F.ceil(rows / pieces))
    hot = counts.select("key", "n", share.alias("share")).where("n >= share").collect()
    return [(r["key"], math.ceil(r["n"] / r["share"]) + 1) for r in hot]


def _hot_frame(spark, hot, key_type):
    return F.broadcast(
        spark.createDataFrame(
            hot,
            T.StructType(
                [T.StructField("_hot_key", key_type, False), T.StructField("_salts", T.IntegerType(), False)]
            ),
        )
    )


def salt_big(big: DataFrame, key: str, hot: list[tuple[object, int]]) -> DataFrame:
    """Add `_salt_b`: 0 for ordinary keys, a content hash modulo the key's salt count for hot ones.

    The salt is a deterministic function of the row, so a recomputed task
    assigns the same salts.
    """
    hot = [h for h in hot if h[0] is not None]
    if not hot:
        return big.withColumn("_salt_b", F.lit(0))
    hot_df = _hot_frame(big.sparkSession, hot, big.schema[key].dataType)
    cols = big.columns
    return (
        big.join(hot_df, big[key] == hot_df["_hot_key"], "left")
        .withColumn(
            "_salt_b",
            F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.col("_salts")).cast("int")
            ),
        )
        .drop("_hot_key", "_salts")
    )


def salt_small(small: DataFrame, key: str, hot: list[tuple[object, int]]) -> DataFrame:
    """Add `_salt_s`, replicating each row of a hot key once per salt (0 for ordinary keys)."""
    hot = [h for h in hot if h[0] is not None]
    if not hot:
        return small.withColumn("_salt_s", F.lit(0))
    hot_df = _hot_frame(small.sparkSession, hot, small.schema[key].dataType)
    return (
        small.join(hot_df, small[key] == hot_df["_hot_key"], "left")
        .withColumn(
            "_salt_s",
            F.explode(
                F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(
                    F.sequence(F.lit(0), F.col("_salts") - 1)
                )
            ),
        )
        .drop("_hot_key", "_salts")
    )


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str = "inner") -> DataFrame:
    """Join a `salt_big` side with a `salt_small` side on key and salt."""
    joined = big.join(
        small, (big[big_key] == small[small_key]) & (big["_salt_b"] == small["_salt_s"]), how
    )
    return joined.drop("_salt_b", "_salt_s")


def skew_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "inner",
    hot: list[tuple[object, int]] | None = None,
) -> DataFrame:
    """Join `big` and `small` on `big[big_key] == small[small_key]`.

    Column names of the two sides must be disjoint.  `how` is one of inner,
    left, left_semi, left_anti (the big side is the left side).  `hot` may
    pass a precomputed `hot_keys(big, big_key)` for loop-invariant inputs;
    loops that reuse the big side should salt it once with `salt_big` and
    call `salted_join` instead.
    """
    if hot is None:
        hot = hot_keys(big, big_key)
    hot = [h for h in hot if h[0] is not None]
    if not hot:
        return big.join(small, big[big_key] == small[small_key], how)
    return salted_join(salt_big(big, big_key, hot), salt_small(small, small_key, hot), big_key, small_key, how)
