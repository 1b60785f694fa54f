"""Sparse matrix and vector algebra on DataFrames.

A matrix is a DataFrame of cells `(row, col, val)`: a missing cell is 0, there
are no stored dimensions, indices are vertex ids of any orderable type and may
repeat (repeated coordinates are separate cells).  A vector is `(i, val)`.
Every operator is a Catalyst plan: joins and aggregates with partial
(map-side) aggregation, no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.operators.joins import salt_big, salt_small, salted_join, skew_join

AXES = ("col", "row")


def _check_axis(axis: str) -> str:
    if axis not in AXES:
        raise ValueError(f"axis must be 'col' or 'row', not {axis!r}")
    return axis


def _other(axis: str) -> str:
    return "row" if axis == "col" else "col"


def cells(df: DataFrame, row: str = "row", col: str = "col", val: str = "val") -> DataFrame:
    """Select and name the three matrix columns; values become double."""
    return df.select(F.col(row).alias("row"), F.col(col).alias("col"), F.col(val).cast("double").alias("val"))


def scale(m: DataFrame, k: float) -> DataFrame:
    """Multiply every stored cell by a scalar; nulls stay null, zeros stay stored."""
    return m.select("row", "col", (F.col("val") * F.lit(float(k))).alias("val"))


def divide(m: DataFrame, k: float) -> DataFrame:
    """Divide every stored cell by a scalar; a zero divisor gives null instead of failing."""
    return m.select("row", "col", F.try_divide(F.col("val"), F.lit(float(k))).alias("val"))


def elementwise_power(m: DataFrame, p: float) -> DataFrame:
    """Raise stored cells to a power.  Missing cells stay missing, even for power 0."""
    return m.select("row", "col", F.pow(F.col("val"), F.lit(float(p))).alias("val"))


def prune(m: DataFrame, threshold: float) -> DataFrame:
    """Keep cells strictly above `threshold` (nulls drop)."""
    return m.where(F.col("val") > F.lit(float(threshold)))


def _combine(a: DataFrame, b: DataFrame, sign: float) -> DataFrame:
    left = a.select(F.col("row").alias("_ra"), F.col("col").alias("_ca"), F.col("val").alias("_va"))
    right = b.select(F.col("row").alias("_rb"), F.col("col").alias("_cb"), F.col("val").alias("_vb"))
    joined = left.join(right, (left["_ra"] == right["_rb"]) & (left["_ca"] == right["_cb"]), "full")
    return joined.select(
        F.coalesce("_ra", "_rb").alias("row"),
        F.coalesce("_ca", "_cb").alias("col"),
        (F.coalesce("_va", F.lit(0.0)) + F.lit(sign) * F.coalesce("_vb", F.lit(0.0))).alias("val"),
    )


def add(a: DataFrame, b: DataFrame) -> DataFrame:
    """A + B over the union of coordinates; missing or null counts as 0.

    Matching cells pair up as in a full outer join, so repeated coordinates
    multiply rows (2 and 3 cells at one place give 6).  Zero results are kept.
    """
    return _combine(a, b, 1.0)


def subtract(a: DataFrame, b: DataFrame) -> DataFrame:
    """A - B over the union of coordinates, as `add`."""
    return _combine(a, b, -1.0)


def product(a: DataFrame, b: DataFrame, hot=None) -> DataFrame:
    """C[i, j] = sum over k of A[i, k] * B[k, j], only where some k matches.

    Terms with a null factor are left out (an all-null cell is null); zero sums
    stay.  The join is on k; B's rows of a hot k are spread over salts
    (see `skew_join`), and the per-cell sum is partially aggregated before the
    shuffle.  `hot` may pass precomputed hot keys of `b.row`.
    """
    left = a.select(F.col("row").alias("_i"), F.col("col").alias("_ka"), F.col("val").alias("_a"))
    right = b.select(F.col("row").alias("_kb"), F.col("col").alias("_j"), F.col("val").alias("_b"))
    terms = skew_join(right, left, "_kb", "_ka", "inner", hot=hot)
    return (
        terms.groupBy("_i", "_j")
        .agg(F.sum(F.col("_a") * F.col("_b")).alias("val"))
        .select(F.col("_i").alias("row"), F.col("_j").alias("col"), "val")
    )


def squared(m: DataFrame, hot=None) -> DataFrame:
    """M * M."""
    return product(m, m, hot=hot)


def matvec(m: DataFrame, v: DataFrame, hot=None) -> DataFrame:
    """y[i] = sum over k of M[i, k] * v[k].  Rows with no matching k are absent, not 0.

    The vector keeps its own column names `(i, val)` in the join, so a plan
    that also joins the same vector elsewhere (PageRank's change test) can
    reuse one shuffle of it.
    """
    mm = m.select(F.col("row").alias("_i"), F.col("col").alias("_k"), F.col("val").alias("_m"))
    vv = v.select("i", "val")
    terms = skew_join(mm, vv, "_k", "i", "inner", hot=hot)
    return terms.groupBy("_i").agg(F.sum(F.col("_m") * F.col("val")).alias("val")).select(
        F.col("_i").alias("i"), "val"
    )


def prepare_matvec(m: DataFrame, hot, partitions: int) -> DataFrame:
    """A matrix laid out for repeated `matvec_prepared` calls: salted once on its hot
    columns and hash-partitioned by column (and salt), ready to persist."""
    mm = m.select(F.col("row").alias("_i"), F.col("col").alias("_k"), F.col("val").alias("_m"))
    if not hot:
        return mm.repartition(partitions, "_k")
    return salt_big(mm, "_k", hot).repartition(partitions, "_k", "_salt_b")


def matvec_prepared(prepared: DataFrame, v: DataFrame, hot) -> DataFrame:
    """`matvec` over a `prepare_matvec` matrix: only the vector is shuffled each call."""
    vv = v.select("i", "val")
    if hot:
        terms = salted_join(prepared, salt_small(vv, "i", hot), "_k", "i")
    else:
        terms = prepared.join(vv, prepared["_k"] == vv["i"], "inner")
    return terms.groupBy("_i").agg(F.sum(F.col("_m") * F.col("val")).alias("val")).select(
        F.col("_i").alias("i"), "val"
    )


def _axis_totals(m: DataFrame, axis: str, total: F.Column, method: str) -> DataFrame:
    """Attach `_total`, an aggregate over each cell's row or column."""
    _check_axis(axis)
    if method == "window":
        return m.withColumn("_total", total.over(Window.partitionBy(axis)))
    if method != "join":
        raise ValueError("method must be 'join' or 'window'")
    totals = m.groupBy(F.col(axis).alias("_axis_key")).agg(total.alias("_total"))
    return skew_join(m, totals, axis, "_axis_key", "inner").drop("_axis_key")


def normalize(m: DataFrame, axis: str = "col", method: str = "join") -> DataFrame:
    """Divide each cell by the signed sum of the non-null values of its column (or row).

    A null value stays null; a zero or null total gives null.  `method="join"`
    aggregates the totals and joins them back (balanced under hub columns);
    `method="window"` uses one windowed sum, cheaper when every column is small.
    """
    with_total = _axis_totals(m, axis, F.sum("val"), method)
    return with_total.select("row", "col", F.try_divide(F.col("val"), F.col("_total")).alias("val"))


def normalize_sumsq(m: DataFrame, axis: str = "row", method: str = "join") -> DataFrame:
    """Divide each cell by the sum of squares of its row (or column), with no square root.

    A row (3, 4) becomes (0.12, 0.16); an all-zero row gives nulls.
    """
    with_total = _axis_totals(m, axis, F.sum(F.col("val") * F.col("val")), method)
    return with_total.select("row", "col", F.try_divide(F.col("val"), F.col("_total")).alias("val"))


def normalize_l2(m: DataFrame, axis: str = "row", method: str = "join") -> DataFrame:
    """Scale each row (or column) to unit Euclidean length; an all-zero row gives nulls."""
    with_total = _axis_totals(m, axis, F.sum(F.col("val") * F.col("val")), method)
    return with_total.select("row", "col", F.try_divide(F.col("val"), F.sqrt("_total")).alias("val"))


def pack(m: DataFrame, axis: str = "col") -> DataFrame:
    """One row per column (or row) with its `(other index, val)` cells, for inspection.

    Cells keep repeats and are ordered by the other index, then value with
    nulls first.  Each packed list lives in one row, so use it for inspection
    of bounded columns; the flat cells stay the storage form.
    """
    _check_axis(axis)
    other = _other(axis)
    return m.groupBy(axis).agg(
        F.sort_array(F.collect_list(F.struct(F.col(other), F.col("val")))).alias("cells")
    )


def cell_dot_product(u: DataFrame, v: DataFrame) -> DataFrame:
    """Dense product cells from packed rows of U and packed columns of V, paired by position.

    U row r's cells ordered by (col, val) give u1..un; V column c's cells
    ordered by (row, val) give w1..wm; cell (r, c) = u1*w1 + ... + un*wn.
    Indices are ignored, the tail of a longer column is ignored, a shorter
    column (m < n) or a null factor gives null.  Positions are an equi-join
    key; the few position keys are hot by nature, so the join is salted.
    """
    pos_u = Window.partitionBy("row").orderBy("col", "val")
    pos_v = Window.partitionBy("col").orderBy("row", "val")
    uu = u.select(
        F.col("row").alias("_r"),
        F.row_number().over(pos_u).alias("_pu"),
        F.count(F.lit(1)).over(Window.partitionBy("row")).alias("_n"),
        F.col("val").alias("_u"),
    )
    ww = v.select(
        F.col("col").alias("_c"),
        F.row_number().over(pos_v).alias("_pw"),
        F.count(F.lit(1)).over(Window.partitionBy("col")).alias("_m"),
        F.col("val").alias("_w"),
    )
    terms = skew_join(uu, ww, "_pu", "_pw", "inner")
    agg = terms.groupBy("_r", "_c").agg(
        F.sum(F.col("_u") * F.col("_w")).alias("_s"),
        F.max(F.when(F.col("_u").isNull() | F.col("_w").isNull(), 1).otherwise(0)).alias("_null"),
        F.max("_n").alias("_n"),
        F.max("_m").alias("_m"),
    )
    return agg.select(
        F.col("_r").alias("row"),
        F.col("_c").alias("col"),
        F.when((F.col("_m") < F.col("_n")) | (F.col("_null") == 1), F.lit(None).cast("double"))
        .otherwise(F.col("_s"))
        .alias("val"),
    )


def vector_max_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Largest |new - old| over ids present in both vectors (one row; none if no pair)."""
    o = old.select(F.col("i").alias("_i"), F.col("val").alias("_old"))
    n = new.select(F.col("i").alias("_j"), F.col("val").alias("_new"))
    pairs = o.join(n, o["_i"] == n["_j"]).where(F.col("_old").isNotNull() & F.col("_new").isNotNull())
    return pairs.groupBy().agg(F.max(F.abs(F.col("_new") - F.col("_old"))).alias("max_diff")).where(
        F.col("max_diff").isNotNull()
    )


def vector_renormalize(v: DataFrame) -> DataFrame:
    """Scale a vector so its non-null values sum to 1; a zero sum gives nulls.

    The total is one scalar, computed by a global aggregate and passed back as
    a literal.
    """
    total = v.agg(F.sum("val")).first()[0]
    if total is None:
        return v.select("i", F.lit(None).cast("double").alias("val"))
    return v.select("i", F.try_divide(F.col("val"), F.lit(float(total))).alias("val"))
