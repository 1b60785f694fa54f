"""Sparse matrix algebra against dense NumPy algebra, and skew-salted joins against plain ones."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from graphloom.operators import joins
from graphloom.operators import matrix as mx
from tests.conftest import assert_same_rows, rows_of_spark

cells_strategy = st.lists(
    st.tuples(st.integers(0, 4), st.integers(0, 4), st.integers(-3, 3).map(float)), min_size=1, max_size=20,
    unique_by=lambda c: (c[0], c[1]),
)


def to_df(spark, cells):
    return spark.createDataFrame([(str(r), str(c), v) for r, c, v in cells], "row string, col string, val double")


def dense(cells, n=5):
    a = np.zeros((n, n))
    for r, c, v in cells:
        a[r, c] += v
    return a


def from_df(df, n=5):
    a = np.zeros((n, n))
    for r in df.collect():
        a[int(r.row), int(r.col)] += r.val
    return a


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(cells_strategy, cells_strategy)
def test_product_sum_difference_match_dense(spark, a, b):
    A, B = to_df(spark, a), to_df(spark, b)
    assert np.allclose(from_df(mx.product(A, B)), dense(a) @ dense(b))
    assert np.allclose(from_df(mx.add(A, B)), dense(a) + dense(b))
    assert np.allclose(from_df(mx.subtract(A, B)), dense(a) - dense(b))


@SETTINGS
@given(cells_strategy)
def test_normalized_columns_sum_to_one(spark, a):
    positive = [(r, c, abs(v) + 1.0) for r, c, v in a]
    m = mx.normalize(to_df(spark, positive), "col")
    sums = m.groupBy("col").agg(F.sum("val").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-12 for r in sums)
    w = mx.normalize(to_df(spark, positive), "col", method="window")
    assert_same_rows(rows_of_spark(w), rows_of_spark(m))


def test_normalize_rejects_unknown_axis(spark):
    with pytest.raises(ValueError):
        mx.normalize(to_df(spark, [(0, 0, 1.0)]), "diagonal")


def test_sumsq_and_l2(spark):
    m = to_df(spark, [(0, 0, 3.0), (0, 1, 4.0), (1, 0, 0.0)])
    got = {(r.row, r.col): r.val for r in mx.normalize_sumsq(m).collect()}
    assert got[("0", "0")] == pytest.approx(0.12) and got[("0", "1")] == pytest.approx(0.16) and got[("1", "0")] is None
    got = {(r.row, r.col): r.val for r in mx.normalize_l2(m).collect()}
    assert got[("0", "0")] == pytest.approx(0.6) and got[("0", "1")] == pytest.approx(0.8)


def test_cell_dot_product_pairs_by_position(spark):
    u = to_df(spark, [(0, 5, 1.0), (0, 7, 2.0), (1, 1, 3.0)])
    v = spark.createDataFrame([("a", "0", 10.0), ("b", "0", 100.0), ("z", "1", 1.0)], "row string, col string, val double")
    got = {(r.row, r.col): r.val for r in mx.cell_dot_product(u, v).collect()}
    assert got == {("0", "0"): 210.0, ("0", "1"): None, ("1", "0"): 30.0, ("1", "1"): 3.0}


def test_salted_joins_equal_plain_joins(spark):
    rows = [(str(i % 3 if i % 2 else 0), str(i % 7), float(i)) for i in range(400)]
    a = spark.createDataFrame(rows, "row string, col string, val double")
    plain = {k: rows_of_spark(f()) for k, f in {
        "product": lambda: mx.product(a, a),
        "normalize": lambda: mx.normalize(a, "row"),
    }.items()}
    spark.conf.set(joins.KEY_ROWS_CONF, "5")
    try:
        assert joins.hot_keys(a, "row"), "expected hot keys at a threshold of 5 rows"
        assert_same_rows(rows_of_spark(mx.product(a, a)), plain["product"])
        assert_same_rows(rows_of_spark(mx.normalize(a, "row")), plain["normalize"])
        semi = joins.skew_join(a, a.select(F.col("row").alias("k")).distinct(), "row", "k", "left_semi")
        assert semi.count() == a.count()
    finally:
        spark.conf.unset(joins.KEY_ROWS_CONF)


def test_hot_keys_are_relative_to_all_rows(spark):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # one key holds half of the rows; all others hold one row each
    rows = spark.range(400 * parts).selectExpr("if(id % 2 = 0, -1, id) as k")
    spark.conf.set(joins.KEY_ROWS_CONF, "2")
    try:
        for total in (None, 400 * parts):
            ((key, salts),) = joins.hot_keys(rows, "k", total)
            assert key == -1 and parts <= salts <= 2 * parts + 1
        assert joins.hot_keys(rows.where("k > 0").limit(0), "k") == []
    finally:
        spark.conf.unset(joins.KEY_ROWS_CONF)
