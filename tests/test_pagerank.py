"""PageRank on hand-checked graphs: the project's rules and the textbook options."""

import pytest
from pyspark.sql import functions as F

from graphloom.operators import graph as gr
from tests.graphs import CATHEDRAL, edges_df

CATHEDRAL_DEFAULT = [0.056514, 0.072766, 0.063951, 0.045102, 0.063349, 0.069732, 0.053681, 0.078331,
                     0.059111, 0.042095, 0.060740, 0.072766, 0.074694, 0.115506, 0.071660]
CATHEDRAL_FIXED = [0.056798, 0.075467, 0.060994, 0.046069, 0.060350, 0.071702, 0.053362, 0.080378,
                   0.057570, 0.040526, 0.059717, 0.074557, 0.073301, 0.119501, 0.069707]


def test_self_loop_matrix_uses_in_degree(spark):
    m = gr.transition_matrix_self_loops(edges_df(spark, CATHEDRAL))
    sums = {r.col: r.s for r in m.groupBy("col").agg(F.sum("val").alias("s")).collect()}
    assert round(sums["8"], 9) == 1.2 and round(sums["9"], 9) == 0.75
    assert all(round(v, 9) == 1.0 for k, v in sums.items() if k not in ("8", "9"))
    small = gr.transition_matrix_self_loops(edges_df(spark, [("a", "b"), ("b", "a"), ("b", "c"), ("s", "a")]))
    assert small.count() == 6
    sums = {r.col: r.s for r in small.groupBy("col").agg(F.sum("val").alias("s")).collect()}
    assert "s" not in sums
    assert sums["a"] == pytest.approx(2 / 3) and sums["b"] == pytest.approx(1.5) and sums["c"] == pytest.approx(0.5)
    out = gr.transition_matrix_self_loops(edges_df(spark, CATHEDRAL), degree="out")
    assert all(round(r.s, 9) == 1.0 for r in out.groupBy("col").agg(F.sum("val").alias("s")).collect())
