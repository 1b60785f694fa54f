"""Markov clustering on hand-checked graphs, and the cluster read-outs."""

import itertools

from graphloom.operators import clusters as cl


def member_sets(matrix):
    return {frozenset(r.members) for r in cl.extract(matrix).collect()}


def rng(a, b):
    return {str(k) for k in range(a, b + 1)}


def test_numbering_follows_member_lists(spark):
    clusters = spark.createDataFrame(
        [(["b"],), (["a", "b"],), (["a"],), (["a", "c"],), (["10", "2"],)], "members array<string>"
    )
    got = [(r.cluster_id, r.members) for r in cl.number(clusters.repartition(3)).orderBy("cluster_id").collect()]
    assert got == [(1, ["10", "2"]), (2, ["a"]), (3, ["a", "b"]), (4, ["a", "c"]), (5, ["b"])]


def test_label_recounts_and_sorts_items(spark):
    numbered = spark.createDataFrame([(1, ["x", "y", "z"]), (2, ["q", "r", "s"])], "cluster_id long, members array<string>")
    nodes = spark.createDataFrame([("x", "T2"), ("x", None), ("y", "Y")], "asin string, title string")
    got = {r.cluster_id: (r.size, [tuple(i) for i in r.items]) for r in cl.label(numbered, nodes).collect()}
    assert got == {1: (3, [("x", None), ("x", "T2"), ("y", "Y")])}
