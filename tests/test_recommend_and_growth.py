"""Recommendations, cluster overlaps and the growing graph against brute force, with hot keys and reruns."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from graphloom.operators import clusters, recommend
from graphloom.plans.growing_graph import GrowingGraph


@pytest.fixture()
def salted(spark):
    """Every key with a good share of the rows counts as hot."""
    spark.conf.set("graphloom.skew.keyRows", "5")
    yield
    spark.conf.unset("graphloom.skew.keyRows")


def related_by_hand(pairs, k):
    links = {(a, b) for a, b in pairs if b is not None and a != b}
    out, rows = defaultdict(set), []
    for a, b in links:
        out[a].add(b)
    for a in list(out):
        paths = Counter(b for m in out[a] for b in out.get(m, ()) if b != a and b not in out[a])
        best = sorted(paths.items(), key=lambda p: (-p[1], p[0]))[:k]
        rows += [(a, place, b, n) for place, (b, n) in enumerate(best, 1)]
    return sorted(rows)


def test_related_products_with_a_hot_product_in_between(spark, salted):
    rng = random.Random(4)
    ids = [f"{n:03d}" for n in range(60)] + ["", "a", "A"]
    pairs = [(a, "HOT") for a in ids] + [("HOT", b) for b in ids[:30]]
    pairs += [(rng.choice(ids), rng.choice(ids)) for _ in range(300)] + [("a", None), ("a", "a")]
    edges = spark.createDataFrame(pairs + pairs[:50], "src string, dst string")
    got = sorted(map(tuple, recommend.related(edges, 4).collect()))
    assert got == related_by_hand(pairs, 4)
    assert recommend.related(edges.limit(0)).count() == 0


def test_paths_are_shared_by_more_tasks_as_they_grow(spark, monkeypatch):
    rng = random.Random(8)
    pairs = [(str(rng.randrange(80)), str(rng.randrange(80))) for _ in range(900)]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    monkeypatch.setattr(recommend, "TASK_PATHS", 500)
    rows = recommend.related(edges, 3)
    assert rows.rdd.getNumPartitions() > 15
    assert sorted(map(tuple, rows.collect())) == related_by_hand(pairs, 3)


def test_overlaps_with_a_member_of_every_cluster(spark, salted):
    rng = random.Random(5)
    held = {c: {"HOT", *rng.sample("abcdefghijkl", rng.randint(0, 6))} for c in range(1, 40)} | {99: {"z"}}
    rows = spark.createDataFrame([(c, m) for c, ms in held.items() for m in ms], "cluster_id long, asin string")
    want = [(a, b, len(held[a] & held[b])) for a, b in itertools.combinations(held, 2) if held[a] & held[b]]
    assert sorted(map(tuple, clusters.overlaps(rows).collect())) == sorted(want)


def test_leaders_without_ranks_and_with_ties(spark):
    rows = spark.createDataFrame([(1, "b"), (1, "a"), (1, "c"), (2, "c"), (3, "b")], "cluster_id long, asin string")
    ranks = spark.createDataFrame([("a", 2.0), ("b", 2.0), ("c", None), ("x", 4.0)], "i string, val double")
    nodes = spark.createDataFrame([("a", "Z"), ("a", "Y"), ("a", None), ("c", "C")], "asin string, title string")
    got = sorted(map(tuple, clusters.leaders(rows, ranks, nodes).select(
        "cluster_id", "members", "ranked", "total_rank", "leader", "title").collect()))
    assert got == [(1, 3, 2, 0.5, "a", "Y"), (2, 1, 0, None, None, None), (3, 1, 1, 0.25, "b", None)]


ITEM = "item_seq long, asin string, title string, maker string, price double, rating double, raters int, links array<string>"


def item(seq, asin, price, links):
    return (seq, asin, f"{asin} {seq}", None, price, None, None, links)


def test_a_graph_grows_once_by_the_same_items(spark, tmp_path):
    graph = GrowingGraph(spark, str(tmp_path / "graph"))
    nodes = spark.createDataFrame([item(0, "old", 1.0, [])], ITEM)
    edges = spark.createDataFrame([("old", "new"), ("old", None)], "src string, dst string")
    with pytest.raises(ValueError):
        graph.add(nodes)
    graph.start(nodes, edges)
    first = spark.createDataFrame(
        [
            item(1, "new", None, ["old"]),
            item(3, "new", 3.0, ["late"]),
            item(2, "new", 2.0, ["old", "old", "new", "far", None]),
            item(4, "old", 1.0, ["new"]),
            item(5, "next", 1.0, ["new"]),
        ],
        ITEM,
    )
    assert graph.add(first) == {"nodes": 2, "edges": 4}
    assert graph.add(first) == {"nodes": 0, "edges": 0}
    assert sorted(graph.edges.collect(), key=str) == sorted(
        [("old", "new"), ("old", None), ("new", "old"), ("new", "old"), ("new", "new"), ("next", "new")], key=str
    )
    assert Counter(r.title for r in graph.nodes.collect()) == Counter(["old 0", "new 2", "next 5"])
    assert graph.add(spark.createDataFrame([item(6, "far", 1.0, ["next", "nowhere"])], ITEM)) == {"nodes": 1, "edges": 1}
    assert spark.read.parquet(f"{graph.folder}/num_vertices").first().n == 4


def test_an_interrupted_update_is_repeated_whole(spark, tmp_path, monkeypatch):
    graph = GrowingGraph(spark, str(tmp_path / "graph"))
    items = spark.createDataFrame([item(1, "a", 1.0, ["b"]), item(2, "b", 1.0, ["a"])], ITEM)
    graph.start(items.limit(0), spark.createDataFrame([], "src string, dst string"))
    save = graph._nodes.save_round
    monkeypatch.setattr(graph._nodes, "save_round", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped here")))
    with pytest.raises(RuntimeError):
        graph.add(items)
    assert graph.edges.count() == 0
    monkeypatch.setattr(graph._nodes, "save_round", save)
    assert graph.add(items) == {"nodes": 2, "edges": 2}
    assert graph.edges.count() == 2
