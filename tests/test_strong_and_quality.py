"""Strong components, cluster quality and tracking against brute force, edge checks, and streams that stop and go on."""

import datetime
import random
from collections import Counter

import pytest

from graphloom.operators import clusters, graph
from graphloom.sources import tables
from graphloom.streaming import health


@pytest.fixture()
def salted(spark):
    """Every key with a good share of the rows counts as hot."""
    spark.conf.set("graphloom.skew.keyRows", "5")
    yield
    spark.conf.unset("graphloom.skew.keyRows")


def components_by_hand(pairs):
    after = {}
    for a, b in pairs:
        if b is not None:
            after.setdefault(a, set()).add(b)
            after.setdefault(b, set())

    def reached(start):
        seen, todo = {start}, [start]
        while todo:
            new = after[todo.pop()] - seen
            seen |= new
            todo += new
        return seen

    reach = {v: reached(v) for v in after}
    groups = {v: {w for w in reach[v] if v in reach[w]} for v in after}
    return sorted((v, min(g), len(g)) for v, g in groups.items())


def test_quality_equals_brute_force_with_a_hot_member(spark, salted):
    rng = random.Random(12)
    ids = ["HOT", *"abcdefghij"]
    held = {c: {"HOT", *rng.sample("abcdefghij", 3)} for c in range(1, 25)} | {50: {"alone"}}
    stored = Counter((rng.choice(ids), rng.choice(ids)) for _ in range(200))
    stored = {(a, b): n for (a, b), n in stored.items() if a != b}
    rows = spark.createDataFrame([(c, m) for c, ms in held.items() for m in ms], "cluster_id long, asin string")
    links = spark.createDataFrame([(a, b, n) for (a, b), n in stored.items()], "src string, dst string, n long")
    want = []
    for c, ms in held.items():
        stay = sum(n for (a, b), n in stored.items() if a in ms and b in ms)
        out = sum(n for (a, b), n in stored.items() if a in ms and b not in ms)
        come = sum(n for (a, b), n in stored.items() if a not in ms and b in ms)
        want.append((c, len(ms), stay, out, come, stay / (stay + out + come) if stay + out + come else None))
    assert sorted(map(tuple, clusters.quality(rows, links, clusters.inner_links(rows, links)).collect())) == want


def test_a_cluster_continues_the_most_similar_earlier_one(spark):
    new = [(1, "a"), (1, "b"), (1, "c"), (2, "x"), (3, "a"), (3, "d")]
    old = [("10", "a"), ("10", "b"), ("9", "a"), ("9", "d"), ("9", "e"), ("8", "a"), ("8", "d"), ("8", "f")]
    got = clusters.track(
        spark.createDataFrame(new, "cluster_id long, asin string"), spark.createDataFrame(old, "previous string, asin string")
    )
    assert sorted(map(tuple, got.collect())) == [(1, 3, "10", 2, 2 / 3), (2, 1, None, 0, 0.0), (3, 2, "8", 2, 2 / 3)]


def test_edge_faults_come_in_order_and_sound_edges_pass_again(spark, salted):
    nodes = spark.createDataFrame([("a",), ("b",), ("b",), ("",)], "asin string")
    rows = [("a", None), ("x", None), ("x", "x"), ("a", "a"), ("a", "x"), ("x", "a"), ("a", "b"), ("a", "b"), ("b", ""), ("a", "B")]
    checked = graph.edge_faults(spark.createDataFrame(rows * 2, "src string, dst string"), nodes)
    faults = ["missing", "missing", "loop", "loop", "unknown", "unknown", None, None, None, "unknown"]
    assert Counter(map(tuple, checked.collect())) == Counter((*r, f) for r, f in zip(rows * 2, faults * 2))
    assert graph.edge_faults(checked.where("reason is null"), nodes).where("reason is not null").count() == 0


ITEM = "title string, maker string, price double, rating double, raters int, links array<string>, crawled_at timestamp"


def test_crawl_health_counts_go_on_after_a_stop(spark, tmp_path):
    utc = datetime.timezone.utc
    late = datetime.datetime(2024, 3, 1, 23, 59, 59, 999999, tzinfo=utc)
    rows = [("", None, 0.0, float("nan"), None, [""], late), (None, "m", None, None, 1, [], late + datetime.timedelta(microseconds=1))]
    source, out, checkpoint = (str(tmp_path / n) for n in ("items", "out", "checkpoint"))
    spark.createDataFrame(rows, ITEM).coalesce(1).write.parquet(source)
    first, second = datetime.date(2024, 3, 1), datetime.date(2024, 3, 2)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = health.health_stream_job(spark, source, out, checkpoint).collect()
        assert sorted(map(tuple, got)) == [(first, 1, 0, 1, 0, 0, 1, 0), (second, 1, 1, 0, 1, 1, 0, 1)]
        assert sorted(health.health_stream_job(spark, source, out, checkpoint).collect()) == sorted(got)
        spark.createDataFrame(rows[:1], ITEM).coalesce(1).write.mode("append").parquet(source)
        again = health.health_stream_job(spark, source, out, checkpoint).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(tuple, again)) == [(first, 2, 0, 2, 0, 0, 2, 0), (second, 1, 1, 0, 1, 1, 0, 1)]
