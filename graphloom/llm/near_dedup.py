"""Near-duplicate documents: many MinHash minima in bands, checked on full shingle sets.

1. One pass over the whole texts gives each document the id of its shingle set
   and one key per band of universal-hash minima.  Documents with equal sets
   become one vertex, so large groups of copies shrink before anything else.
2. Sets that share a band key are candidates.  Each is first compared with one
   leader among its partners; the verified links are joined up.
3. Sets that still have candidates in other components are banded again with
   longer bands, and all pairs that share one of those keys and whose bit sketches
   agree well enough are compared too.  A large group that is already joined, or
   whose texts share only a passage, costs little more.
4. Links are confirmed on the full shingle sets before they count.
"""

from __future__ import annotations

import functools
import hashlib
import math
import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.components import components
from graphloom.llm.rows import only
from graphloom.llm.scratch import Scratch
from graphloom.llm.text import scramble, shingle_sets

#: Minima per band and bands: a pair at similarity 0.75 shares a key with probability 0.9999.
BANDING = (5, 36)
#: The longer bands for what the leaders leave open: 0.999 at 0.75.  One bit of each of their
#: minima also goes into a sketch; a pair may differ in as many bits as 0.75 allows, plus 3.3
#: standard deviations.
FINE_BANDING = (8, 128)
_BITS = FINE_BANDING[0] * FINE_BANDING[1]
#: Rounds in which every set is compared with one leader before all open candidates are.
LEADER_ROUNDS = 2
_CELLS_AT_ONCE = 1 << 18


class MinHash:
    """Minima of universal hashes x -> a * x + b modulo 2**32, joined to one key per band."""

    def __init__(self, rows: int, bands: int):
        random = np.random.default_rng([rows, bands])
        self.rows, self.bands = rows, bands
        self.a = random.integers(0, 2**31, rows * bands, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.b = random.integers(0, 2**32, rows * bands, dtype=np.uint32)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        x = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
        low = np.full(len(self.a), 2**32 - 1, np.uint32)
        step = max(1, _CELLS_AT_ONCE // len(self.a))
        for s in range(0, len(x), step):
            low = np.minimum(low, (x[s : s + step] * self.a + self.b).min(axis=0))
        return low

    def keys(self, minima: np.ndarray) -> np.ndarray:
        """64-bit keys, one row per row of minima and one column per band; keys of different bands differ."""
        parts = minima.reshape(len(minima), self.bands, self.rows).astype(np.uint64)
        keys = np.broadcast_to(np.arange(1, self.bands + 1, dtype=np.uint64), parts.shape[:2])
        for r in range(self.rows):
            keys = scramble(keys + parts[:, :, r])
        return keys.view(np.int64)


def _lists(values: np.ndarray, lengths) -> pa.ListArray:
    ends = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _fingerprints(batches):
    banding = MinHash(*BANDING)
    for batch in batches:
        ids, keys, sizes = [], [np.empty(0, np.int64)], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            if len(shingles):
                digest = hashlib.blake2b(shingles.tobytes(), digest_size=8).digest()
                ids.append(int.from_bytes(digest, "little", signed=True))
                keys.append(banding.keys(banding.minima(shingles)[None])[0])
            else:
                ids.append(None)
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "text_key": batch.column("text_key"),
                "n_shingles": pa.array(sizes, pa.int64()),
                "set_id": pa.array(ids, pa.int64()),
                "bands": _lists(np.concatenate(keys), [banding.bands if n else 0 for n in sizes]),
            }
        )


def _sets(batches):
    for batch in batches:
        sets = list(shingle_sets(batch.column("text")))
        values = np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)
        yield pa.record_batch({"set_id": batch.column("set_id"), "shingles": _lists(values, [len(s) for s in sets])})


def _fine_keys(batches):
    banding = MinHash(*FINE_BANDING)
    for batch in batches:
        sets = [np.asarray(s).view(np.uint64) for s in batch.column("shingles").to_numpy(zero_copy_only=False)]
        if not sets:
            continue
        minima = np.stack([banding.minima(s) for s in sets])
        sketch = np.packbits((minima >> np.uint32(10) & np.uint32(1)).astype(bool), axis=1).view(np.int64)
        yield pa.record_batch(
            {
                "set_id": batch.column("set_id"),
                "bands": _lists(banding.keys(minima).ravel(), [banding.bands] * len(sets)),
                "sketch": _lists(sketch.ravel(), [sketch.shape[1]] * len(sets)),
            }
        )


def _may_reach(similarity: float) -> F.Column:
    """Whether the sketches of x and y differ in few enough bits."""
    same = (1 + similarity) / 2
    most = _BITS * (1 - same) + 3.3 * math.sqrt(_BITS * same * (1 - same))
    words = [F.bit_count(F.col("x.sketch")[k].bitwiseXOR(F.col("y.sketch")[k])) for k in range(_BITS // 64)]
    return functools.reduce(operator.add, words) <= most


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text"
    )


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of set ids whose full sets reach the similarity."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("xs"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("ys"))
    common = F.size(F.array_intersect("xs", "ys"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(100 * common >= round(100 * similarity) * (F.size("xs") + F.size("ys") - common))
        .select("a", "b")
    )


def _leader_pairs(members: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """One pair (a, b) per set: with the leader of another component that it shares most keys with.

    The leader of a key is the member that meets most others over all its keys,
    which in a family of edited copies is the text they were made from.
    """
    count = members.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    count = count.select(F.col("key").bitwiseXOR(F.lit(0)).alias("k"), "size")
    met = members.join(count, F.col("key") == F.col("k")).groupBy("set_id").agg(F.sum("size").alias("met"))
    met = met.select(F.col("set_id").bitwiseXOR(F.lit(0)).alias("s"), "met")
    counted = scratch.save(name, members.join(met, F.col("set_id") == F.col("s")).drop("s"))
    leader = counted.groupBy("key").agg(F.max(F.struct("met", "set_id", "component")).alias("lead"))
    leader = leader.select(F.col("key").bitwiseXOR(F.lit(0)).alias("k"), "lead")
    return (
        counted.join(leader, F.col("key") == F.col("k"))
        .where("component != lead.component")
        .groupBy("set_id", F.col("lead.set_id").alias("leader"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("set_id").alias("a"))
        .agg(F.max_by("leader", F.struct("n", "leader")).alias("b"))
    )


def _still_open(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members with their new components, of the keys that still hold more than one."""
    now = members.drop("component").join(groups, F.col("set_id") == F.col("id"), "left")
    now = now.select("key", "set_id", "n", F.coalesce("component", "set_id").alias("component"))
    mixed = now.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = mixed.where("low != high").select(F.col("key").bitwiseXOR(F.lit(0)).alias("k"))
    return now.join(mixed, F.col("key") == F.col("k")).drop("k")


def near_duplicates(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """One row per row of `docs` (doc_id, text): its group of near-duplicates.

    Returns doc_id, text_key (xxhash64 of the text), n_shingles, group (a number
    that only the rows of one group share, null without shingles), component_id
    (smallest doc_id of the group) and kept (doc_id = component_id).  Documents
    are linked when their sets of five-word shingles have a Jaccard similarity
    of at least `similarity`.  Null, empty and blank texts have no shingles and
    stay alone.  Repeated rows share a group; a null doc_id is never the name
    of a group unless the group has no other.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near-dedup")
    prints = scratch.save(
        "fingerprints",
        _keyed(docs).mapInArrow(
            _fingerprints,
            "doc_id long, text_key long, n_shingles long, set_id long, bands array<long>",
        ),
    )
    found = prints.where("set_id is not null")
    keys = found.select("set_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
    shared = shared.where("low != high").select(F.col("key").bitwiseXOR(F.lit(0)).alias("k"))
    members = scratch.save(
        "members", keys.join(shared, F.col("key") == F.col("k")).select("key", "set_id").distinct()
    )
    sources = (
        found.join(members.select("set_id").distinct(), "set_id", "left_semi")
        .groupBy("set_id")
        .agg(F.min(F.struct("text_key", "doc_id")).alias("source"))
        .select("set_id", "source.*")
    )
    sets = scratch.save(
        "sets",
        _keyed(docs)
        .join(sources.withColumnRenamed("doc_id", "source_id"), "text_key")
        .where(F.col("doc_id").eqNullSafe(F.col("source_id")))
        .select("set_id", "text")
        .mapInArrow(_sets, "set_id long, shingles array<long>")
        .dropDuplicates(["set_id"]),
    )

    sizes = sets.select("set_id", F.size("shingles").alias("n"))
    labelled = scratch.save(
        "open-0", members.join(sizes, "set_id").select("key", "set_id", "n", F.col("set_id").alias("component"))
    )
    links = []
    for step in range(1, LEADER_ROUNDS + 1):
        pairs = _leader_pairs(labelled, scratch, f"counted-{step}")
        links.append(scratch.save(f"links-{step}", _verified(pairs, sets, similarity)))
        groups = components(functools.reduce(DataFrame.union, links), scratch, f"groups-{step}")
        labelled = scratch.save(f"open-{step}", _still_open(labelled, groups))
        scratch.drop(f"open-{step - 1}", f"counted-{step}")
    alone = labelled.groupBy(F.col("set_id").alias("s")).agg(F.max("n").alias("n"), F.max("component").alias("component"))
    fine = scratch.save(
        "fine",
        sets.join(alone, F.col("set_id") == F.col("s"))
        .select("set_id", "shingles")
        .mapInArrow(_fine_keys, "set_id long, bands array<long>, sketch array<long>"),
    )
    rekeyed = fine.select("set_id", F.explode("bands").alias("key")).join(alone, F.col("set_id") == F.col("s")).drop("s")
    sketches = fine.select(F.col("set_id").alias("s"), "sketch")
    held = (
        _still_open(rekeyed, groups)
        .groupBy("set_id")
        .agg(F.max("n").alias("n"), F.max("component").alias("component"), F.sort_array(F.collect_list("key")).alias("keys"))
        .join(sketches, F.col("set_id") == F.col("s"))
        .drop("s")
    )
    placed = held.select("*", F.posexplode("keys").alias("place", "key"))
    rest = scratch.save(
        "rest", placed.withColumn("earlier", F.slice("keys", F.lit(1), F.col("place"))).drop("keys", "place")
    )
    x, y = rest.alias("x"), rest.alias("y")
    # a pair is compared at the first key that it shares, so it comes out once
    pairs = (
        x.join(y, F.col("x.key") == F.col("y.key"))
        .where("x.set_id < y.set_id and x.component != y.component")
        .where(F.least("x.n", "y.n") >= similarity * F.greatest("x.n", "y.n"))
        .where(_may_reach(similarity))
        .where(~F.arrays_overlap("x.earlier", "y.earlier"))
        .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
    )
    more = scratch.save("more-links", _verified(pairs, sets, similarity))
    final = components(
        more.union(groups.select(F.col("id").alias("a"), F.col("component").alias("b"))), scratch, "final"
    )
    scratch.drop("sets", "members", "fine", "rest", f"open-{LEADER_ROUNDS}")

    vertices = found.groupBy("set_id").agg(F.min("doc_id").alias("low_id"))
    named = vertices.join(final, F.col("set_id") == F.col("id"), "left").select(
        "set_id", "low_id", F.coalesce("component", "set_id").alias("component")
    )
    named = scratch.save("named", named)
    names = named.groupBy("component").agg(F.min("low_id").alias("component_id"))
    names = named.join(
        names.select(F.col("component").bitwiseXOR(F.lit(0)).alias("c"), "component_id"), F.col("component") == F.col("c")
    ).select(F.col("set_id").alias("s"), F.col("component").alias("group"), "component_id")
    names = scratch.save("names", names)
    component = F.coalesce("component_id", "doc_id")
    return prints.join(names, F.col("set_id") == F.col("s"), "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        "group",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """`docs` with one row of each group of near-duplicates; all columns stay, and so do texts without words."""
    kept = near_duplicates(docs, similarity).where("kept")
    blank = F.when(F.col("group").isNull(), F.struct("doc_id", "text_key"))
    one = kept.groupBy("group", blank.alias("blank")).agg(F.min(F.struct("doc_id", "text_key")).alias("one"))
    return only(docs, one.select("one.*"))
