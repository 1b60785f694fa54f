"""Near-duplicate vectors by sorted projection passes.

Every pass orders all vectors lexicographically by its own concatenated random
hashes (signs of random projections), compares each block of neighbours with
the next one, and keeps the verified links of a block as a star.  It also measures
how crowded the order is around each vector, and so how likely a partner of the
vector was missed.  Vectors for which that is still too likely go through more
passes among themselves, and those that no pass would tell apart are all compared.
The links together give the components.  Inside a component every link is
then counted exactly: members close enough to the component's centre are known
to be linked with each other, so even very large tight groups need no pairs,
and the others are compared in bounded tiles.
"""

from __future__ import annotations

import functools
import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.components import components
from graphloom.llm.scratch import Scratch

HASH_BITS = 32
BLOCK = 1024
TILE = 2048
#: From so many blocks on, vectors that can only meet their own component are left out before all others are compared.
MANY_BLOCKS = 32


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)


def _unit_vectors(batches):
    """Drop unusable vectors; scale the rest to length 1 and name equal directions alike."""
    for batch in batches:
        ids, names, units = [], [], []
        for i, v in zip(batch.column("vec_id").to_pylist(), batch.column("v").to_pylist(), strict=True):
            v = np.array([np.nan] if v is None or None in v else v, np.float64)
            top = np.abs(v).max(initial=0.0)
            if not (0 < top < np.inf):
                continue
            v = v / top
            v = v / math.sqrt(float(v @ v)) + 0.0
            ids.append(i)
            digest = hashlib.blake2b(v.tobytes(), digest_size=8).digest()
            names.append(int.from_bytes(digest, "little", signed=True))
            units.append(v)
        yield pa.record_batch(
            {
                "vec_id": pa.array(ids, pa.int64()),
                "point": pa.array(names, pa.int64()),
                "unit": pa.array(units, pa.list_(pa.float64())),
            }
        )


def _pass_keys(first: int, passes: int):
    """Each vector once per pass from `first` on, with that pass's hash as a sortable number."""

    def keyed(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            by_length: dict[int, list[int]] = {}
            for row, n in enumerate(batch.column("unit").value_lengths().to_pylist()):
                by_length.setdefault(n, []).append(row)
            for n, rows in by_length.items():
                part = batch.take(pa.array(rows))
                units = _matrix(part.column("unit"))
                for p in range(first, first + passes):
                    planes = np.random.default_rng([p, n]).standard_normal((n, HASH_BITS))
                    bits = (units @ planes > 0).astype(np.int64)
                    key = bits @ (1 << np.arange(HASH_BITS, dtype=np.int64)[::-1])
                    yield pa.record_batch(
                        {
                            "pass": pa.array(np.full(len(rows), p), pa.int32()),
                            "dims": pa.array(np.full(len(rows), n), pa.int32()),
                            "key": pa.array(key),
                            "point": part.column("point"),
                            "unit": part.column("unit"),
                        }
                    )

    return keyed


def _stars(left: np.ndarray, ids: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """A spanning set of the links among one window of vectors."""
    linked = left @ left.T >= similarity
    np.fill_diagonal(linked, False)
    edges, open_ = [], linked.any(axis=1)
    while open_.any():
        reach = np.zeros(len(ids), bool)
        front = np.zeros(len(ids), bool)
        root = int(np.argmax(open_))
        front[root] = reach[root] = True
        while front.any():
            front = linked[front].any(axis=0) & ~reach
            reach |= front
        edges += [(int(ids[root]), int(i)) for i in ids[reach] if i != ids[root]]
        open_ &= ~reach
    return edges


def _joined(n: int, edges: np.ndarray) -> np.ndarray:
    """The smallest of n positions that each one reaches over the edges."""
    low = np.arange(n)
    while True:
        a, b = low[edges[:, 0]], low[edges[:, 1]]
        least, now = np.minimum(a, b), low.copy()
        np.minimum.at(now, a, least)
        np.minimum.at(now, b, least)
        now = now[now]
        if (now == low).all():
            return low
        low = now


def _bits_to_meet(keys: np.ndarray, low: np.ndarray, block: int, starts: bool) -> np.ndarray:
    """Leading bits that keep out all earlier rows that a row was neither compared with nor joined to.

    Rows before the first one are unknown unless the pass `starts` here; they share no more bits than the first.
    """
    n = len(keys)
    at = np.arange(n)
    other = np.maximum.accumulate(np.where(np.diff(low, prepend=low[:1]) != 0, at - 1, -1))
    past = np.maximum(at - block - 1, 0)
    nearest = np.where(at <= block, -1, np.where(low[past] != low, past, other[past]))
    differing = keys ^ keys[np.maximum(nearest, 0)]
    bits = HASH_BITS + 1 - np.frexp(differing.astype(np.float64))[1]
    return np.where((nearest < 0) & starts, 0, bits)


class _Stretch:
    """Consecutive rows of one pass, each compared with at least `block` rows before and after it."""

    def __init__(self, similarity: float, block: int, starts: bool):
        self.similarity, self.block, self.starts = similarity, block, starts
        self.points, self.keys, self.edges = [], [], [np.empty((0, 2), np.int64)]
        self.held, self.rows = None, 0

    def add(self, points: np.ndarray, keys: np.ndarray, units: np.ndarray) -> None:
        self.points.append(points)
        self.keys.append(keys)
        for k in range(0, len(units), self.block):
            new = units[k : k + self.block]
            both = new if self.held is None else np.concatenate((self.held, new))
            self.rows += len(new)
            edges = _stars(both, np.arange(self.rows - len(both), self.rows), self.similarity)
            self.edges.append(np.array(edges, np.int64).reshape(-1, 2))
            self.held = both[-self.block :]

    def found(self, ends: bool) -> pa.RecordBatch:
        """The links, and for each row the logarithm of the chance that this pass missed a partner of it."""
        points, keys, edges = map(np.concatenate, (self.points, self.keys, self.edges))
        low = _joined(len(points), edges)
        turned = (1 << HASH_BITS) - 1 - keys[::-1]
        bits = np.maximum(
            _bits_to_meet(keys, low, self.block, self.starts), _bits_to_meet(turned, low[::-1], self.block, ends)[::-1]
        )
        meet = np.where(bits > HASH_BITS, 0.0, (1 - math.acos(self.similarity) / math.pi) ** bits)
        missed = np.log1p(-np.minimum(meet, 1 - 1e-12))
        nothing = pa.nulls(len(points), pa.int64())
        return pa.record_batch(
            {
                "a": pa.array(np.concatenate((points[edges[:, 0]], points))),
                "b": pa.concat_arrays([pa.array(points[edges[:, 1]]), nothing]),
                "missed": pa.concat_arrays([pa.nulls(len(edges), pa.float64()), pa.array(missed)]),
            }
        )


def _window_links(similarity: float, block: int):
    """Compare each block of consecutive rows with itself and the block before it."""

    def links(batches):
        group = stretch = None
        for batch in batches:
            if not batch.num_rows:
                continue
            where = np.stack([batch.column("pass").to_numpy(), batch.column("dims").to_numpy()], axis=1)
            cuts = np.flatnonzero((where[1:] != where[:-1]).any(axis=1)) + 1
            points, keys = batch.column("point").to_numpy(), batch.column("key").to_numpy()
            for s, e in zip([0, *cuts.tolist()], [*cuts.tolist(), len(where)], strict=True):
                if tuple(where[s]) != group:
                    if stretch:
                        yield stretch.found(ends=True)
                    stretch = _Stretch(similarity, block, starts=group is not None)
                    group = tuple(where[s])
                stretch.add(points[s:e], keys[s:e], _matrix(batch.column("unit").slice(s, e - s)))
        if stretch:
            yield stretch.found(ends=False)

    return links


def _all_links(similarity: float):
    """A spanning set of the links among the vectors of two blocks."""

    def links(table: pa.Table) -> pa.Table:
        units = _matrix(table.column("unit").combine_chunks())
        ends = np.array(_stars(units, table.column("point").to_numpy(), similarity), np.int64).reshape(-1, 2)
        return pa.table({"a": pa.array(ends[:, 0]), "b": pa.array(ends[:, 1])})

    return links


def _sums(batches):
    """Per component, the sum of its vectors in this partition, one row per dimension."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        if batch.num_rows:
            for c, v in zip(batch.column("component").to_pylist(), batch.column("unit").to_numpy(zero_copy_only=False), strict=True):
                sums[c] = sums[c] + v if c in sums else np.array(v)
    for c, v in sums.items():
        yield pa.record_batch(
            {"component": pa.array([c] * len(v), pa.int64()), "at": pa.array(range(len(v)), pa.int32()), "x": pa.array(v)}
        )


def _tile_links(similarity: float):
    """Links between the rows of side 0 and of side 1 in one tile, counted for both ends."""

    def count(table: pa.Table) -> pa.Table:
        side = table.column("side").to_numpy()
        rows, cols = table.filter(pa.array(side == 0)), table.filter(pa.array(side == 1))
        if not rows.num_rows or not cols.num_rows:
            return pa.table({"point": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        a, b = (_matrix(t.column("unit").combine_chunks()) for t in (rows, cols))
        ids_a, ids_b = rows.column("point").to_numpy(), cols.column("point").to_numpy()
        linked = a @ b.T >= similarity
        linked &= ids_a[:, None] != ids_b[None, :]
        to_core = linked & cols.column("core").to_numpy(zero_copy_only=False)[None, :]
        weight_a, weight_b = rows.column("copies").to_numpy(), cols.column("copies").to_numpy()
        return pa.table(
            {
                "point": pa.array(np.concatenate((ids_a, ids_b))),
                "n": pa.array(np.concatenate((linked @ weight_b, weight_a @ to_core))),
            }
        )

    return count


def passes_for(rows: int, similarity: float, missed: float) -> int:
    """Passes after which evenly spread vectors miss a pair at the similarity limit with at most this probability.

    Two vectors meet in a pass when they agree on the leading bits that cut the
    table down to one block, so passes follow the table's size and the window stays fixed.
    """
    bits = max(0.0, math.log2(max(rows, 1) / BLOCK)) + 1
    meet = (1 - math.acos(similarity) / math.pi) ** bits
    return max(4, math.ceil(math.log(missed) / math.log(1 - meet)))


def _among_others(rows: DataFrame, groups: DataFrame, count: int, similarity: float, missed: float) -> DataFrame:
    """The `count` rows (point, unit) without those whose partners are surely all in their own component."""
    bits = min(HASH_BITS, math.ceil(math.log2(count)))
    apart = math.log1p(-((1 - math.acos(similarity) / math.pi) ** bits))
    passes = math.ceil(1.25 * math.log(missed) / apart)
    keys = rows.mapInArrow(_pass_keys(0, passes), "pass int, dims int, key long, point long, unit array<double>")
    keys = keys.select("pass", "dims", F.shiftright("key", HASH_BITS - bits).alias("cell"), "point")
    keys = keys.join(groups, F.col("point") == F.col("id"), "left").withColumn("component", F.coalesce("component", "point"))
    cells = keys.groupBy("pass", "dims", "cell").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = cells.where("low != high").select(F.col("pass").alias("p"), F.col("dims").alias("d"), F.col("cell").alias("c"))
    met = keys.join(mixed, (F.col("pass") == F.col("p")) & (F.col("dims") == F.col("d")) & (F.col("cell") == F.col("c")))
    met = met.groupBy(F.col("point").alias("q")).agg(F.count(F.lit(1)).alias("n"))
    return rows.join(met.where((passes - F.col("n")) * apart > math.log(missed)), F.col("point") == F.col("q"), "left_semi")


def _spanning_links(points: DataFrame, similarity: float, missed: float, scratch: Scratch) -> DataFrame:
    """Links (a, b) that join up the components of `points` (point, unit).

    A link is missed only if both of its ends stay unlikely to meet; so vectors
    leave as soon as the measured chance is small enough, and the rest goes on alone.
    """
    left = points.select("point", "unit", F.lit(0.0).alias("missed"))
    count = left.count()
    passes, first, links = passes_for(count, similarity, missed), 0, []
    order = ["pass", "dims", "key", F.xxhash64("pass", "point")]
    # after the first passes, comparing the rest with each other may take fewer copies of each vector than more passes
    while not links or count > BLOCK * passes:
        found = scratch.save(
            f"found-{first}",
            left.select("point", "unit")
            .mapInArrow(_pass_keys(first, passes), "pass int, dims int, key long, point long, unit array<double>")
            .repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .mapInArrow(_window_links(similarity, BLOCK), "a long, b long, missed double"),
        )
        links.append(found.where("b is not null").select("a", "b").distinct())
        chance = found.where("b is null").groupBy(F.col("a").alias("p")).agg(F.sum("missed").alias("now"))
        left = scratch.save(
            f"left-{first}",
            left.select("point", "unit", "missed")
            .join(chance, F.col("point") == F.col("p"))
            .where(F.col("missed") + F.col("now") > math.log(missed))
            .select("point", "unit", (F.col("missed") + F.col("now")).alias("missed"), "now"),
        )
        more = (F.lit(math.log(missed)) - F.col("missed")) / F.least("now", F.lit(-1e-9)) * passes
        first += passes
        count, needed = left.agg(F.count(F.lit(1)), F.percentile_approx(more, 0.75)).first()
        passes = math.ceil(needed or 1)
    rest = left.select("point", "unit")
    if links and count > BLOCK * MANY_BLOCKS:
        groups = components(functools.reduce(DataFrame.union, links), scratch, "joined")
        rest = scratch.save("rest", _among_others(rest, groups, count, similarity, missed))
        count = rest.count()
    blocks = max(1, math.ceil(count / BLOCK))
    own = F.pmod(F.xxhash64("point"), F.lit(blocks))
    pairs = (
        rest.select("point", "unit", F.size("unit").alias("dims"), own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
        .where(f"own != other or {blocks} = 1")
        .groupBy("dims", F.least("own", "other"), F.greatest("own", "other"))
        .applyInArrow(_all_links(similarity), "a long, b long")
    )
    return functools.reduce(DataFrame.union, [*links, pairs]).distinct()


def near_duplicate_vectors(
    vectors: DataFrame, similarity: float = 0.9, missed: float = 1e-3
) -> DataFrame:
    """One row per row of `vectors` (vec_id, embedding): its links and its group.

    Returns vec_id, n_links (other vectors at cosine >= `similarity`),
    component_id (smallest vec_id reachable by links) and kept (vec_id =
    component_id).  Vectors that are null, empty or zero, or hold null or
    non-finite components, link with nothing; vectors of different lengths do
    not link either.  Repeated rows count as separate vectors.  Other columns
    are ignored.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vector-dedup")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("v"))
    units = scratch.save("units", rows.mapInArrow(_unit_vectors, "vec_id long, point long, unit array<double>"))
    named = units.groupBy("point").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("low_id"))
    points = scratch.save("points", units.select("point", "unit").dropDuplicates(["point"]).join(
        named.select(F.col("point").bitwiseXOR(F.lit(0)).alias("p"), "copies", "low_id"), F.col("point") == F.col("p")
    ).drop("p"))

    links = scratch.save("links", _spanning_links(points, similarity, missed, scratch))
    groups = components(links, scratch)

    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.select(F.col("component").bitwiseXOR(F.lit(0)).alias("c"), "size")
    members = scratch.save(
        "members",
        points.join(groups, F.col("point") == F.col("id"))
        .join(sizes, F.col("component") == F.col("c"))
        .select("point", "component", "size", "copies", "unit"),
    )
    large = members.where(F.col("size") > TILE)
    centres = (
        large.mapInArrow(_sums, "component long, at int, x double")
        .groupBy("component", "at").agg(F.sum("x").alias("x"))
        .groupBy(F.col("component").alias("c"))
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "x"))), lambda s: s["x"]).alias("centre"))
    )
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    near = math.cos(math.acos(similarity) / 2) + 1e-9
    placed = scratch.save(
        "placed",
        members.join(centres, F.col("component") == F.col("c"), "left").select(
            "point", "component", "size", "copies", "unit",
            F.coalesce(dot("unit", "centre") >= near * F.sqrt(dot("centre", "centre")), F.lit(False)).alias("core"),
        ),
    )
    tiles = F.ceil(F.col("size") / TILE).cast("int")
    own = F.pmod(F.xxhash64("point"), tiles).cast("int")
    every = F.explode(F.sequence(F.lit(0), tiles - 1))
    columns = ["component", "point", "copies", "core", "unit"]
    with_rim = placed.where("not core").select(F.col("component").alias("c")).distinct()
    compared = placed.join(with_rim, F.col("component") == F.col("c"), "left_semi")
    sides = compared.where("not core").select(
        *columns, own.alias("row_tile"), every.alias("col_tile"), F.lit(0).alias("side")
    ).union(compared.select(*columns, every.alias("row_tile"), own.alias("col_tile"), F.lit(1).alias("side")))
    rim_links = (
        sides.groupBy("component", "row_tile", "col_tile")
        .applyInArrow(_tile_links(similarity), "point long, n long")
        .groupBy("point").agg(F.sum("n").alias("n"))
    )
    cores = placed.where("core").groupBy("component").agg(F.sum("copies").alias("core_copies"))
    linked = scratch.save(
        "linked",
        placed.select("point", "component", "copies", "core")
        .join(cores.withColumnRenamed("component", "c"), F.col("component") == F.col("c"), "left")
        .join(rim_links.withColumnRenamed("point", "p"), F.col("point") == F.col("p"), "left")
        .select(
            "point", "component",
            (F.coalesce("n", F.lit(0)) + F.when(F.col("core"), F.col("core_copies") - F.col("copies")).otherwise(0)).alias("n"),
        ),
    )
    named = scratch.save(
        "named",
        points.select("point", "copies", "low_id").join(linked.withColumnRenamed("point", "p"), F.col("point") == F.col("p"), "left")
        .select("point", "copies", "low_id", F.coalesce("component", "point").alias("component"), F.coalesce("n", F.lit(0)).alias("n")),
    )
    lowest = named.groupBy("component").agg(F.min("low_id").alias("component_id"))
    lowest = lowest.select(F.col("component").bitwiseXOR(F.lit(0)).alias("c"), "component_id")
    named = scratch.save(
        "result",
        named.join(lowest, F.col("component") == F.col("c")).select(
            "point", (F.col("n") + F.col("copies") - 1).alias("n_links"), "component_id"
        ),
    )
    scratch.drop("members", "placed", "links", "linked", "named", "points")
    used = units.select("vec_id", "point").join(named, "point").select("vec_id", "n_links", "component_id")
    bad = rows.mapInArrow(_unusable, "vec_id long")
    result = used.union(bad.select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _unusable(batches):
    for batch in batches:
        ids = [
            i
            for i, v in zip(batch.column("vec_id").to_pylist(), batch.column("v").to_pylist(), strict=True)
            if v is None or None in v or not 0 < np.abs(np.array(v, np.float64)).max(initial=0.0) < np.inf
        ]
        yield pa.record_batch({"vec_id": pa.array(ids, pa.int64())})
