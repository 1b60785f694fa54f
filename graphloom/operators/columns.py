"""Matrices packed by column: `(col, rows, vals)`, one row per column with its cells in two arrays.

For matrices whose columns are short, such as those of Markov clustering.  A
column is raised and normalized where it lies.  A product A * B cuts A into slices
of rows and B into blocks of columns, and every slice meets every block: each cell
of A, of B and of the result is shuffled once, however many columns need it, and
no term of a sum is.  Cells travel in compressed bundles: their sorted rows and
repeated values take about half the room that they take as table rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About so many terms are added up in a block of columns, and at once in memory.
BLOCK_TERMS = 8_000_000
CHUNK_TERMS = 2_000_000
#: A task sends its columns off whenever it has about so many cells, repeats for several blocks not counted.
BUNDLE_CELLS = 4_000_000
#: A slice of A and a block of B have about so many cells at most; a task holds one of each.
SLICE_CELLS = 4_000_000
#: A row with fewer cells than this among some thousand columns is never spread.
LONG_ROW = 1000
BUNDLE = "block int, side string, bundle binary"


def cell_count() -> Column:
    """The aggregate `cells` of a packed matrix."""
    return F.coalesce(F.sum(F.size("rows")), F.lit(0)).cast("long").alias("cells")


def is_packed(m: DataFrame) -> bool:
    return m.columns == ["col", "rows", "vals"]


def pack(m: DataFrame) -> DataFrame:
    """The cells `(row, col, val)` by column, in the order of their rows; repeated coordinates stay repeated."""
    packed = m.groupBy("col").agg(F.sort_array(F.collect_list(F.struct("row", "val"))).alias("_cells"))
    return packed.select("col", F.col("_cells.row").alias("rows"), F.col("_cells.val").alias("vals"))


def cells(m: DataFrame) -> DataFrame:
    """The cells `(row, col, val)` of a packed matrix."""
    return m.select("col", F.inline(F.arrays_zip("rows", "vals")).alias("row", "val")).select("row", "col", "val")


def inflate(m: DataFrame, power: float) -> DataFrame:
    """Raise every cell to `power` and divide it by the sum of its column."""
    raised = m.select("col", "rows", F.transform("vals", lambda v: F.pow(v, F.lit(float(power)))).alias("vals"))
    summed = raised.withColumn("_total", F.aggregate("vals", F.lit(0.0), lambda a, v: a + v))
    return summed.select("col", "rows", F.transform("vals", lambda v: F.try_divide(v, F.col("_total"))).alias("vals"))


def product_above(a: DataFrame, b: DataFrame, threshold: float, sizes: tuple[dict, dict]) -> DataFrame:
    """The cells of A * B above `threshold`, packed; A and B may be packed or cells, with longs as ids and no null value.

    `sizes` holds the `rows` (cells) and `columns` of A and B.  A task multiplies a
    slice of A's rows by a block of B's columns, so its sums are complete and only
    the cells that stay leave it.  Slices and blocks are shuffled once and read by each task
    that needs them.  A row too long for a slice is spread over several, and its sums are completed with the columns.
    """
    a, b = (m if is_packed(m) else pack(m) for m in (a, b))
    terms = sizes[1]["rows"] * sizes[0]["rows"] / max(1, sizes[0]["columns"])
    slices = math.ceil(sizes[0]["rows"] / SLICE_CELLS) or 1
    blocks = math.ceil(max(sizes[1]["rows"] / SLICE_CELLS, terms / slices / BLOCK_TERMS)) or 1
    parts = blocks * (math.ceil(terms / blocks / BLOCK_TERMS) or 1)
    spread = _long_rows(a, slices) if slices > 1 else {}
    left = _gathered(a, "left", slices, lambda columns: _sliced(columns, slices, spread))
    right = _gathered(b, "right", blocks, lambda columns: _placed(columns, parts, blocks))
    # a cartesian product reads both sides where they lie, without another shuffle
    pairs = left.hint("shuffle_replicate_nl").crossJoin(right)
    pieces = pairs.mapInArrow(lambda batches: _products(batches, threshold, list(spread), parts), BUNDLE)
    together = pieces.repartition(parts, "block").groupBy("block")
    return together.applyInArrow(lambda found: _completed(_opened(found)[0], threshold), "col long, rows array<long>, vals array<double>")


def _long_rows(m: DataFrame, slices: int) -> dict[int, int]:
    """The rows with more cells than a slice should have, each with the number of slices for it.

    A row that is so common in one place only may be among them, which does no harm.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, n = np.unique(np.asarray(batch["rows"].flatten()), return_counts=True)
            ways = np.ceil(n * slices / max(1, n.sum())).astype(np.int64)
            long = (ways > 1) & (n >= LONG_ROW)
            yield pa.record_batch([pa.array(rows[long]), pa.array(ways[long])], ["row", "ways"])

    long = m.select("rows").mapInArrow(found, "row long, ways long").groupBy("row").agg(F.max("ways").alias("ways"))
    return {r["row"]: r["ways"] for r in long.collect()}


def _gathered(m: DataFrame, side: str, n: int, deal: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """One row for each of the `n` slices or blocks into which `deal` puts the columns: all its bundles."""

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt = (deal(pa.Table.from_batches([batch])) for batch in batches if batch.num_rows)
        yield from _bundler(side)(batch for table in dealt for batch in table.combine_chunks().to_batches())

    dealt = m.select("col", "rows", "vals").mapInArrow(bundles, BUNDLE).repartitionById(n, F.col("block"))
    return dealt.groupBy("block").agg(F.collect_list("bundle").alias(side)).select(side)


def _dealt(ids: np.ndarray, n: int | np.ndarray) -> np.ndarray:
    """A number below `n` for each id, evenly spread."""
    return ((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.asarray(n, np.uint64)).astype(np.int32)


def _in_blocks(columns: pa.Table, block: np.ndarray) -> pa.Table:
    one_each = pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1), pa.int32()), pa.array(block, pa.int32()))
    return columns.add_column(0, "blocks", one_each)


def _placed(columns: pa.Table, parts: int, blocks: int) -> pa.Table:
    return _in_blocks(columns, _dealt(np.asarray(columns["col"]), parts) % blocks)


def _sliced(columns: pa.Table, slices: int, spread: dict[int, int]) -> pa.Table:
    """Each column cut into its cells of each slice; the cells of a row in `spread` are dealt to its slices by column."""
    names, lengths, rows, vals = _arrays(columns)
    at = np.repeat(np.arange(len(names)), lengths)
    known = pc.fill_null(pc.index_in(pa.array(rows), pa.array(list(spread), pa.int64())), -1)
    ways = np.array([*spread.values(), 1])[np.asarray(known)]
    piece = (_dealt(rows, slices) + _dealt(names[at], ways)) % slices * np.int64(len(names)) + at
    order = np.argsort(piece, kind="stable")
    pieces, widths = np.unique(piece, return_counts=True)
    block, at = np.divmod(pieces, max(1, len(names)))
    return _in_blocks(_packed(names[at], widths, rows[order], vals[order]), block)


def _products(batches: Iterator[pa.RecordBatch], threshold: float, spread: list[int], parts: int) -> Iterator[pa.RecordBatch]:
    """Slices times blocks, bundled by the part of the result in which their columns are completed."""
    for batch in batches:
        for i in range(batch.num_rows):
            sides = {side: batch[side].slice(i, 1).flatten() for side in ("left", "right")}
            names = [side for side, bundles in sides.items() for _ in bundles]
            found = _multiply(*_opened(pa.table({"side": names, "bundle": pa.chunked_array(sides.values())})), threshold, spread)
            if found.num_rows:
                yield from _by_block(_in_blocks(found, _dealt(np.asarray(found["col"]), parts)), "left")


def _completed(pieces: pa.Table, threshold: float) -> pa.Table:
    """Whole columns from their pieces; cells found in several are added up."""
    names, lengths, rows, vals = _arrays(pieces)
    cols = np.repeat(names, lengths)
    order = np.lexsort((rows, cols))
    cols, rows = cols[order], rows[order]
    first = np.append(0, np.flatnonzero((np.diff(cols) != 0) | (np.diff(rows) != 0)) + 1)
    total = np.add.reduceat(vals[order], first)
    kept = total > threshold
    names, widths = np.unique(cols[first][kept], return_counts=True)
    return _packed(names, widths, rows[first][kept], total[kept])


def _bundler(side: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cells = [], 0
        for batch in batches:
            held.append(batch)
            cells += len(batch["rows"].flatten())
            if cells >= BUNDLE_CELLS:
                yield from _by_block(pa.Table.from_batches(held), side)
                held, cells = [], 0
        if held:
            yield from _by_block(pa.Table.from_batches(held), side)

    return bundles


def _by_block(columns: pa.Table, side: str) -> Iterator[pa.RecordBatch]:
    blocks = columns["blocks"].combine_chunks()
    columns = columns.select(["col", "rows", "vals"]).combine_chunks()
    at = np.asarray(pc.list_parent_indices(blocks))
    block = np.asarray(pc.list_flatten(blocks))
    order = np.argsort(block, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
        if len(part):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, columns.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(columns.take(at[part]))
            bundle = pa.array([sink.getvalue().to_pybytes()], pa.binary())
            yield pa.record_batch([pa.array(block[part[:1]], pa.int32()), pa.array([side]), bundle], ["block", "side", "bundle"])


def _opened(bundles: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The columns of A and of B in the bundles of a block."""
    found = {"left": [], "right": []}
    for side, bundle in zip(bundles["side"].to_pylist(), bundles["bundle"]):
        found[side].append(pa.ipc.open_stream(bundle.as_buffer()).read_all())
    schema = next(t.schema for tables in found.values() for t in tables)
    return tuple(pa.concat_tables(tables) if tables else schema.empty_table() for tables in found.values())


def _arrays(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Column numbers, their lengths, and the rows and values of all their cells."""
    rows, vals = (pa.concat_arrays(table[c].chunks) if table.num_rows else pa.array([], table[c].type) for c in ("rows", "vals"))
    parts = table["col"], pc.list_value_length(rows), rows.flatten(), vals.flatten()
    return tuple(np.asarray(p) for p in parts)


def _packed(names: np.ndarray, widths: np.ndarray, rows: np.ndarray, vals: np.ndarray) -> pa.Table:
    offsets = pa.array(np.append(0, np.cumsum(widths)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (rows, vals)]
    return pa.table([pa.array(names), *lists], ["col", "rows", "vals"])


def _multiply(left: pa.Table, right: pa.Table, threshold: float, spread: Sequence[int] = ()) -> pa.Table:
    """The cells above `threshold` of a slice times a block, and all cells of the rows in `spread`."""
    names, lengths, rows, vals = _arrays(left)
    cols, widths, inner, weights = _arrays(right)
    # hash tables: a binary search for every cell would take most of the time
    coded = pa.array(rows).dictionary_encode()
    ids, rows = np.asarray(coded.dictionary), np.asarray(coded.indices)
    whole = np.isin(ids, spread)
    at = pc.index_in(pa.array(inner), pa.array(names))
    found = np.asarray(at.is_valid())
    at, weights, col = np.asarray(at.drop_null()), weights[found], np.repeat(np.arange(len(cols)), widths)[found]
    starts, n = (np.cumsum(lengths) - lengths)[at], lengths[at]
    ends = np.cumsum(np.bincount(col, n, len(cols)))
    # whole columns, about CHUNK_TERMS at a time
    cuts = np.searchsorted(col, np.append(np.flatnonzero(np.diff(ends // CHUNK_TERMS, prepend=0)), len(cols)))
    keys, sums = [np.empty(0, np.int64)], [np.empty(0)]
    for s, e in zip([0, *cuts], cuts):
        if s == e:
            continue
        m = n[s:e]
        term = np.repeat(starts[s:e] - np.cumsum(m) + m, m) + np.arange(m.sum())
        key = np.repeat(col[s:e], m) * len(ids) + rows[term]
        by = np.argsort(key, kind="stable")
        key = key[by]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        total = np.add.reduceat((vals[term] * np.repeat(weights[s:e], m))[by], first)
        key = key[first]
        kept = (total > threshold) | whole[key % len(ids)]
        keys.append(key[kept])
        sums.append(total[kept])
    col, row = np.divmod(np.concatenate(keys), max(1, len(ids)))
    width = np.bincount(col, minlength=len(cols))
    return _packed(cols[width > 0], width[width > 0], ids[row], np.concatenate(sums))
