"""Products of packed matrices against NumPy, in one block and in many."""

import numpy as np
import pytest

from graphloom.operators import columns as co


@pytest.mark.parametrize(("block_terms", "chunk_terms"), [(10**9, 10**9), (300, 50)])
def test_product_above_equals_the_dense_product(spark, monkeypatch, block_terms, chunk_terms):
    random = np.random.default_rng(3)
    a, b = (random.random((60, 60)) * (random.random((60, 60)) < 0.15) for _ in range(2))
    a[7], b[7] = random.random((2, 60))  # one row that every column shares
    a[:, 9] = 0  # a column that B asks for in vain
    frames = [spark.createDataFrame([(int(i), int(j), float(m[i, j])) for i, j in np.argwhere(m)], "row long, col long, val double") for m in (a, b)]
    sizes = [dict(rows=int((m > 0).sum()), columns=int((m > 0).any(axis=0).sum())) for m in (a, b)]
    monkeypatch.setattr(co, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(co, "CHUNK_TERMS", chunk_terms)
    got = {(r.row, r.col): r.val for r in co.cells(co.product_above(*frames, 0.4, tuple(sizes))).collect()}
    want = {(i, j): (a @ b)[i, j] for i, j in np.argwhere(a @ b > 0.4)}
    assert got == pytest.approx(want)


def test_slices_of_rows_give_the_whole_product(spark, monkeypatch):
    """Also with a row so long that it takes several slices, whose sums are complete only together."""
    random = np.random.default_rng(4)
    a, b = (random.random((60, 60)) * (random.random((60, 60)) < 0.15) for _ in range(2))
    a[7] = random.random(60) / 9
    frames = [spark.createDataFrame([(int(i), int(j), float(m[i, j])) for i, j in np.argwhere(m)], "row long, col long, val double").coalesce(1) for m in (a, b)]
    sizes = [dict(rows=int((m > 0).sum()), columns=int((m > 0).any(axis=0).sum())) for m in (a, b)]
    for name, value in dict(SLICE_CELLS=30, BLOCK_TERMS=300, LONG_ROW=20).items():
        monkeypatch.setattr(co, name, value)
    assert co._long_rows(co.pack(frames[0]).coalesce(1), 20)[7] > 1
    product = co.product_above(*frames, 0.3, tuple(sizes)).collect()
    assert len({r.col for r in product}) == len(product)
    want = {(i, j): (a @ b)[i, j] for i, j in np.argwhere(a @ b > 0.3)}
    assert {(i, r.col): v for r in product for i, v in zip(r.rows, r.vals)} == pytest.approx(want)


def test_a_cell_is_shuffled_once_however_many_columns_need_it(spark, monkeypatch):
    import pyarrow as pa

    gathered, sent = co._gathered, []
    monkeypatch.setattr(co, "_gathered", lambda *args: sent.append(gathered(*args)) or sent[-1])
    monkeypatch.setattr(co, "BLOCK_TERMS", 2000)
    n = 40
    full = spark.range(n * n).selectExpr(f"id div {n} as row", f"id % {n} as col", "1D as val")
    size = {"rows": n * n, "columns": n}
    assert co.cells(co.product_above(full, full, 0.0, (size, size))).count() == n * n
    for side, frame in zip(("left", "right"), sent, strict=True):
        bundles = [bytes(b) for row in frame.collect() for b in row[side]]
        tables = co._opened(pa.table({"side": [side] * len(bundles), "bundle": bundles}))
        assert sum(len(rows) for t in tables for rows in t["rows"].to_pylist()) == n * n


def test_chunks_are_cut_between_columns(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(co, "CHUNK_TERMS", 3)
    left = pa.table({"col": [5, 2], "rows": [[1, 2], [2]], "vals": [[1.0, 2.0], [4.0]]})
    right = pa.table({"col": [7, 8, 9], "rows": [[2, 5], [3], [5, 5, 2]], "vals": [[1.0, 1.0], [1.0], [0.5, 0.5, 2.0]]})
    got = co._multiply(left, right, 0.0).to_pydict()
    assert got == {"col": [7, 9], "rows": [[1, 2], [1, 2]], "vals": [[1.0, 6.0], [1.0, 10.0]]}


def test_a_product_shuffles_no_terms(spark):
    """Each column travels once to a block, however many columns of the block need it."""
    n = 300
    full = spark.range(n * n).selectExpr("id div 300 as row", "id % 300 as col", "1D as val")
    size = {"rows": n * n, "columns": n}
    product = co.product_above(full, full, 0.0, (size, size))
    assert co.cells(product).agg({"val": "sum"}).first()[0] == float(n**3)


def test_columns_travel_to_their_blocks_in_half_the_room():
    import pyarrow as pa

    random = np.random.default_rng(5)
    rows = [sorted(random.choice(100_000, 30, replace=False).tolist()) for _ in range(500)]
    vals = [random.choice(1 / np.arange(5.0, 15.0), 30).tolist() for _ in rows]
    columns = pa.record_batch([[[0, 2] if c % 5 else [1] for c in range(500)], list(range(500)), rows, vals], ["blocks", "col", "rows", "vals"])
    bundles = pa.Table.from_batches(co._bundler("left")(iter([columns.slice(0, 200), columns.slice(200)])))
    assert bundles["block"].to_pylist() == [0, 1, 2]
    assert sum(map(len, bundles["bundle"].to_pylist())) < 900 * 30 * 16 / 2
    left, right = co._opened(bundles.slice(1, 1))
    assert left.to_pydict() == {"col": list(range(0, 500, 5)), "rows": rows[::5], "vals": vals[::5]} and right.num_rows == 0
