import datetime
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from graphloom.session import local_session

TABLES = (
    "product_pages crawl_items product_nodes link_edges matrix_cells rank_vectors "
    "text_lines graph_files start_urls nation"
).split()


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, app="graphloom-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="graphloom-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


def duck_over(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf01):
    return duck_over(sf01)


def norm(v):
    """Comparable form of a value: doubles rounded to 9 places, nested values as tuples."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        r = round(v + 1e-13, 9)
        return 0.0 if r == 0 else r
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want):
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} (got {len(got)}, want {len(want)})"
