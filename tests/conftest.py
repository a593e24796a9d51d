import math
import os
import tempfile
from decimal import Decimal

import pytest

from nightjar.session import create_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = create_session("local[4]", "nightjar-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="nightjar-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def duck():
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con


def register_views(con, source_dir: str) -> None:
    for name in os.listdir(source_dir):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{name}')")


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return repr(tuple("<float>" if isinstance(v, float) else v for v in row))


def normalize_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if a != a or b != b:
            return a != a and b != b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual, expected):
    a, e = normalize_rows(actual), normalize_rows(expected)
    same = len(a) == len(e) and all(
        len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)) for x, y in zip(a, e)
    )
    if not same:
        sa, se = set(map(_sort_key, a)), set(map(_sort_key, e))
        raise AssertionError(
            f"rows differ: {len(a)} vs {len(e)}; only actual {sorted(sa - se)[:5]}; only expected {sorted(se - sa)[:5]}"
        )
