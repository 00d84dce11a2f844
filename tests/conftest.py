"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from harborline.session import build_session

TABLES = ("bronze_customers", "bronze_policies", "bronze_cars", "bronze_car_sales", "bronze_claims",
          "landing_files", "model_replies", "policy_questions", "documents", "embeddings")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A scale folder (``sf0.001``...) or the odd-rows copy, which sits beside them."""
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not available")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="harborline-tests-")
    session = build_session(master="local[2]", shuffle_partitions=2,
                            extra={"spark.checkpoint.dir": scratch, "spark.sql.adaptive.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str):
    """A DuckDB connection with one view per table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def compare(spark_df, con, sql: str, float_places: int = 6):
    """Assert the Spark result equals the reference SQL on the reference's columns (as multisets)."""
    ref = con.execute(sql)
    cols = [d[0] for d in ref.description]
    ref_rows = [dict(zip(cols, r)) for r in ref.fetchall()]
    got = [r.asDict(recursive=True) for r in spark_df.select(*cols).collect()]
    a, b = rows_of(got, cols), rows_of(ref_rows, cols)
    assert len(a) == len(b), f"row count {len(a)} != reference {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n spark {x}\n   ref {y}"
