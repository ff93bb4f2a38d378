"""Shared fixtures: one local Spark session, the test tables, and a DuckDB
comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from matchform.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="mf-test-ckpt-")
    session = build_session("local[4]", "matchform-tests", 4,
                            {"spark.checkpoint.dir": ckpt,
                             "spark.driver.memory": "4g",
                             "spark.sql.execution.arrow.pyspark.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return tables("sf0.001")


@pytest.fixture(scope="session")
def mid():
    return tables("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return tables("odd")


def _norm(v, digits):
    import decimal
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df, digits=6):
    """Spark rows as a sorted list of tuples with normalised values."""
    cols = df.columns
    out = [tuple(_norm(r[c], digits) for c in cols) for r in df.collect()]
    return cols, sorted(out, key=repr)
