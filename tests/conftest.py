"""Shared fixtures: one local Spark session and access to the sample tables.

The folder holding the sample scale folders (sf0.001, sf0.01, sf0.1 and the
small ``odd`` copy with nulls and repeats) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

from paddock.session import JOB_SETTINGS

TABLES = ("result_history", "search_hits", "result_files", "lap_chart_chunks", "event_log_chunks",
          "car_loads", "track_loads", "season_docs", "forecast_responses", "extraction_runs")


def data_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]").appName("paddock-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="paddock-tests-")))
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        # Structs: field values in declared order, as Spark rows give them.
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return _norm(tuple(value))
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duckdb_rows(source_dir: str, sql: str, columns) -> Counter:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    cols = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in cols) for row in rel.fetchall())


def assert_same_rows(df, source_dir: str, sql: str) -> None:
    got = spark_rows(df)
    want = duckdb_rows(source_dir, sql, df.columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}, extra sample {list(extra)[:3]}")
