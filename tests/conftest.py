"""Shared fixtures: one local Spark session, the test-data folder, DuckDB reference runs."""

from __future__ import annotations

import datetime
import decimal
import json
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerwise.schemas import RAW_SCHEMAS

RAW_TABLES = [
    "raw_customers", "raw_accounts", "raw_transactions", "raw_app_events", "raw_rates", "raw_mcc_codes",
]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerwise-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


def raw_rows(spark, table: str, *rows: dict):
    """A raw table of the given rows; columns that a row doesn't name are NULL. Values are text."""
    names = RAW_SCHEMAS[table].fieldNames()
    text = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ", ".join(f"{n} string" for n in names))
    return text.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS[table]])


def normalise(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.000000001")))
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def duckdb_rows(raw_dir: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{raw_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(normalise(v) for v in r) for r in rel.fetchall())


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(normalise(r[c]) for c in cols) for r in df.select(*cols).collect())


def assert_matches_sql(df, raw_dir: str, sql: str):
    ref_cols, ref = duckdb_rows(raw_dir, sql)
    assert list(df.columns) == list(ref_cols)
    got = spark_rows(df)
    extra, missing = got - ref, ref - got
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
