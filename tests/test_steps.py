"""Single-step jobs: each runs over the tables and agrees with the models it is part of."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerwise.plans import mart, steps, trace
from ledgerwise.schemas import RAW_SCHEMAS
from ledgerwise.warehouse import Warehouse
from tests.conftest import raw_rows

JOBS = [getattr(steps, n) for n in dir(steps) if n.startswith("run_")]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_step_gives_rows(spark, small, job):
    assert job(spark, small).count() > 0


# Made-up rows of the raw tables.
ROWS = {
    "raw_customers": [
        {"id": "c1", "first_name": "olena", "status": status, "_ingested_at": at, "_source_system": "CORE_DB"}
        for at, status in [("2025-01-01 00:00:00.000001", "active"), ("2025-01-03", "blocked"), ("2025-01-02", "ACTIVE")]
    ],
    "raw_accounts": [{"id": "a1", "customer_id": "c1", "_ingested_at": "2025-01-01", "_source_system": "CORE_DB"}],
    "raw_transactions": [
        {"transaction_id": name, "account_id": "a1", "amount": "-12.5", "description": text, "mcc": code,
         "transaction_date": at, "_ingested_at": "2025-03-01", "_source_system": "CORE_DB"}
        for name, text, code, at in [
            ("t1", "Pokupka: Silpo, Kyiv", "5411", "2025-02-28T23:59:59Z"),
            ("t2", "Interest_charge", None, "2024-12-31T00:00:00Z"),
            ("t3", "Pokupka: Silpo", "5411", "2025-03-01T01:00:00+02:00"),
        ]
    ],
    "raw_mcc_codes": [
        {"mcc_code": "5411", "category_description": text, "_ingested_at": "2025-01-01", "_source_system": "MCC"}
        for text in ("Food", "Groceries", "Food")
    ],
}


@pytest.fixture(scope="module")
def few(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("raw"))
    for table in RAW_SCHEMAS:
        rows = raw_rows(spark, table, *ROWS.get(table, [{}]))
        (rows if table in ROWS else rows.limit(0)).write.parquet(f"{folder}/{table}.parquet")
    return folder


def values(df):
    return sorted(tuple(r) for r in df.collect())


def test_raw_tables_are_found_by_name(spark, few):
    counts = {r["table_name"]: r["row_count"] for r in steps.run_create_layers(spark, few).collect()}
    assert counts == {table: len(ROWS.get(table, [])) for table in RAW_SCHEMAS}
    scanned = steps.run_scan_table(spark, few)
    assert scanned.columns == RAW_SCHEMAS["raw_transactions"].fieldNames()
    assert values(scanned.select("transaction_id", "mcc")) == [("t1", "5411"), ("t2", None), ("t3", "5411")]


def test_transactions_find_their_computed_type(spark, few):
    rows = steps.run_join_computed_key(spark, few)
    assert values(rows.select("transaction_id", "transaction_type", "transaction_category")) == [
        ("t1", "POS Purchase", "Debit"), ("t2", "System Charge", "Debit"), ("t3", "POS Purchase", "Debit"),
    ]
    keys = dict(values(rows.select("transaction_id", "transaction_type_key")))
    assert keys["t1"] == keys["t3"] != keys["t2"]


def test_parts_of_dates_are_in_utc(spark, few):
    parts = steps.run_date_parts(spark, few).select("transaction_id", "year", "quarter", "month", "day")
    assert values(parts) == [("t1", 2025, 1, 2, 28), ("t2", 2024, 4, 12, 31), ("t3", 2025, 1, 2, 28)]


def test_version_starts_as_text(spark, few):
    starts = steps.run_cast_string(spark, few).select("customer_id", "valid_from_text")
    assert values(starts) == [("c1", "1735689600000001"), ("c1", "1735862400000000")]


def test_legacy_merchants_repeat_for_each_wording(spark, few):
    rows = mart.run_dim_merchant_compat(spark, few).select("mcc", "merchant_name", "category")
    assert values(rows) == [("5411", "Silpo", "Food"), ("5411", "Silpo", "Groceries")]


def test_versions_of_a_customer_are_traced_in_order(spark, few):
    rows = trace.run_trace_customer_mart(spark, few).collect()
    assert [(r.customer_id, r.status, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in rows] == [
        ("c1", "ACTIVE", 1, 3, False), ("c1", "BLOCKED", 3, None, True),
    ]


def test_point_in_time_step_agrees_with_fact(spark, small):
    step = {r["transaction_id"]: r["customer_key"] for r in steps.run_join_point_in_time(spark, small).collect()}
    fact = {r["transaction_id"]: r["customer_key"]
            for r in mart.fact_transactions(Warehouse(spark, small)).collect()}
    assert step == fact


def test_date_series_spans_every_day(spark, small):
    days = [r["full_date"] for r in steps.run_date_series(spark, small).collect()]
    assert days == [days[0] + dt.timedelta(days=i) for i in range(len(days))]
    dates = steps.run_date_parts(spark, small).agg(F.min("transaction_date"), F.max("transaction_date")).first()
    assert (days[0], days[-1]) == (dates[0], dates[1])
