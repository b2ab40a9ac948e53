"""Merchant history, sliding windows over payments, and app events beside the customer history."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from ledgerwise.plans import app_activity, app_activity_sql, mart, spending, spending_sql, staging
from ledgerwise.schemas import RAW_SCHEMAS
from tests.conftest import assert_matches_sql, spark_rows


def test_windows_match_brute_force(spark):
    # Made-up payments; many lie exactly two days apart or at one instant.
    rng = random.Random(5)
    start = dt.datetime(2025, 1, 1)
    rows = [(f"t{i}", customer, f"{customer}-{rng.randrange(3)}", start + dt.timedelta(hours=6 * rng.randrange(200)), rng.randrange(1, 50))
            for i in range(900) for customer in [rng.choice("aaab")]]
    want = {}
    for tid, customer, _, at, _ in rows:
        window = [r for r in rows if r[1] == customer and at - dt.timedelta(days=2) < r[3] <= at]
        if sum(r[4] for r in window) >= 200:
            want[tid] = (sum(r[4] for r in window), len(window), len({r[2] for r in window}))
    payments = spark.createDataFrame(rows, "transaction_id string, customer_id string, account_id string, at timestamp, debit long")
    found = spending.windows_above(payments, 200, 2).collect()
    assert 0 < len(want) < len(rows)
    assert {r.transaction_id: (r.window_uah, r.window_count, r.account_count) for r in found} == want


def test_merchant_history_matches_reference_and_dimension(spark, odd):
    history = spending.run_merchant_history(spark, odd).cache()
    assert_matches_sql(history.drop("merchant_key"), odd, spending_sql.MERCHANT_HISTORY)
    merchants = mart.run_dim_merchant(spark, odd)
    assert spark_rows(history.where("is_current").select(*merchants.columns)) == spark_rows(merchants)


def test_the_cube_splits_its_work_by_rows(spark, odd, monkeypatch):
    monkeypatch.setattr(spending, "CUBE_ROWS", 100)
    cube = spending.run_spending_cube(spark, odd)
    assert_matches_sql(cube, odd, spending_sql.SPENDING_CUBE)
    plan = cube._jdf.queryExecution().optimizedPlan()
    parts = int(re.search(r"RepartitionByExpression \[owner_id#\d+\], (\d+)", plan.toString()).group(1))
    assert parts > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_wordings_that_come_back_are_versions_of_their_own(spark):
    loads = [("5411", text, dt.datetime(2025, 1, day)) for day, text in [(1, "A"), (2, "A"), (3, "B"), (3, "AB"), (4, "A")]]
    directory = staging.stg_mcc_directory(spark.createDataFrame(
        [(code, text, at, "MCC") for code, text, at in loads],
        "mcc_code string, category_description string, _ingested_at timestamp, _source_system string"))
    bought = spark.createDataFrame([("5411", "POKUPKA: Silpo"), ("9999", "POKUPKA: Silpo")], "mcc string, description string")
    rows = spending.merchant_history(bought, directory).orderBy("mcc", "valid_from").collect()
    assert [(r.mcc, r.category, r.valid_from and r.valid_from.day, r.is_current) for r in rows] == [
        ("5411", "A", 1, False), ("5411", "B", 3, False), ("5411", "A", 4, True), ("9999", None, None, True),
    ]


def test_event_fact_matches_reference(spark, odd):
    fact = app_activity.run_fact_app_events(spark, odd)
    versions = mart.run_dim_customer(spark, odd).select("customer_key", "valid_from")
    joined = fact.join(versions, "customer_key", "left").drop("event_key", "customer_key")
    assert_matches_sql(joined, odd, app_activity_sql.FACT_APP_EVENTS)
    assert fact.select("event_key").distinct().count() == fact.count()


def test_events_without_a_known_customer_stay(spark):
    at = dt.datetime(2025, 1, 2)
    customers = spark.createDataFrame(
        [("c1", "Olena", "Ko", "+380501234567", status, "2024-01-01", at + dt.timedelta(days=day), "CORE_DB")
         for day, status in [(0, "active"), (2, "blocked")]], RAW_SCHEMAS["raw_customers"])
    events = [("before", "c1", 1), ("first", "c1", 2), ("until", "c1", 3), ("from", "c1", 4), ("stranger", "c2", 2), ("nobody", None, 2)]
    payloads = [('{"eventId": "%s", "customerId": %s, "timestamp": "2025-01-%02dT00:00:00Z"}'
                 % (name, f'"{who}"' if who else "null", day), at, "APP") for name, who, day in events]
    landed = spark.createDataFrame(payloads, "event_payload string, _ingested_at timestamp, _source_system string")
    fact = app_activity.fact_app_events(landed, customers)
    assert {r.event_id: r.customer_status for r in fact.collect()} == {
        "before": "ACTIVE", "first": "ACTIVE", "until": "ACTIVE", "from": "BLOCKED", "stranger": None, "nobody": None,
    }
    assert fact.where(F.col("customer_key").isNull()).count() == 2
