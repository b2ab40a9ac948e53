"""Approximate reports meet their stated error bounds against exact answers."""

from pyspark.sql import functions as F

from ledgerwise.plans import approx, mart, staging
from ledgerwise.warehouse import Warehouse


def test_daily_active_within_two_percent(spark, odd):
    wh = Warehouse(spark, odd)
    got = {r["activity_date"]: r["approx_active_customers"] for r in approx.approx_daily_active_customers(wh).collect()}
    events = staging.stg_app_events(wh.raw("raw_app_events")).select(
        "customer_id", F.to_date("event_timestamp").alias("d"))
    owners = staging.stg_accounts(wh.raw("raw_accounts")).select("account_id", "customer_id")
    tx = staging.stg_transactions(wh.raw("raw_transactions")).join(owners, "account_id").select(
        "customer_id", F.to_date("transaction_timestamp").alias("d"))
    exact = {r["d"]: r["n"] for r in events.unionByName(tx).where("customer_id IS NOT NULL AND d IS NOT NULL")
             .groupBy("d").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.02 * exact[d] for d in exact)


def test_quantiles_within_rank_error(spark, small):
    wh = Warehouse(spark, small)
    out = {r["mcc"]: r for r in approx.approx_amount_quantiles_by_mcc(wh).collect()}
    fact = mart.fact_with_context(wh).where("transaction_amount < 0 AND transaction_amount_uah IS NOT NULL")
    values = {}
    for r in fact.select("mcc", (-F.col("transaction_amount_uah")).cast("double").alias("x")).collect():
        values.setdefault(r["mcc"], []).append(r["x"])
    for mcc, xs in values.items():
        n = len(xs)
        assert out[mcc]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = out[mcc][col]
            assert sum(x <= v for x in xs) / n >= q - 0.01 - 1e-9
            assert sum(x < v for x in xs) / n <= q + 0.01 + 1e-9


def test_heavy_hitters(spark, odd):
    wh = Warehouse(spark, odd)
    got = {(r["mcc"], r["merchant_name"]): r["approx_count"] for r in approx.approx_top_merchants(wh).collect()}
    fact = mart.fact_with_context(wh).where("merchant_key IS NOT NULL")
    counts = fact.groupBy("merchant_key").count()
    total = fact.count()
    merchants = mart.dim_merchant(staging.stg_transactions(wh.raw("raw_transactions")),
                                  staging.stg_mcc_directory(wh.raw("raw_mcc_codes")))
    exact = {(r["mcc"], r["merchant_name"]): r["count"] for r in counts.join(merchants, "merchant_key").collect()}
    for k, n in exact.items():
        if n >= 0.01 * total:
            assert k in got
        if n < 0.005 * total:
            assert k not in got
    for k, c in got.items():
        assert abs(c - exact[k]) <= 0.001 * total
