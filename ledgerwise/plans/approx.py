"""Approximate reports: sketches that stay cheap however large the tables grow.

Each one is a mergeable sketch (an HLL sketch for distinct counts, a quantile summary
for percentiles) computed partially on every partition and merged after the shuffle,
so memory per group is fixed and no group's rows are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.parsing import utc_date
from ledgerwise.plans import mart, staging
from ledgerwise.session import checkpoint_root
from ledgerwise.warehouse import Warehouse

# Size of the distinct-count sketch (2^16 buckets): about 0.4% standard error once
# large; small days are counted exactly by the sketch's list mode.
DISTINCT_LG_K = 16
# Quantile summary accuracy: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000
# Heavy hitters: reported when their share is at least this (between 0.5% and 1%).
HEAVY_HITTER_SHARE = 0.0075


def approx_daily_active_customers(wh: Warehouse, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Approximate distinct active customers per UTC day (app events and transactions)."""
    events = staging.stg_app_events(wh.raw("raw_app_events")).select(
        "customer_id", utc_date(F.col("event_timestamp")).alias("activity_date")
    )
    owners = staging.stg_accounts(wh.raw("raw_accounts")).select("account_id", "customer_id")
    # Distinct (account, day) pairs first: a busy account sends one row per day to the
    # owners' join, not one per transaction.
    account_days = (
        staging.stg_transactions(wh.raw("raw_transactions"))
        .select("account_id", utc_date(F.col("transaction_timestamp")).alias("activity_date"))
        .distinct()
    )
    tx = account_days.join(owners, "account_id").select("customer_id", "activity_date")
    active = events.unionByName(tx).where(
        F.col("customer_id").isNotNull() & F.col("activity_date").isNotNull()
    )
    sketches = active.groupBy("activity_date").agg(F.hll_sketch_agg("customer_id", lg_k).alias("_sketch"))
    return sketches.select(
        "activity_date", F.hll_sketch_estimate("_sketch").cast("double").alias("approx_active_customers")
    )


def approx_amount_quantiles_by_mcc(wh: Warehouse, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, p90 and p99 of spending per merchant code."""
    fact = mart.fact_with_context(wh).where(
        (F.col("transaction_amount") < 0) & F.col("transaction_amount_uah").isNotNull()
    )
    x = (-F.col("transaction_amount_uah")).cast("double")
    q = F.percentile_approx(x, [0.5, 0.9, 0.99], accuracy)
    return fact.groupBy("mcc").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "mcc", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_top_merchants(wh: Warehouse, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Merchants with a large share of all merchant transactions.

    Counts come from one map-side-combined aggregate over the fact (each task sends at
    most one partial count per merchant); the total is one number read back from them.
    """
    fact = mart.fact_with_context(wh).where(F.col("merchant_key").isNotNull())
    # The per-merchant counts are materialised once: the total and the filter both read
    # that small table instead of recomputing the fact.
    checkpoint_root(wh.spark)
    counts = fact.groupBy("merchant_key").agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    total = counts.agg(F.sum("_n")).first()[0] or 0
    heavy = counts.where(F.col("_n") >= F.lit(share * total))
    merchants = mart.dim_merchant(
        staging.stg_transactions(wh.raw("raw_transactions")),
        staging.stg_mcc_directory(wh.raw("raw_mcc_codes")),
    )
    return heavy.join(merchants, "merchant_key").select(
        "mcc", "merchant_name", F.col("_n").cast("double").alias("approx_count")
    )


def run_approx_daily_active_customers(spark, raw_dir: str) -> DataFrame:
    return approx_daily_active_customers(Warehouse(spark, raw_dir))


def run_approx_amount_quantiles_by_mcc(spark, raw_dir: str) -> DataFrame:
    return approx_amount_quantiles_by_mcc(Warehouse(spark, raw_dir))


def run_approx_top_merchants(spark, raw_dir: str) -> DataFrame:
    return approx_top_merchants(Warehouse(spark, raw_dir))
