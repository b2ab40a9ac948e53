"""Data-quality reports over the raw and staging layers.

They answer the questions a warehouse team asks before trusting the mart: what landed
twice, what cannot reach the fact and why, which codes and rates are missing, how
late loads arrive, and which raw values staging had to null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions import json as J
from ledgerwise.functions.parsing import (
    ISO_INSTANT_ANY_FRACTION,
    ISO_INSTANT_MICROS,
    parse_decimal,
    parse_instant,
    parse_ymd,
    utc_date,
)
from ledgerwise.plans import staging
from ledgerwise.warehouse import Warehouse

def duplicate_transaction_report(raw_transactions: DataFrame) -> DataFrame:
    """Transaction ids landed more than once: exact repeats vs re-sent content."""
    image = F.struct("account_id", "amount", "currency", "description", "mcc", "transaction_date")
    return (
        raw_transactions.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(image).alias("distinct_images"),
            F.count_distinct("_ingested_at").alias("load_count"),
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("row_count") > 1)
    )


def orphan_transaction_report(wh: Warehouse) -> DataFrame:
    """Latest transaction images that cannot reach the fact, with the first reason."""
    latest = staging.latest_transactions(wh.raw("raw_transactions")).select(
        "transaction_id", "account_id", "transaction_timestamp"
    )
    accounts = staging.stg_accounts(wh.raw("raw_accounts")).select(
        "account_id", F.col("customer_id").alias("owner_id"), F.lit(True).alias("_known_account")
    )
    customers = wh.raw("raw_customers").select(F.col("id").alias("owner_id")).distinct().withColumn(
        "_known_owner", F.lit(True)
    )
    joined = latest.join(accounts, "account_id", "left").join(customers, "owner_id", "left")
    reason = (
        F.when(F.col("transaction_timestamp").isNull(), "bad_timestamp")
        .when(F.col("_known_account").isNull(), "unknown_account")
        .when(F.col("owner_id").isNull(), "no_owner")
        .when(F.col("_known_owner").isNull(), "unknown_customer")
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "transaction_id",
            "account_id",
            F.col("owner_id").alias("customer_id"),
            "reason",
        )
    )


def unknown_mcc_report(stg_transactions: DataFrame, stg_mcc_directory: DataFrame) -> DataFrame:
    """Codes used by transactions that the directory does not describe (exact text)."""
    known = stg_mcc_directory.select("mcc").distinct()
    used = stg_transactions.where(F.col("mcc") != "UNKNOWN")
    return (
        used.join(known, "mcc", "left_anti")
        .groupBy("mcc")
        .agg(
            F.count(F.lit(1)).alias("transaction_rows"),
            F.min("transaction_timestamp").alias("first_seen"),
            F.max("transaction_timestamp").alias("last_seen"),
        )
    )


def mcc_description_changes(raw_mcc_codes: DataFrame) -> DataFrame:
    """Codes whose wording changed between loads, with when each wording was loaded."""
    wordings = raw_mcc_codes.groupBy("mcc_code", "category_description").agg(
        F.min("_ingested_at").alias("first_loaded"),
        F.max("_ingested_at").alias("last_loaded"),
        F.count(F.lit(1)).alias("load_count"),
    )
    changed = (
        wordings.groupBy("mcc_code")
        .agg(F.count(F.lit(1)).alias("_wordings"))
        .where(F.col("_wordings") > 1)
        .select("mcc_code")
    )
    return wordings.join(changed, "mcc_code", "left_semi").select(
        F.col("mcc_code").alias("mcc"),
        F.col("category_description").alias("description"),
        "first_loaded",
        "last_loaded",
        "load_count",
    )


def missing_rate_report(wh: Warehouse) -> DataFrame:
    """Foreign-currency transaction days without any usable exchange rate."""
    latest = staging.latest_transactions(wh.raw("raw_transactions")).where(
        F.col("transaction_timestamp").isNotNull()
        & F.col("currency_code").isNotNull()
        & (F.col("currency_code") != "UAH")
    ).withColumn("transaction_date", utc_date(F.col("transaction_timestamp")))
    rated = (
        staging.stg_currency_rates(wh.raw("raw_rates"))
        .where(F.col("rate_to_uah").isNotNull())
        .select("currency_code", F.col("rate_date").alias("transaction_date"))
        .distinct()
    )
    return (
        latest.join(rated, ["currency_code", "transaction_date"], "left_anti")
        .groupBy("transaction_date", "currency_code")
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("amount_sum"))
        .select("transaction_date", "currency_code", "transaction_count",
                F.col("amount_sum").cast("decimal(38,9)").alias("amount_sum"))
    )


def late_arrival_report(stg_transactions: DataFrame) -> DataFrame:
    """Rows per load day by days between transaction and landing."""
    rows = stg_transactions.where(F.col("transaction_timestamp").isNotNull()).select(
        utc_date(F.col("_ingested_at")).alias("ingest_date"),
        F.date_diff(utc_date(F.col("_ingested_at")), utc_date(F.col("transaction_timestamp")))
        .cast("int")
        .alias("lag_days"),
    )
    return rows.groupBy("ingest_date", "lag_days").agg(F.count(F.lit(1)).alias("row_count"))


def rate_date_mismatch_report(stg_currency_rates: DataFrame) -> DataFrame:
    """Staged rates whose payload date is missing or differs from the request date."""
    return stg_currency_rates.where(
        F.col("exchange_date").isNull() | (F.col("exchange_date") != F.col("rate_date"))
    ).select("rate_date", "exchange_date", "currency_code", "rate_to_uah", "_ingested_at")


def detail_fields(stg_app_events: DataFrame) -> DataFrame:
    """One row per (event row, top-level key of its details object)."""
    objects = stg_app_events.where(
        F.col("details_payload").isNotNull() & F.col("details_payload").startswith("{")
    )
    fields = F.try_variant_get("_doc", "$", "map<string,variant>")
    return J.with_document(objects, "details_payload").select(
        "event_id",
        "event_type",
        "event_timestamp",
        F.explode(fields).alias("detail_key", "_value"),
    ).select(
        "event_id",
        "event_type",
        "event_timestamp",
        "detail_key",
        J.kind(F.col("_value")).alias("json_type"),
        F.when(J.kind(F.col("_value")) == "string", F.try_variant_get(F.col("_value"), "$", "string"))
        .otherwise(J.json_text(F.col("_value")))
        .alias("value_text"),
    )


def event_detail_schema(stg_app_events: DataFrame) -> DataFrame:
    """Which detail keys each event type carries, with which JSON types, how often."""
    return (
        detail_fields(stg_app_events)
        .groupBy("event_type", "detail_key", "json_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def flatten_event_details(stg_app_events: DataFrame) -> DataFrame:
    """Detail fields as key-value rows, for querying without knowing each shape."""
    return detail_fields(stg_app_events)


def quarantine_raw_rows(wh: Warehouse) -> DataFrame:
    """Every landed value that staging cannot type, with its table, record and reason."""

    check = staging.rejected
    cust = wh.raw("raw_customers")
    acc = wh.raw("raw_accounts")
    tx = wh.raw("raw_transactions")
    parts = [
        check(cust, "raw_customers", "bad_registration_date", F.col("registration_date"), F.col("id"),
              parse_ymd(F.col("registration_date")).isNotNull()),
        check(acc, "raw_accounts", "bad_credit_limit", F.col("credit_limit"), F.col("id"),
              parse_decimal(F.col("credit_limit")).isNotNull()),
        check(acc, "raw_accounts", "bad_balance", F.col("balance"), F.col("id"),
              parse_decimal(F.col("balance")).isNotNull()),
        check(acc, "raw_accounts", "bad_created_at", F.col("created_at"), F.col("id"),
              parse_instant(F.col("created_at"), ISO_INSTANT_ANY_FRACTION).isNotNull()),
        check(tx, "raw_transactions", "bad_transaction_date", F.col("transaction_date"),
              F.col("transaction_id"),
              parse_instant(F.col("transaction_date"), ISO_INSTANT_MICROS).isNotNull()),
        staging.rejected_events(wh.raw("raw_app_events")),
        staging.rejected_rates(wh.raw("raw_rates")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Jobs ----------------------------------------------------------------------------------


def run_duplicate_transaction_report(spark, raw_dir: str) -> DataFrame:
    return duplicate_transaction_report(Warehouse(spark, raw_dir).raw("raw_transactions"))


def run_orphan_transaction_report(spark, raw_dir: str) -> DataFrame:
    return orphan_transaction_report(Warehouse(spark, raw_dir))


def run_unknown_mcc_report(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return unknown_mcc_report(
        staging.stg_transactions(wh.raw("raw_transactions")),
        staging.stg_mcc_directory(wh.raw("raw_mcc_codes")),
    )


def run_mcc_description_changes(spark, raw_dir: str) -> DataFrame:
    return mcc_description_changes(Warehouse(spark, raw_dir).raw("raw_mcc_codes"))


def run_missing_rate_report(spark, raw_dir: str) -> DataFrame:
    return missing_rate_report(Warehouse(spark, raw_dir))


def run_late_arrival_report(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return late_arrival_report(staging.stg_transactions(wh.raw("raw_transactions")))


def run_rate_date_mismatch_report(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return rate_date_mismatch_report(staging.stg_currency_rates(wh.raw("raw_rates")))


def run_event_detail_schema(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return event_detail_schema(staging.stg_app_events(wh.raw("raw_app_events")))


def run_flatten_event_details(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return flatten_event_details(staging.stg_app_events(wh.raw("raw_app_events")))


def run_quarantine_raw_rows(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return wh.replace(quarantine_raw_rows(wh), "staging", "quarantine")

