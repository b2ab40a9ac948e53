"""Reports that reconcile figures: balances with bookings, closed months with today's, old facts with new.

All three take states of knowledge or of money that should agree, and say where and by how much
they differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.money import to_base_currency
from ledgerwise.functions.parsing import month_start, utc_date
from ledgerwise.operators.joins import stored_lookup
from ledgerwise.operators.latest import latest_per_key
from ledgerwise.operators.periods import between_states
from ledgerwise.plans import mart, staging
from ledgerwise.warehouse import Warehouse

MONEY = "decimal(38,9)"


def _sum_or_zero(col) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def _times(amount, count) -> F.Column:
    """amount x a whole number, exactly."""
    return (amount.cast("decimal(27,9)") * count.cast("decimal(10,0)")).cast(MONEY)


def balance_reconciliation(wh: Warehouse) -> DataFrame:
    """What each account's balance changed by from one report to the next, and what was booked in between.

    A difference other than zero is money that no transaction explains. A transaction counts in the
    period from the report at or before it to the next, so in one period at most; those before an
    account's first report and after its last count in none. Amounts count as they stand."""
    reports = staging.clean_account_images(latest_per_key(wh.raw("raw_accounts"), ["id", "_ingested_at"], order=()))
    reported = reports.where(F.col("balance").isNotNull()).select(
        "account_id",
        F.col("_ingested_at").alias("at"),
        F.struct(F.col("_ingested_at").alias("at"), "balance").alias("report"),
        F.lit(None).cast(MONEY).alias("transaction_sum"),
        F.lit(0).cast("bigint").alias("transaction_count"),
    )
    booked = staging.latest_transactions(wh.raw("raw_transactions")).where(
        F.col("amount").isNotNull() & F.col("transaction_timestamp").isNotNull()
    ).select(
        "account_id",
        F.col("transaction_timestamp").alias("at"),
        F.lit(None).cast(reported.schema["report"].dataType).alias("report"),
        F.col("amount").alias("transaction_sum"),
        F.lit(1).cast("bigint").alias("transaction_count"),
    )
    periods = between_states(reported.unionByName(booked), "account_id", "at", "report", ["transaction_sum", "transaction_count"])
    change = (F.col("after.balance") - F.col("before.balance")).cast(MONEY)
    total = F.coalesce("transaction_sum", F.lit(0)).cast(MONEY)
    return periods.select(
        "account_id",
        F.col("before.at").alias("period_start"),
        F.col("after.at").alias("period_end"),
        change.alias("balance_change"),
        "transaction_count",
        total.alias("transaction_sum"),
        (change - total).cast(MONEY).alias("difference"),
    )


def month_close_restatement(raw_transactions: DataFrame, close_days: int = 1) -> DataFrame:
    """How each month's totals changed after its books closed, ``close_days`` days after its end.

    Both views come from one scan. An image stands in the final view if no later one of its
    transaction landed, and in the closed view of its own month if it landed before the closing
    instant and no later one did. An image that moves a transaction to another month or currency
    therefore takes it out of the first one."""
    images = latest_per_key(raw_transactions, ["transaction_id", "_ingested_at"], order=())
    # At most one image for each load is left of a transaction, however often it was sent.
    later = F.lead("_ingested_at").over(Window.partitionBy("transaction_id").orderBy("_ingested_at"))
    staged = staging.clean_transactions(images).withColumns(
        {"later": later, "month_start": month_start(utc_date(F.col("transaction_timestamp")))}
    ).where(F.col("month_start").isNotNull())
    closing = F.date_add(F.add_months("month_start", 1), close_days).cast("timestamp")
    closed = (F.col("_ingested_at") < closing) & (F.col("later").isNull() | (F.col("later") >= closing))
    views = staged.withColumns({"closed": closed, "final": F.col("later").isNull()}).where("closed or final")
    totals = views.groupBy("month_start", "currency_code").agg(
        F.count_if("closed").alias("closed_count"),
        _sum_or_zero(F.when(F.col("closed"), F.col("amount"))).alias("closed_amount"),
        F.count_if("final").alias("final_count"),
        _sum_or_zero(F.when(F.col("final"), F.col("amount"))).alias("final_amount"),
    )
    return totals.withColumn("restated_amount", (F.col("final_amount") - F.col("closed_amount")).cast(MONEY))


def fact_duplication_report(wh: Warehouse) -> DataFrame:
    """How often the legacy joins repeat each transaction, and how far that distorts its UAH amount.

    The repeated rows are counted, never made: a row repeats once for each combination of matches,
    so the numbers of its matches are multiplied. Each side is first reduced to one row for each
    join key; the day's rates come as a list, as every rate gives an amount of its own."""
    raw = wh.raw("raw_transactions")
    types = mart.dim_transaction_type(staging.stg_transactions(raw), compat=True)
    merchants = mart.dim_merchant_compat(
        staging.stg_transactions(raw), staging.stg_mcc_directory(wh.raw("raw_mcc_codes"))
    )
    rates = staging.stg_currency_rates(wh.raw("raw_rates"))
    per_type = types.groupBy("transaction_type").agg(F.count("*").alias("types"))
    per_mcc = merchants.groupBy("mcc").agg(F.count("*").alias("merchants"))
    per_day = rates.groupBy("currency_code", F.col("rate_date").alias("transaction_date_key")).agg(
        F.count("*").alias("rates"), F.collect_list("rate_to_uah").alias("known_rates")
    )
    matched = (
        mart.compat_matches(wh)
        .join(stored_lookup(per_type), "transaction_type")
        .join(stored_lookup(per_mcc), "mcc", "left")
        .join(stored_lookup(per_day), ["currency_code", "transaction_date_key"], "left")
    )
    repeats = F.col("types") * F.coalesce("merchants", F.lit(1))
    rate_rows = F.coalesce("rates", F.lit(1))
    amount, currency = F.col("amount"), F.col("currency_code")
    converted = F.aggregate(
        F.transform("known_rates", lambda r: to_base_currency(amount, currency, r)),
        F.lit(None).cast(MONEY),
        lambda total, x: F.coalesce((total + x).cast(MONEY), x, total),
    )
    per_match = F.when(currency == "UAH", _times(amount, rate_rows)).otherwise(converted)
    compat = matched.groupBy("transaction_id").agg(
        F.sum(repeats * rate_rows).alias("compat_rows"),
        F.sum(_times(per_match, repeats)).cast(MONEY).alias("compat_amount_uah"),
    )
    fact = mart.fact_transactions(wh).select("transaction_id", F.col("transaction_amount_uah").alias("fact_amount_uah"))
    zero = F.lit(0).cast(MONEY)
    return compat.join(fact, "transaction_id", "full").select(
        "transaction_id",
        F.coalesce("compat_rows", F.lit(0)).alias("compat_rows"),
        "compat_amount_uah",
        "fact_amount_uah",
        (F.coalesce("compat_amount_uah", zero) - F.coalesce("fact_amount_uah", zero)).cast(MONEY).alias("difference_uah"),
    )


# Jobs -----------------------------------------------------------------------------------


def run_balance_reconciliation(spark, raw_dir: str) -> DataFrame:
    return balance_reconciliation(Warehouse(spark, raw_dir))


def run_month_close_restatement(spark, raw_dir: str) -> DataFrame:
    return month_close_restatement(Warehouse(spark, raw_dir).raw("raw_transactions"))


def run_fact_duplication_report(spark, raw_dir: str) -> DataFrame:
    return fact_duplication_report(Warehouse(spark, raw_dir))
