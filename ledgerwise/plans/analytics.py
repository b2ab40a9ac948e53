"""Business reports over the star schema and the staged event stream.

All money is summed exactly in decimal(38,9). Reports read the default fact, which has
one row per transaction, so no amount is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions import json as J
from ledgerwise.functions.money import exact_product
from ledgerwise.functions.parsing import month_start, utc_date
from ledgerwise.functions.rules import merchant_name
from ledgerwise.operators.joins import stored_lookup
from ledgerwise.operators.latest import earliest_per_key, latest_per_key
from ledgerwise.operators.scan import neighbours, running_sums
from ledgerwise.plans import mart, staging
from ledgerwise.warehouse import Warehouse

MONEY = "decimal(38,9)"
def zero():
    return F.lit(0).cast(MONEY)


def _money_sum(col) -> F.Column:
    return F.coalesce(F.sum(col), zero()).cast(MONEY)


def _debit(col_amount="transaction_amount", col_uah="transaction_amount_uah"):
    """-UAH amount of a converted outgoing transaction, else NULL."""
    return F.when(
        (F.col(col_amount) < 0) & F.col(col_uah).isNotNull(), -F.col(col_uah)
    )


def _credit(col_amount="transaction_amount", col_uah="transaction_amount_uah"):
    return F.when((F.col(col_amount) > 0) & F.col(col_uah).isNotNull(), F.col(col_uah))


def _owner_of_account(wh: Warehouse) -> DataFrame:
    return staging.stg_accounts(wh.raw("raw_accounts")).select(
        "account_id", F.col("customer_id").alias("owner_id")
    )


# Spending and volume ----------------------------------------------------------------------


def monthly_spend_by_customer(wh: Warehouse) -> DataFrame:
    """Monthly UAH spending and income per customer.

    Totals are first taken per (customer version, month) -- combined map-side on the
    fact -- so only those partial totals meet the customer dimension.
    """
    fact = mart.fact_with_context(wh).withColumn("month_start", month_start(F.col("transaction_date_key")))
    per_version = fact.groupBy("customer_key", "month_start").agg(
        F.sum(_debit()).alias("_debit"),
        F.sum(_credit()).alias("_credit"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("transaction_amount_uah").isNull()).alias("_unconverted"),
    )
    versions = mart.customer_versions(wh.raw("raw_customers")).select("customer_key", "customer_id")
    return per_version.join(versions, "customer_key").groupBy("customer_id", "month_start").agg(
        _money_sum(F.col("_debit")).alias("debit_uah"),
        _money_sum(F.col("_credit")).alias("credit_uah"),
        F.sum("_n").cast("bigint").alias("transaction_count"),
        F.sum("_unconverted").cast("bigint").alias("unconverted_count"),
    )


def monthly_volume_by_type(wh: Warehouse) -> DataFrame:
    """Monthly counts and UAH volume by inferred type and category."""
    fact = mart.fact_with_context(wh).withColumns(
        {
            "month_start": month_start(F.col("transaction_date_key")),
            "transaction_type": mart.transaction_type(F.col("description")),
            "transaction_category": mart.transaction_category(F.col("description")),
        }
    )
    return fact.groupBy("month_start", "transaction_type", "transaction_category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _money_sum("transaction_amount_uah").alias("amount_uah_sum"),
        F.count_if(F.col("transaction_amount_uah").isNull()).alias("unconverted_count"),
    )


def merchant_monthly_top10(wh: Warehouse, top: int = 10) -> DataFrame:
    """Top merchants by UAH spending per month, ties at the cut kept.

    Aggregation first shrinks the fact to one row per (month, merchant); the rank
    window then runs per month over merchants only.
    """
    fact = mart.fact_with_context(wh).where(F.col("merchant_key").isNotNull())
    debits = fact.withColumn("_debit", _debit()).where(F.col("_debit").isNotNull())
    # A merchant key is fixed by (code, name), so both come along with the aggregate and
    # the merchant dimension need not be rebuilt from every transaction.
    per_merchant = debits.groupBy(
        month_start(F.col("transaction_date_key")).alias("month_start"), "merchant_key"
    ).agg(
        F.sum("_debit").cast(MONEY).alias("debit_uah"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.max("mcc").alias("mcc"),
        F.max(merchant_name(F.col("description"))).alias("merchant_name"),
    )
    w = Window.partitionBy("month_start").orderBy(F.desc("debit_uah"))
    ranked = per_merchant.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)
    categories = stored_lookup(
        mart.latest_mcc_descriptions(staging.stg_mcc_directory(wh.raw("raw_mcc_codes")))
    )
    return ranked.join(categories, "mcc", "left").select(
        "month_start", "merchant_key", "mcc", "merchant_name", "category", "debit_uah",
        "transaction_count", "rank",
    )


def customer_category_mix(wh: Warehouse) -> DataFrame:
    """Each customer's spending split by merchant category, with shares."""
    fact = mart.fact_with_context(wh).withColumn("_debit", _debit()).where(
        F.col("_debit").isNotNull()
    )
    versions = mart.customer_versions(wh.raw("raw_customers")).select("customer_key", "customer_id")
    # A merchant's category depends on its code alone: spending is summed per (version,
    # merchant code) and the code directory is joined to that.
    categories = stored_lookup(
        mart.latest_mcc_descriptions(staging.stg_mcc_directory(wh.raw("raw_mcc_codes")))
    )
    merchant_mcc = F.when(F.col("merchant_key").isNotNull(), F.col("mcc"))
    per_code = fact.groupBy("customer_key", merchant_mcc.alias("mcc")).agg(F.sum("_debit").alias("_debit"))
    rows = per_code.join(versions, "customer_key").join(categories, "mcc", "left")
    per_cat = rows.groupBy(
        "customer_id", F.coalesce(F.col("category"), F.lit("Uncategorised")).alias("category")
    ).agg(F.sum("_debit").cast(MONEY).alias("debit_uah"))
    total = F.sum("debit_uah").over(Window.partitionBy("customer_id"))
    return per_cat.withColumn(
        "share",
        F.when(total != 0, F.col("debit_uah").cast("double") / total.cast("double")),
    )


def daily_fx_volume(wh: Warehouse) -> DataFrame:
    """Daily foreign-currency volume per currency, original and in UAH."""
    fact = mart.fact_with_context(wh).where(
        F.col("currency_code").isNotNull() & (F.col("currency_code") != "UAH")
    )
    return fact.groupBy(
        F.col("transaction_date_key").alias("transaction_date"), "currency_code"
    ).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("transaction_amount").cast(MONEY).alias("amount_sum"),
        F.sum("transaction_amount_uah").cast(MONEY).alias("amount_uah_sum"),
        F.count("transaction_amount_uah").alias("converted_count"),
    )


def account_running_flow(wh: Warehouse) -> DataFrame:
    """Running UAH flow per account in (timestamp, transaction id) order."""
    fact = mart.fact_with_context(wh).select(
        "account_id", "transaction_id", "transaction_timestamp", "transaction_amount_uah"
    )
    order = ["transaction_timestamp", "transaction_id"]
    return running_sums(fact, "account_id", order, {"running_uah": "transaction_amount_uah"}).select(
        "account_id", "transaction_id", "transaction_timestamp", "transaction_amount_uah",
        F.col("running_uah").cast(MONEY).alias("running_uah"),
    )


# Customers ---------------------------------------------------------------------------------


def customer_360(wh: Warehouse) -> DataFrame:
    """One profile row per current customer: attributes, accounts, spending, app use."""
    customers = staging.stg_customers(wh.raw("raw_customers")).select(
        "customer_id", "first_name", "last_name", "status"
    )
    accounts = staging.stg_accounts(wh.raw("raw_accounts"))
    account_counts = accounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("account_count"))
    owners = accounts.select("account_id", F.col("customer_id"))
    # Totals per account first: the join to owners then moves one row per account,
    # however many transactions a busy account has.
    per_account = mart.fact_with_context(wh).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(_debit()).alias("_debit"),
        F.max("transaction_date_key").alias("_last"),
    )
    spend = (
        per_account.join(owners, "account_id")
        .groupBy("customer_id")
        .agg(
            F.sum("_n").alias("transaction_count"),
            _money_sum(F.col("_debit")).alias("debit_uah"),
            F.max("_last").alias("last_transaction_date"),
        )
    )
    events = (
        staging.stg_app_events(wh.raw("raw_app_events"))
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("event_id").alias("event_count"),
            F.max("event_timestamp").alias("last_event_at"),
        )
    )
    out = (
        customers.join(account_counts, "customer_id", "left")
        .join(spend, "customer_id", "left")
        .join(events, "customer_id", "left")
    )
    return out.select(
        "customer_id", "first_name", "last_name", "status",
        F.coalesce("account_count", F.lit(0)).cast("bigint").alias("account_count"),
        F.coalesce("transaction_count", F.lit(0)).cast("bigint").alias("transaction_count"),
        F.coalesce("debit_uah", zero()).cast(MONEY).alias("debit_uah"),
        "last_transaction_date",
        F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"),
        "last_event_at",
    )


def status_transition_counts(raw_customers: DataFrame) -> DataFrame:
    """Status transitions per month from the type 2 history."""
    versions = mart.dim_customer(raw_customers)
    steps = (
        neighbours(versions, "customer_id", ["valid_from"], ["status", "valid_from"])
        .withColumnRenamed("_prev_status", "from_status")
        .where(F.col("_prev_valid_from").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("status")))
    )
    return steps.groupBy(
        month_start(utc_date(F.col("valid_from"))).alias("month_start"),
        "from_status",
        F.col("status").alias("to_status"),
    ).agg(F.count(F.lit(1)).alias("transition_count"))


def account_balances_uah(wh: Warehouse) -> DataFrame:
    """Current balances per currency, valued at each currency's most recent rate."""
    accounts = staging.stg_accounts(wh.raw("raw_accounts"))
    per_currency = accounts.groupBy("currency_code").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sum("balance").cast(MONEY).alias("balance_sum"),
    )
    rates = staging.stg_currency_rates(wh.raw("raw_rates")).where(
        F.col("rate_to_uah").isNotNull() & F.col("currency_code").isNotNull()
    ).select("currency_code", "rate_date", "_ingested_at", "rate_to_uah")
    latest = latest_per_key(rates, ["currency_code"], ["rate_date", "_ingested_at", "rate_to_uah"])
    joined = per_currency.join(latest, "currency_code", "left")
    is_base = F.col("currency_code") == "UAH"
    rate = F.when(is_base, F.lit(1).cast(MONEY)).otherwise(F.col("rate_to_uah"))
    return joined.select(
        "currency_code",
        "account_count",
        "balance_sum",
        F.when(is_base, F.lit(None).cast("date")).otherwise(F.col("rate_date")).alias("rate_date"),
        rate.cast(MONEY).alias("rate_to_uah"),
        exact_product(F.col("balance_sum"), rate).alias("balance_uah"),
    )


def customer_activity(wh: Warehouse, before: str) -> DataFrame:
    """(customer_id, activity instant) before an instant, from app events and the latest
    transaction of each owned account."""
    events = staging.stg_app_events(wh.raw("raw_app_events")).select(
        "customer_id", F.col("event_timestamp").alias("at")
    )
    # The latest instant per account is enough for a latest instant per customer, and is
    # what crosses the shuffle to the owners' join.
    per_account = (
        staging.stg_transactions(wh.raw("raw_transactions"))
        .where(F.col("transaction_timestamp") < F.to_timestamp(F.lit(before)))
        .groupBy("account_id")
        .agg(F.max("transaction_timestamp").alias("at"))
    )
    tx = per_account.join(_owner_of_account(wh), "account_id").select(
        F.col("owner_id").alias("customer_id"), "at"
    )
    return events.where(F.col("at") < F.to_timestamp(F.lit(before))).unionByName(tx).where(
        F.col("customer_id").isNotNull() & F.col("at").isNotNull()
    )


def inactive_customers(wh: Warehouse, as_of: str = "2026-01-01T00:00:00Z", days: int = 90) -> DataFrame:
    """Active customers with no transaction or app event in the ``days`` before ``as_of``."""
    as_of_ts = F.to_timestamp(F.lit(as_of))
    last = (
        customer_activity(wh, as_of)
        .groupBy("customer_id")
        .agg(F.max("at").alias("last_activity_at"))
    )
    active = staging.stg_customers(wh.raw("raw_customers")).where(F.col("status") == "ACTIVE")
    cutoff = as_of_ts - F.make_dt_interval(F.lit(days))
    return (
        active.select("customer_id")
        .join(last, "customer_id", "left")
        .where(F.col("last_activity_at").isNull() | (F.col("last_activity_at") < cutoff))
    )


def activation_lag(wh: Warehouse) -> DataFrame:
    """Days from registration to the first transaction."""
    customers = staging.stg_customers(wh.raw("raw_customers")).where(
        F.col("registration_date").isNotNull()
    )
    per_account = mart.fact_with_context(wh).groupBy("account_id").agg(
        F.min("transaction_date_key").alias("_first")
    )
    first = (
        per_account.join(_owner_of_account(wh), "account_id")
        .groupBy(F.col("owner_id").alias("customer_id"))
        .agg(F.min("_first").alias("first_transaction_date"))
    )
    return customers.join(first, "customer_id", "left").select(
        "customer_id",
        "registration_date",
        "first_transaction_date",
        F.date_diff("first_transaction_date", "registration_date").cast("int").alias("lag_days"),
    )


def registration_cohort_retention(wh: Warehouse) -> DataFrame:
    """Active customers per registration cohort and months since registration."""
    customers = staging.stg_customers(wh.raw("raw_customers")).where(
        F.col("registration_date").isNotNull()
    ).select("customer_id", month_start(F.col("registration_date")).alias("cohort_month"))
    sizes = customers.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    account_months = (
        mart.fact_with_context(wh)
        .select("account_id", month_start(F.col("transaction_date_key")).alias("activity_month"))
        .distinct()
    )
    active = (
        account_months.join(_owner_of_account(wh), "account_id")
        .select(F.col("owner_id").alias("customer_id"), "activity_month")
        .distinct()
    )
    months = (
        customers.join(active, "customer_id")
        .withColumn("months_since", F.months_between("activity_month", "cohort_month").cast("int"))
        .where(F.col("months_since") >= 0)
    )
    return (
        months.groupBy("cohort_month", "months_since")
        .agg(F.count_distinct("customer_id").alias("active_customers"))
        .join(sizes, "cohort_month")
    )


def customer_snapshot_as_of(raw_customers: DataFrame, as_of: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Customer state as known at ``as_of``: staging over the log up to that instant."""
    return staging.stg_customers(
        raw_customers.where(F.col("_ingested_at") <= F.to_timestamp(F.lit(as_of)))
    )


# Rates -------------------------------------------------------------------------------------


def fx_rate_changes(stg_currency_rates: DataFrame) -> DataFrame:
    """Day-over-day change of each currency's rate, latest load of each day."""
    rows = stg_currency_rates.where(
        F.col("currency_code").isNotNull() & F.col("rate_to_uah").isNotNull()
    ).select("currency_code", "rate_date", "_ingested_at", "rate_to_uah")
    daily = latest_per_key(rows, ["currency_code", "rate_date"], ["_ingested_at", "rate_to_uah"])
    w = Window.partitionBy("currency_code").orderBy("rate_date")
    out = daily.withColumns(
        {
            "previous_rate_date": F.lag("rate_date").over(w),
            "previous_rate": F.lag("rate_to_uah").over(w),
        }
    )
    change = (F.col("rate_to_uah") - F.col("previous_rate")).cast("double") / F.col(
        "previous_rate"
    ).cast("double") * 100.0
    return out.select(
        "currency_code", "rate_date", "rate_to_uah", "previous_rate_date", "previous_rate",
        F.when(F.col("previous_rate") != 0, change).alias("change_pct"),
    )


# App events -------------------------------------------------------------------------------


def failed_logins_by_ip(stg_app_events: DataFrame) -> DataFrame:
    """Failed logins per IP and day (re-delivered copies once), with customers touched."""
    failed = stg_app_events.where(
        (F.col("event_type") == "login_failed")
        & F.col("ip_address").isNotNull()
        & F.col("event_timestamp").isNotNull()
        & F.col("event_id").isNotNull()
    )
    first = earliest_per_key(failed, ["event_id"], ["_ingested_at"])
    return first.groupBy(utc_date(F.col("event_timestamp")).alias("event_date"), "ip_address").agg(
        F.count(F.lit(1)).alias("failure_count"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    )


def device_adoption(stg_app_events: DataFrame) -> DataFrame:
    """Distinct customers and logins per device model and month."""
    logins = stg_app_events.where(
        (F.col("event_type") == "user_login")
        & F.col("device").isNotNull()
        & F.col("event_timestamp").isNotNull()
    )
    return logins.groupBy(
        month_start(utc_date(F.col("event_timestamp"))).alias("month_start"), "device"
    ).agg(
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.count_distinct("event_id").alias("login_count"),
    )


def cashback_category_selections(stg_app_events: DataFrame) -> DataFrame:
    """Each customer's latest cashback choice per month, one row per chosen category."""
    month = J.scalar_text(J.field(F.col("_doc"), "$.month"))
    selections = stg_app_events.where(
        (F.col("event_type") == "cashback_selection_updated")
        & F.col("customer_id").isNotNull()
        & F.col("event_timestamp").isNotNull()
    )
    chosen = J.with_document(selections, "details_payload").select(
        "customer_id",
        month.alias("month"),
        "event_timestamp",
        "event_id",
        "details_payload",
    ).where(F.col("month").isNotNull())
    latest = latest_per_key(
        chosen, ["customer_id", "month"], ["event_timestamp", "event_id", "details_payload"]
    )
    cats = F.try_variant_get("_doc", "$.selectedCategories", "array<variant>")
    elems = J.with_document(latest, "details_payload").select(
        "customer_id", "month", F.col("event_timestamp").alias("selected_at"),
        F.explode(cats).alias("_cat"),
    )
    return (
        elems.where(J.kind(F.col("_cat")) == "string")
        .select(
            "customer_id", "month",
            F.try_variant_get(F.col("_cat"), "$", "string").alias("category"),
            "selected_at",
        )
        .distinct()
    )


# Jobs -----------------------------------------------------------------------------------


def run_monthly_spend_by_customer(spark, raw_dir):
    return monthly_spend_by_customer(Warehouse(spark, raw_dir))


def run_monthly_volume_by_type(spark, raw_dir):
    return monthly_volume_by_type(Warehouse(spark, raw_dir))


def run_merchant_monthly_top10(spark, raw_dir):
    return merchant_monthly_top10(Warehouse(spark, raw_dir))


def run_customer_category_mix(spark, raw_dir):
    return customer_category_mix(Warehouse(spark, raw_dir))


def run_daily_fx_volume(spark, raw_dir):
    return daily_fx_volume(Warehouse(spark, raw_dir))


def run_account_running_flow(spark, raw_dir):
    return account_running_flow(Warehouse(spark, raw_dir))


def run_customer_360(spark, raw_dir):
    return customer_360(Warehouse(spark, raw_dir))


def run_status_transition_counts(spark, raw_dir):
    return status_transition_counts(Warehouse(spark, raw_dir).raw("raw_customers"))


def run_account_balances_uah(spark, raw_dir):
    return account_balances_uah(Warehouse(spark, raw_dir))


def run_inactive_customers(spark, raw_dir):
    return inactive_customers(Warehouse(spark, raw_dir))


def run_activation_lag(spark, raw_dir):
    return activation_lag(Warehouse(spark, raw_dir))


def run_registration_cohort_retention(spark, raw_dir):
    return registration_cohort_retention(Warehouse(spark, raw_dir))


def run_customer_snapshot_as_of(spark, raw_dir):
    return customer_snapshot_as_of(Warehouse(spark, raw_dir).raw("raw_customers"))


def run_fx_rate_changes(spark, raw_dir):
    wh = Warehouse(spark, raw_dir)
    return fx_rate_changes(staging.stg_currency_rates(wh.raw("raw_rates")))


def run_failed_logins_by_ip(spark, raw_dir):
    wh = Warehouse(spark, raw_dir)
    return failed_logins_by_ip(staging.stg_app_events(wh.raw("raw_app_events")))


def run_device_adoption(spark, raw_dir):
    wh = Warehouse(spark, raw_dir)
    return device_adoption(staging.stg_app_events(wh.raw("raw_app_events")))


def run_cashback_category_selections(spark, raw_dir):
    wh = Warehouse(spark, raw_dir)
    return cashback_category_selections(staging.stg_app_events(wh.raw("raw_app_events")))
