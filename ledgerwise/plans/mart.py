"""Mart layer: the star schema of transactions and its dimensions.

Surrogate keys are pure functions of natural keys (see ``functions.keys``), so the fact
computes its account, type and merchant keys directly from the transaction and never
joins those dimensions back: the only joins the fact needs are to the current account
(its owner), to the owner's history version valid at the transaction time, and to the
day's exchange rate.

Each model exists in two modes. The default is the corrected model; the ``*_compat``
builders keep the legacy warehouse's semantics (history on raw uncleaned values, type
keys on the type alone, merchants joined on the code alone, versions compared with the
transaction time without opening the first version to the past), for reconciliation
against reports built on the legacy tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.keys import surrogate_key
from ledgerwise.functions.money import to_base_currency
from ledgerwise.functions.parsing import utc_date
from ledgerwise.functions.rules import (
    is_merchant_mcc,
    merchant_name,
    merchant_name_exact_prefix,
    transaction_category,
    transaction_type,
)
from ledgerwise.operators.history import change_points, point_in_time_join
from ledgerwise.operators.joins import bounded_broadcast, stored_lookup
from ledgerwise.operators.latest import latest_per_key
from ledgerwise.plans import staging
from ledgerwise.warehouse import Warehouse

CALENDAR_START = "2020-01-01"
CALENDAR_END = "2030-12-31"

#: So many merchants (a code and a key each, about 50 MB) are sent to every executor at most.
MERCHANTS_SENT = 1_000_000

FACT_COLUMNS = [
    "transaction_key",
    "customer_key",
    "account_key",
    "merchant_key",
    "transaction_type_key",
    "transaction_date_key",
    "transaction_amount",
    "currency_code",
    "transaction_amount_uah",
    "transaction_id",
]
DIM_CUSTOMER_COLUMNS = [
    "customer_key",
    "customer_id",
    "first_name",
    "last_name",
    "status",
    "registration_date",
    "valid_from",
    "valid_to",
    "is_current",
]


# Calendar --------------------------------------------------------------------------


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with its parts and names."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        d,
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.month(d).cast("bigint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        F.date_format(d, "EEEE").alias("day_of_week"),
    )


# Customers -------------------------------------------------------------------------


def customer_versions(raw_customers: DataFrame) -> DataFrame:
    """Type 2 history of cleaned name and status, with ``is_first`` for the earliest."""
    winners = latest_per_key(raw_customers, ["id", "_ingested_at"], order=())
    images = staging.clean_customer_images(winners)
    versions = change_points(
        images,
        key="customer_id",
        order=["_ingested_at"],
        tracked=[F.col("first_name"), F.col("last_name"), F.col("status")],
    )
    return versions.withColumn(
        "customer_key", surrogate_key(F.col("customer_id"), F.col("valid_from"))
    )


def dim_customer(raw_customers: DataFrame) -> DataFrame:
    """Type 2 customer dimension rebuilt from the raw change log."""
    return customer_versions(raw_customers).select(*DIM_CUSTOMER_COLUMNS)


RAW_CUSTOMER_ORDER = [
    "_ingested_at", "first_name", "last_name", "phone_number", "status",
    "registration_date", "_source_system",
]


def dim_customer_compat(raw_customers: DataFrame) -> DataFrame:
    """History with the legacy change test: every raw row takes part (rows at
    one instant in tie order, the winner last), and the change test compares raw first
    name, last name and status concatenated without a separator, NULL read as ''."""
    change = F.concat(*[F.coalesce(F.col(c), F.lit("")) for c in ("first_name", "last_name", "status")])
    kept = change_points(raw_customers, key="id", order=RAW_CUSTOMER_ORDER, tracked=[change])
    cleaned = staging.customer_clean_columns()
    return kept.select(
        surrogate_key(F.col("id"), F.col("valid_from")).alias("customer_key"),
        *[cleaned[c].alias(c) for c in ("customer_id", "first_name", "last_name", "status", "registration_date")],
        "valid_from",
        "valid_to",
        "is_current",
    )


# Accounts --------------------------------------------------------------------------


def dim_account(raw_accounts: DataFrame) -> DataFrame:
    """Type 1 account dimension: current attributes of each staged account."""
    return staging.stg_accounts(raw_accounts).select(
        surrogate_key(F.col("account_id")).alias("account_key"),
        "account_id", "customer_id", "account_type", "currency_code", "created_at",
    )


def dim_account_history(raw_accounts: DataFrame) -> DataFrame:
    """Type 2 history of accounts: owner, type, currency and credit limit versions."""
    winners = latest_per_key(raw_accounts, ["id", "_ingested_at"], order=())
    images = staging.clean_account_images(winners)
    versions = change_points(
        images,
        key="account_id",
        order=["_ingested_at"],
        tracked=[F.col(c) for c in ("customer_id", "account_type", "currency_code", "credit_limit")],
    )
    return versions.select(
        surrogate_key(F.col("account_id"), F.col("valid_from")).alias("account_key"),
        "account_id", "customer_id", "account_type", "currency_code", "credit_limit",
        "valid_from", "valid_to", "is_current",
    )


# Transaction types and merchants ---------------------------------------------------


def classify(stg_transactions: DataFrame) -> DataFrame:
    """Adds ``transaction_type`` and ``transaction_category`` from the description."""
    return stg_transactions.withColumns(
        {
            "transaction_type": transaction_type(F.col("description")),
            "transaction_category": transaction_category(F.col("description")),
        }
    )


def transaction_type_key(compat: bool = False):
    if compat:
        return surrogate_key(F.col("transaction_type"))
    return surrogate_key(F.col("transaction_type"), F.col("transaction_category"))


def dim_transaction_type(stg_transactions: DataFrame, compat: bool = False) -> DataFrame:
    """Distinct (type, category) pairs the rules assign; at most (rules + 1) x 2 rows."""
    pairs = classify(stg_transactions).select("transaction_type", "transaction_category").distinct()
    return pairs.select(
        transaction_type_key(compat).alias("transaction_type_key"),
        "transaction_type",
        "transaction_category",
    )


def merchant_key(compat: bool = False):
    if compat:
        return surrogate_key(F.col("mcc"), F.coalesce(F.col("merchant_name"), F.lit("")))
    return surrogate_key(F.col("mcc"), F.col("merchant_name"))


def latest_mcc_descriptions(stg_mcc_directory: DataFrame) -> DataFrame:
    """Latest-landed description per code (ties: greatest description)."""
    rows = stg_mcc_directory.select("mcc", "_ingested_at", "mcc_category_description")
    return latest_per_key(rows, ["mcc"], ["_ingested_at", "mcc_category_description"]).select(
        "mcc", F.col("mcc_category_description").alias("category")
    )


def distinct_merchants(stg_transactions: DataFrame) -> DataFrame:
    """Merchants inferred from descriptions: one row per (mcc, extracted name)."""
    return (
        stg_transactions.where(is_merchant_mcc(F.col("mcc")))
        .select("mcc", merchant_name(F.col("description")).alias("merchant_name"))
        .distinct()
    )


def dim_merchant(stg_transactions: DataFrame, stg_mcc_directory: DataFrame) -> DataFrame:
    """Every merchant with its code's latest description."""
    lookup = stored_lookup(latest_mcc_descriptions(stg_mcc_directory))
    return distinct_merchants(stg_transactions).join(lookup, "mcc", "left").select(
        merchant_key().alias("merchant_key"), "mcc", "merchant_name", "category"
    )


def dim_merchant_compat(stg_transactions: DataFrame, stg_mcc_directory: DataFrame) -> DataFrame:
    """Merchants with case-sensitive prefix removal, joined to every directory row of
    their code (a code loaded with two wordings gives two rows)."""
    merchants = (
        stg_transactions.where(is_merchant_mcc(F.col("mcc")))
        .select("mcc", merchant_name_exact_prefix(F.col("description")).alias("merchant_name"))
        .distinct()
    )
    directory = stg_mcc_directory.select(
        "mcc", F.col("mcc_category_description").alias("category")
    ).distinct()
    return (
        merchants.join(stored_lookup(directory), "mcc", "left")
        .select(merchant_key(compat=True).alias("merchant_key"), "mcc", "merchant_name", "category")
        .distinct()
    )


# Exchange rates --------------------------------------------------------------------


def daily_rates(stg_currency_rates: DataFrame) -> DataFrame:
    """One rate per (currency, day): the latest-landed non-NULL rate (ties: greatest)."""
    rows = stg_currency_rates.where(F.col("rate_to_uah").isNotNull()).select(
        "currency_code", "rate_date", "_ingested_at", "rate_to_uah"
    )
    return latest_per_key(rows, ["currency_code", "rate_date"], ["_ingested_at", "rate_to_uah"]).select(
        "currency_code", "rate_date", "rate_to_uah"
    )


# Fact ------------------------------------------------------------------------------


def owner_versions(stg_accounts: DataFrame, versions: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each account paired with every history version of its current owner. ``carry`` names
    version columns to keep besides the key and the interval.

    Both inputs are dimension-sized, so this join is cheap; joining the fact to its
    result on account_id alone saves a second shuffle of the fact by customer.
    """
    owners = stg_accounts.select("account_id", F.col("customer_id").alias("owner_id"))
    return owners.join(
        versions.select(
            F.col("customer_id").alias("owner_id"), "customer_key", "valid_from", "valid_to", "is_first", *carry
        ),
        "owner_id",
    )


def enrich_transactions(
    transactions: DataFrame,
    stg_accounts: DataFrame,
    versions: DataFrame,
    rates: DataFrame,
    open_past: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Fact rows for typed transactions: owner version at the transaction time, keys
    computed from natural keys, and the amount converted to UAH. ``carry`` names columns of
    the matched version to add; ``owner_id`` is its customer."""
    dated = transactions.where(F.col("transaction_timestamp").isNotNull()).withColumn(
        "transaction_date_key", utc_date(F.col("transaction_timestamp"))
    )
    matched = point_in_time_join(
        dated, owner_versions(stg_accounts, versions, [c for c in carry if c != "owner_id"]),
        "account_id", "account_id", "transaction_timestamp", open_past=open_past,
    ).select("f.*", "v.customer_key", *[f"v.{c}" for c in carry])
    priced = matched.join(
        stored_lookup(rates).withColumnRenamed("rate_date", "transaction_date_key"),
        ["currency_code", "transaction_date_key"],
        "left",
    )
    return priced.select(
        surrogate_key(F.col("transaction_id")).alias("transaction_key"),
        "customer_key",
        surrogate_key(F.col("account_id")).alias("account_key"),
        F.when(
            is_merchant_mcc(F.col("mcc")),
            surrogate_key(F.col("mcc"), merchant_name(F.col("description"))),
        ).alias("merchant_key"),
        surrogate_key(
            transaction_type(F.col("description")), transaction_category(F.col("description"))
        ).alias("transaction_type_key"),
        "transaction_date_key",
        F.col("amount").alias("transaction_amount"),
        "currency_code",
        to_base_currency(F.col("amount"), F.col("currency_code"), F.col("rate_to_uah")).alias(
            "transaction_amount_uah"
        ),
        "transaction_id",
        "account_id",
        "transaction_timestamp",
        "mcc",
        "description",
        *carry,
    )


def fact_with_context(wh: Warehouse, carry: Sequence[str] = ()) -> DataFrame:
    """The default fact with a few natural columns kept for reports (account_id,
    transaction_timestamp, mcc, description), and ``carry`` from the matched version."""
    return enrich_transactions(
        staging.latest_transactions(wh.raw("raw_transactions")),
        staging.stg_accounts(wh.raw("raw_accounts")),
        customer_versions(wh.raw("raw_customers")),
        daily_rates(staging.stg_currency_rates(wh.raw("raw_rates"))),
        carry=carry,
    )


def fact_transactions(wh: Warehouse) -> DataFrame:
    """One row per transaction id, from its latest image."""
    return fact_with_context(wh).select(*FACT_COLUMNS)


def compat_matches(wh: Warehouse) -> DataFrame:
    """Every staged transaction row, classified, with each legacy version of its owner that
    is valid at its time."""
    stg_tx = classify(staging.stg_transactions(wh.raw("raw_transactions")))
    stg_tx = stg_tx.where(F.col("transaction_timestamp").isNotNull()).withColumn(
        "transaction_date_key", utc_date(F.col("transaction_timestamp"))
    )
    versions = dim_customer_compat(wh.raw("raw_customers")).withColumn("is_first", F.lit(False))
    pairs = owner_versions(staging.stg_accounts(wh.raw("raw_accounts")), versions)
    return point_in_time_join(
        stg_tx, pairs, "account_id", "account_id", "transaction_timestamp", open_past=False
    ).select("f.*", "v.customer_key")


def fact_transactions_compat(wh: Warehouse) -> DataFrame:
    """The fact joined with the legacy joins: every staged row, history
    matched on load time, types joined on the type alone, merchants on the code alone
    and every rate row of the day, one output row per combination.

    Merchants repeat each row hundreds of times, so they come last: keys and amounts are
    worked out before, and rows are dealt evenly whoever's account they are on. Most of the result
    falls on a few codes, so rows are not shuffled by code while the merchants fit in memory."""
    types = dim_transaction_type(staging.stg_transactions(wh.raw("raw_transactions")), compat=True).select(
        "transaction_type", "transaction_type_key"
    )
    merchants = dim_merchant_compat(
        staging.stg_transactions(wh.raw("raw_transactions")),
        staging.stg_mcc_directory(wh.raw("raw_mcc_codes")),
    ).select("mcc", "merchant_key")
    rates = staging.stg_currency_rates(wh.raw("raw_rates")).select(
        "currency_code", F.col("rate_date").alias("transaction_date_key"), "rate_to_uah"
    )
    priced = compat_matches(wh).join(stored_lookup(rates), ["currency_code", "transaction_date_key"], "left").select(
        surrogate_key(F.col("transaction_id")).alias("transaction_key"),
        "customer_key",
        surrogate_key(F.col("account_id")).alias("account_key"),
        "transaction_date_key",
        F.col("amount").alias("transaction_amount"),
        "currency_code",
        to_base_currency(F.col("amount"), F.col("currency_code"), F.col("rate_to_uah")).alias(
            "transaction_amount_uah"
        ),
        "transaction_id",
        "transaction_type",
        "mcc",
    )
    tasks = max(int(wh.spark.conf.get("spark.sql.shuffle.partitions")), wh.spark.sparkContext.defaultParallelism)
    dealt = priced.repartition(tasks, "transaction_key")
    lookup = stored_lookup(merchants)
    if lookup.count() <= MERCHANTS_SENT:
        lookup = bounded_broadcast(lookup)
    joined = dealt.join(bounded_broadcast(types), "transaction_type").join(lookup, "mcc", "left")
    return joined.select(*FACT_COLUMNS)


# Jobs: (spark, raw_dir) -> stored table ----------------------------------------------


def run_dim_customer(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return wh.replace(dim_customer(wh.raw("raw_customers")), "mart", "DIM_CUSTOMER")


def run_dim_customer_compat(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return dim_customer_compat(wh.raw("raw_customers"))


def run_dim_account(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return wh.replace(dim_account(wh.raw("raw_accounts")), "mart", "DIM_ACCOUNT")


def run_dim_account_history(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return dim_account_history(wh.raw("raw_accounts"))


def run_dim_transaction_type(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    stg = staging.stg_transactions(wh.raw("raw_transactions"))
    return wh.replace(dim_transaction_type(stg), "mart", "DIM_TRANSACTION_TYPE")


def run_dim_transaction_type_compat(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return dim_transaction_type(staging.stg_transactions(wh.raw("raw_transactions")), compat=True)


def run_dim_merchant(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    stg = staging.stg_transactions(wh.raw("raw_transactions"))
    mcc = staging.stg_mcc_directory(wh.raw("raw_mcc_codes"))
    return wh.replace(dim_merchant(stg, mcc), "mart", "DIM_MERCHANT")


def run_dim_merchant_compat(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return dim_merchant_compat(
        staging.stg_transactions(wh.raw("raw_transactions")),
        staging.stg_mcc_directory(wh.raw("raw_mcc_codes")),
    )


def run_fact_transactions(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return wh.replace(fact_transactions(wh), "mart", "FACT_TRANSACTIONS")


def run_fact_transactions_compat(spark, raw_dir: str) -> DataFrame:
    return fact_transactions_compat(Warehouse(spark, raw_dir))
