"""What money is spent on: merchants' categories over time, standing costs, a cube of totals, and
payments split to stay below a limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.parsing import month_start
from ledgerwise.functions.rules import merchant_name, transaction_type
from ledgerwise.operators.history import change_points
from ledgerwise.operators.joins import stored_lookup
from ledgerwise.operators.latest import latest_per_key
from ledgerwise.operators.scan import neighbours, running_sums
from ledgerwise.plans import mart, staging
from ledgerwise.session import checkpoint_root
from ledgerwise.warehouse import Warehouse

MONEY = "decimal(38,9)"
NO_CATEGORY = "Uncategorised"
CUBE = ["month_start", "category", "transaction_type", "account_type"]
#: Sums that one task takes to all subsets of the cube's dimensions: its memory doesn't grow with the data.
CUBE_ROWS = 25_000
CASH_OUT = ("ATM Withdrawal", "P2P Transfer")


def merchant_history(stg_transactions: DataFrame, stg_mcc_directory: DataFrame) -> DataFrame:
    """Every merchant with each description that its code has had, and when it was valid.

    The current rows hold what the merchant dimension does. A code that the directory lacks gives
    one row without a category."""
    loads = latest_per_key(stg_mcc_directory, ["mcc", "_ingested_at"], ["mcc_category_description"])
    wordings = change_points(loads, "mcc", ["_ingested_at"], [F.col("mcc_category_description")]).select(
        "mcc", F.col("mcc_category_description").alias("category"), "valid_from", "valid_to"
    )
    return mart.distinct_merchants(stg_transactions).join(stored_lookup(wordings), "mcc", "left").select(
        mart.merchant_key().alias("merchant_key"), "mcc", "merchant_name", "category", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def debits(wh: Warehouse) -> DataFrame:
    """Fact rows that take money from an account, with their owner and the UAH amount as ``debit``."""
    fact = mart.fact_with_context(wh, carry=["owner_id"]).where(F.col("transaction_amount") < 0)
    return fact.withColumns(
        {"debit": -F.col("transaction_amount_uah"), "month_start": month_start(F.col("transaction_date_key"))}
    )


def total(column: str):
    """The sum of an amount, 0 if there is none."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY)


def recurring_payments(wh: Warehouse, min_months: int = 3) -> DataFrame:
    """Merchants that a customer paid in at least ``min_months`` months in a row, once for each such run."""
    who = ["customer_id", "mcc", "merchant_name"]
    months = (
        debits(wh).where(F.col("merchant_key").isNotNull())
        .groupBy(F.col("owner_id").alias("customer_id"), "mcc", merchant_name(F.col("description")).alias("merchant_name"),
                 "month_start")
        .agg(F.count("*").alias("payments"), total("debit").alias("debit"))
    )
    # Months in a row keep their distance to their place in the merchant's list of paid months.
    place = F.row_number().over(Window.partitionBy(*who).orderBy("month_start"))
    runs = months.withColumn("_run", F.year("month_start") * 12 + F.month("month_start") - place)
    return (
        runs.groupBy(*who, "_run")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.sum("payments").alias("payment_count"),
            total("debit").alias("debit_uah"),
        )
        .where(F.col("month_count") >= min_months)
        .drop("_run")
    )


def spending_cube(wh: Warehouse) -> DataFrame:
    """Spending by month, merchant category, transaction type and account type, and by every subset
    of the four. ``grouped_by`` names the subset.

    Payments are added up by customer first. All later steps work on these sums, and customers are
    counted as rows, not as sets of ids."""
    code = F.when(F.col("merchant_key").isNotNull(), F.col("mcc"))
    sums = [F.sum("transaction_count").alias("transaction_count"), total("debit").alias("debit")]
    by_account = (
        debits(wh)
        .groupBy("month_start", "account_id", "owner_id", code.alias("mcc"),
                 transaction_type(F.col("description")).alias("transaction_type"))
        .agg(F.count("*").alias("transaction_count"), total("debit").alias("debit"))
    )
    types = staging.stg_accounts(wh.raw("raw_accounts")).select("account_id", "account_type")
    categories = stored_lookup(mart.latest_mcc_descriptions(staging.stg_mcc_directory(wh.raw("raw_mcc_codes"))))
    by_customer = (
        by_account.join(types, "account_id").join(categories, "mcc", "left")
        .withColumn("category", F.coalesce("category", F.lit(NO_CATEGORY)))
        .groupBy(*CUBE, "owner_id").agg(*sums)
    )
    # All of a customer's sums are in one partition, so their subsets need no further shuffle.
    checkpoint_root(wh.spark)
    by_customer = by_customer.checkpoint()
    parts = by_customer.count() // CUBE_ROWS + 1
    subsets = [[c for i, c in enumerate(CUBE) if chosen >> i & 1] for chosen in range(2 ** len(CUBE))]
    kinds = dict(by_customer.dtypes)
    cells = F.inline(F.array(*[
        F.struct(F.lit(",".join(s)).alias("grouped_by"),
                 *[(F.col(c) if c in s else F.lit(None).cast(kinds[c])).alias(c) for c in CUBE])
        for s in subsets
    ]))
    each = (
        by_customer.repartition(parts, "owner_id").select("owner_id", "transaction_count", "debit", cells)
        .groupBy("grouped_by", *CUBE, "owner_id").agg(*sums)
    )
    return each.groupBy("grouped_by", *CUBE).agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.count("*").alias("customer_count"),
        total("debit").alias("debit_uah"),
    )


def windows_above(payments: DataFrame, limit: int, days: int) -> DataFrame:
    """Payments at which a customer's payments of the last ``days`` times 24 hours reach ``limit``.

    ``payments`` holds transaction_id, customer_id, account_id (of one customer), at and debit. A
    payment enters the window at its time and leaves it ``days`` later, so the window's sums are
    running totals over these two changes. An account enters with a payment that has none of its
    own in the window before, and leaves likewise."""
    length = F.make_dt_interval(F.lit(days))
    near = neighbours(payments, "account_id", ["at", "transaction_id"], ["at"])
    enters = F.coalesce(F.col("_prev_at") + length <= F.col("at"), F.lit(True)).cast("long")
    leaves = F.coalesce(F.col("at") + length <= F.col("_next_at"), F.lit(True)).cast("long")

    def change(at, transaction_id, uah, count, accounts):
        return F.struct(at.alias("at"), transaction_id.alias("transaction_id"), uah.alias("_uah"),
                        count.alias("_count"), accounts.alias("_accounts"))

    changes = near.select("customer_id", F.inline(F.array(
        change(F.col("at"), F.col("transaction_id"), F.col("debit"), F.lit(1).cast("long"), enters),
        change(F.col("at") + length, F.lit(None).cast("string"), -F.col("debit"), F.lit(-1).cast("long"), -leaves),
    )))
    windows = running_sums(
        changes, "customer_id", ["at"], {"window_uah": "_uah", "window_count": "_count", "account_count": "_accounts"}
    )
    return windows.where(F.col("transaction_id").isNotNull() & (F.col("window_uah") >= limit))


def structuring_alerts(wh: Warehouse, limit_uah: int = 5000, days: int = 30) -> DataFrame:
    """Withdrawals and outgoing transfers, each below the limit, that reach it together with the same
    customer's others of the last ``days`` days."""
    small = debits(wh).where(
        transaction_type(F.col("description")).isin(*CASH_OUT) & (F.col("debit") < limit_uah)
    ).select("transaction_id", F.col("owner_id").alias("customer_id"), "account_id",
             F.col("transaction_timestamp").alias("at"), "debit")
    return windows_above(small, limit_uah, days).select(
        "transaction_id", "customer_id", F.col("at").alias("transaction_timestamp"),
        "window_count", "account_count", F.col("window_uah").cast(MONEY).alias("window_uah"),
    )


# Jobs -----------------------------------------------------------------------------------


def run_merchant_history(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return merchant_history(
        staging.stg_transactions(wh.raw("raw_transactions")), staging.stg_mcc_directory(wh.raw("raw_mcc_codes"))
    )


def run_recurring_payments(spark, raw_dir: str) -> DataFrame:
    return recurring_payments(Warehouse(spark, raw_dir))


def run_spending_cube(spark, raw_dir: str) -> DataFrame:
    return spending_cube(Warehouse(spark, raw_dir))


def run_structuring_alerts(spark, raw_dir: str) -> DataFrame:
    return structuring_alerts(Warehouse(spark, raw_dir))
