"""Record tracing: follow customers and transactions through raw, staging and mart.

The ids to trace are a list (a handful typed by an analyst) or a DataFrame (an audit
sample, or every id of a table). Matching is exact. Ids are applied to the raw tables
before any ranking or history step -- both are computed per id, so the result is the
same as filtering afterwards, and a trace of a few ids reads little more than that.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.plans import mart, staging
from ledgerwise.warehouse import Warehouse

Ids = Iterable[str] | DataFrame


def id_frame(spark: SparkSession, ids: Ids, column: str) -> DataFrame:
    """Ids as a one-column DataFrame named ``column``, without duplicates."""
    if isinstance(ids, DataFrame):
        first = ids.columns[0]
        return ids.select(F.col(first).cast("string").alias(column)).distinct()
    schema = T.StructType([T.StructField(column, T.StringType(), True)])
    return F.broadcast(spark.createDataFrame([(str(i),) for i in set(ids)], schema))


def only_ids(df: DataFrame, ids: Ids, column: str) -> DataFrame:
    """Rows whose ``column`` is one of ``ids``: a filter pushed into the Parquet scan for
    a list, a left semi join for a DataFrame of ids."""
    if isinstance(ids, DataFrame):
        return df.join(id_frame(df.sparkSession, ids, column), column, "left_semi")
    return df.where(F.col(column).isin(sorted({str(i) for i in ids})))


# Customers ---------------------------------------------------------------------------


def trace_customer_raw(wh: Warehouse, ids: Ids) -> DataFrame:
    """Every landed image of the customers, in load order."""
    raw = wh.raw("raw_customers")
    chosen = only_ids(raw, ids, "id")
    return chosen.select(F.col("id").alias("customer_id"), "status", "_ingested_at").orderBy(
        "_ingested_at"
    )


def trace_customer_stage(wh: Warehouse, ids: Ids) -> DataFrame:
    """The current cleaned row of each customer."""
    raw = only_ids(wh.raw("raw_customers"), ids, "id")
    return staging.stg_customers(raw).select(
        "customer_id", "first_name", "status", "registration_date", "_ingested_at"
    )


def trace_customer_mart(wh: Warehouse, ids: Ids) -> DataFrame:
    """All history versions of the customers, in order of validity."""
    raw = only_ids(wh.raw("raw_customers"), ids, "id")
    return (
        mart.dim_customer(raw)
        .select("customer_key", "customer_id", "status", "valid_from", "valid_to", "is_current")
        .orderBy("customer_id", "valid_from")
    )


# Transactions ------------------------------------------------------------------------


def trace_transaction_raw(wh: Warehouse, ids: Ids) -> DataFrame:
    """Each transaction exactly as landed, every copy."""
    raw = wh.raw("raw_transactions")
    chosen = only_ids(raw, ids, "transaction_id")
    return chosen.select("transaction_id", "amount", "currency", "description", "transaction_date")


def trace_transaction_stage(wh: Warehouse, ids: Ids) -> DataFrame:
    """The typed, unconverted staged rows of each transaction (one per raw copy)."""
    raw = only_ids(wh.raw("raw_transactions"), ids, "transaction_id")
    return staging.stg_transactions(raw).select(
        "transaction_id", "amount", "currency_code", "description", "transaction_timestamp"
    )


def trace_transaction_mart(wh: Warehouse, ids: Ids, current_only: bool = False) -> DataFrame:
    """Original and UAH amounts, the customer's first name in the version valid at the
    transaction time, and the month name.

    ``current_only`` keeps only rows whose matched version is still current, as the
    legacy lookup did (which hides transactions of customers who changed later).
    """
    fact = mart.enrich_transactions(
        staging.latest_transactions(only_ids(wh.raw("raw_transactions"), ids, "transaction_id")),
        staging.stg_accounts(wh.raw("raw_accounts")),
        mart.customer_versions(wh.raw("raw_customers")),
        mart.daily_rates(staging.stg_currency_rates(wh.raw("raw_rates"))),
        carry=["first_name", "is_current"],
    )
    return (fact.where("is_current") if current_only else fact).select(
        "transaction_id", "transaction_amount", "currency_code", "transaction_amount_uah",
        "first_name", F.date_format("transaction_date_key", "MMMM").alias("month_name"),
    )


# Jobs over every id of the table ------------------------------------------------------


def all_customer_ids(wh: Warehouse) -> DataFrame:
    return wh.raw("raw_customers").select("id")


def all_transaction_ids(wh: Warehouse) -> DataFrame:
    return wh.raw("raw_transactions").select("transaction_id")


def run_trace_customer_raw(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return trace_customer_raw(wh, all_customer_ids(wh))


def run_trace_customer_stage(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return trace_customer_stage(wh, all_customer_ids(wh))


def run_trace_customer_mart(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return trace_customer_mart(wh, all_customer_ids(wh))


def run_trace_transaction_raw(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return trace_transaction_raw(wh, all_transaction_ids(wh))


def run_trace_transaction_stage(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return trace_transaction_stage(wh, all_transaction_ids(wh))


def run_trace_transaction_mart(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return trace_transaction_mart(wh, all_transaction_ids(wh))


def run_trace_transaction_mart_current(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return trace_transaction_mart(wh, all_transaction_ids(wh), current_only=True)
