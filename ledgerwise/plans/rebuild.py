"""Full rebuild of the staging and mart layers from the raw layer.

Tables are written in dependency order: the six staging tables first, then the
calendar and the dimensions, then the fact. The mart reads the stored staging tables
back (one scan of each raw table per rebuild, and later steps start from stored data
rather than from a re-run of staging). The raw layer is only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.plans import mart, staging
from ledgerwise.schemas import STAGING_TABLES
from ledgerwise.warehouse import Warehouse


def rebuild_warehouse(wh: Warehouse) -> DataFrame:
    """Rebuild every staging and mart table; one row per table with its row count."""
    spark = wh.spark
    wh.create_layer("staging")
    wh.create_layer("mart")
    written: list[tuple[str, str, DataFrame]] = []
    stored = {}
    for name in STAGING_TABLES:
        stored[name] = staging.write_staging_table(wh, name)
        written.append(("staging", name, stored[name]))

    dim_date = wh.replace(mart.dim_date(spark), "mart", "DIM_DATETIME")
    dim_customer = wh.replace(mart.dim_customer(wh.raw("raw_customers")), "mart", "DIM_CUSTOMER")
    dim_account = wh.replace(
        stored["stg_accounts"].select(
            mart.surrogate_key(F.col("account_id")).alias("account_key"),
            "account_id", "customer_id", "account_type", "currency_code", "created_at",
        ),
        "mart",
        "DIM_ACCOUNT",
    )
    dim_type = wh.replace(
        mart.dim_transaction_type(stored["stg_transactions"]), "mart", "DIM_TRANSACTION_TYPE"
    )
    dim_merchant = wh.replace(
        mart.dim_merchant(stored["stg_transactions"], stored["stg_mcc_directory"]),
        "mart",
        "DIM_MERCHANT",
    )
    first = Window.partitionBy("customer_id").orderBy("valid_from")
    versions = dim_customer.withColumn("is_first", F.row_number().over(first) == 1)
    fact = mart.enrich_transactions(
        staging.latest_transactions(wh.raw("raw_transactions")),
        stored["stg_accounts"],
        versions,
        mart.daily_rates(stored["stg_currency_rates"]),
    ).select(*mart.FACT_COLUMNS)
    fact = wh.replace(fact, "mart", "FACT_TRANSACTIONS")
    written += [
        ("mart", "DIM_DATETIME", dim_date),
        ("mart", "DIM_CUSTOMER", dim_customer),
        ("mart", "DIM_ACCOUNT", dim_account),
        ("mart", "DIM_TRANSACTION_TYPE", dim_type),
        ("mart", "DIM_MERCHANT", dim_merchant),
        ("mart", "FACT_TRANSACTIONS", fact),
    ]
    rows = [(layer, name, int(df.count())) for layer, name, df in written]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def run_rebuild_warehouse(spark, raw_dir: str) -> DataFrame:
    return rebuild_warehouse(Warehouse(spark, raw_dir, catalog=True))
