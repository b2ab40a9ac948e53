"""The transaction fact: grain, key agreement with dimensions, point-in-time edges."""

from pyspark.sql import functions as F

from ledgerwise.plans import mart, staging
from ledgerwise.warehouse import Warehouse


def test_one_row_per_transaction_and_keys_agree(spark, odd):
    wh = Warehouse(spark, odd)
    fact = mart.fact_transactions(wh).cache()
    assert fact.count() == fact.select("transaction_id").distinct().count()
    stg = staging.stg_transactions(wh.raw("raw_transactions"))
    dims = {
        "account_key": mart.dim_account(wh.raw("raw_accounts")).select("account_key"),
        "customer_key": mart.dim_customer(wh.raw("raw_customers")).select("customer_key"),
        "transaction_type_key": mart.dim_transaction_type(stg).select("transaction_type_key"),
        "merchant_key": mart.dim_merchant(stg, staging.stg_mcc_directory(wh.raw("raw_mcc_codes"))).select(
            "merchant_key"
        ),
    }
    for key, dim in dims.items():
        orphans = fact.where(F.col(key).isNotNull()).join(dim, key, "left_anti").count()
        assert orphans == 0, key


def test_plan_has_no_nested_loop_or_python(spark, small):
    plan = mart.fact_transactions(Warehouse(spark, small))._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_compat_fact_duplicates_as_written(spark, small):
    wh = Warehouse(spark, small)
    compat = mart.fact_transactions_compat(wh)
    # Merchants are joined on the code alone: a transaction repeats per merchant of its code.
    assert compat.groupBy("transaction_id").count().where("count > 1").count() > 0


def test_compat_fact_is_not_shuffled_by_merchant_code(spark, small):
    plan = mart.fact_transactions_compat(Warehouse(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(mcc" not in plan


def test_compat_fact_keeps_merchants_out_of_shuffles_whatever_their_size(spark, small):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        test_compat_fact_is_not_shuffled_by_merchant_code(spark, small)
    finally:
        spark.conf.set(setting, before)
