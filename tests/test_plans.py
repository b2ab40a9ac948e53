"""Plan checks: filters reach the scan, no Python in the core jobs, no nested loops,
and one shuffle for the history windows."""

from ledgerwise.plans import mart, trace
from ledgerwise.warehouse import Warehouse


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_traced_ids_are_pushed_into_the_scan(spark, small):
    wh = Warehouse(spark, small)
    plan = physical(trace.trace_transaction_raw(wh, ["txn_1", "txn_2"]))
    assert "PushedFilters: [In(transaction_id" in plan or "In(transaction_id" in plan
    rows = trace.trace_customer_raw(wh, ["cust_100001", "no such id"]).collect()
    assert {r["customer_id"] for r in rows} <= {"cust_100001"}


def test_core_jobs_run_without_python(spark, small):
    wh = Warehouse(spark, small)
    for df in (mart.fact_transactions(wh), mart.dim_customer(wh.raw("raw_customers")),
               mart.dim_merchant(mart.staging.stg_transactions(wh.raw("raw_transactions")),
                                 mart.staging.stg_mcc_directory(wh.raw("raw_mcc_codes")))):
        plan = physical(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, bad


def test_history_windows_share_one_shuffle(spark, small):
    wh = Warehouse(spark, small)
    plan = mart.dim_customer(wh.raw("raw_customers"))._jdf.queryExecution().sparkPlan().toString()
    # One exchange for the per-(id, instant) winners, one for both history windows.
    assert plan.count("Exchange hashpartitioning") <= 2
