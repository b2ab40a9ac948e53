"""Reports that reconcile figures, on small logs whose answers are known."""

import datetime as dt
import random
from decimal import Decimal
from ledgerwise.plans import mart, reconciliation
from ledgerwise.warehouse import Warehouse
from tests.conftest import raw_rows


def test_a_booking_at_the_instant_of_a_report_belongs_to_the_next_period(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    days = ["2025-01-01 06:00:00", "2025-01-05 06:00:00", "2025-01-09 06:00:00"]
    reports = [{"id": "a", "balance": b, "_ingested_at": d} for b, d in zip(["100", "70", "75.5"], days)]
    unread = {"id": "a", "balance": "N/A", "_ingested_at": "2025-01-03 06:00:00"}
    single = {"id": "single", "balance": "1", "_ingested_at": days[0]}
    raw_rows(spark, "raw_accounts", *reports, reports[0], unread, single).write.parquet(wh.raw_path("raw_accounts"))
    booked = [("before", "2025-01-01T05:59:59Z", "1"), ("first", "2025-01-01T06:00:00Z", "-10"),
              ("last", "2025-01-05T05:59:59Z", "-20"), ("next", "2025-01-05T06:00:00Z", "5"),
              ("after", "2025-01-09T06:00:00Z", "7"), ("none", "2025-01-02T00:00:00Z", None)]
    rows = [{"transaction_id": i, "account_id": "a", "transaction_date": t, "amount": m, "_ingested_at": days[2]} for i, t, m in booked]
    stale = {**rows[1], "amount": "-999", "_ingested_at": days[0]}
    raw_rows(spark, "raw_transactions", *rows, stale).write.parquet(wh.raw_path("raw_transactions"))
    found = reconciliation.balance_reconciliation(wh).orderBy("period_start").collect()
    assert [(str(r.period_start), str(r.period_end), r.balance_change, r.transaction_count, r.transaction_sum, r.difference)
            for r in found] == [
        (days[0], days[1], Decimal(-30), 2, Decimal(-30), Decimal(0)),
        (days[1], days[2], Decimal("5.5"), 1, Decimal(5), Decimal("0.5")),
    ]


def test_months_are_restated_by_late_corrected_and_moved_transactions(spark):
    def sent(name, day, amount, landed, currency="UAH"):
        return {"transaction_id": name, "transaction_date": f"{day}T12:00:00Z", "amount": amount, "currency": currency, "_ingested_at": landed}

    in_time, closing = "2025-02-01 23:59:59", "2025-02-02 00:00:00"
    raw = raw_rows(
        spark, "raw_transactions",
        sent("kept", "2025-01-10", "1", in_time), sent("kept", "2025-01-10", "1", in_time),
        sent("late", "2025-01-31", "10", closing),
        sent("corrected", "2025-01-05", "100", in_time), sent("corrected", "2025-01-05", "150", closing),
        sent("moved", "2025-01-31", "1000", in_time), sent("moved", "2025-02-01", "1000", closing),
        sent("moved early", "2025-01-31", "5", "2025-02-01 00:00:00"), sent("moved early", "2025-02-01", "5", in_time),
        {"transaction_id": "no time", "amount": "7", "_ingested_at": in_time},
    )
    found = {str(r.month_start): tuple(map(int, r[2:])) for r in reconciliation.month_close_restatement(raw).collect()}
    assert found == {
        "2025-01-01": (3, 1101, 3, 161, 161 - 1101),
        "2025-02-01": (2, 1005, 2, 1005, 0),
    }


def test_counted_repeats_are_the_rows_of_the_legacy_fact(spark, small):
    wh = Warehouse(spark, small)
    counted = {r.transaction_id: r.compat_rows for r in reconciliation.fact_duplication_report(wh).collect() if r.compat_rows}
    made = {r.transaction_id: r["count"] for r in mart.fact_transactions_compat(wh).groupBy("transaction_id").count().collect()}
    assert counted == made and max(made.values()) > 1
