"""Reference SQL (DuckDB) for the record traces over every id, for comparison in tests."""

from ledgerwise.plans.sql_parts import with_ctes

TRACE_CUSTOMER_RAW = "SELECT id AS customer_id, status, _ingested_at FROM raw_customers"
TRACE_CUSTOMER_STAGE = with_ctes(
    "SELECT customer_id, first_name, status, registration_date, _ingested_at FROM stg_customers"
)
TRACE_TRANSACTION_RAW = (
    "SELECT transaction_id, amount, currency, description, transaction_date FROM raw_transactions"
)
TRACE_TRANSACTION_STAGE = with_ctes(
    "SELECT transaction_id, amount, currency_code, description, transaction_timestamp FROM stg_transactions"
)
_MART = """
SELECT f.transaction_id, f.transaction_amount, f.currency_code, f.transaction_amount_uah,
       f.version_first_name AS first_name, strftime(f.transaction_date_key, '%B') AS month_name
FROM fact f
WHERE f.transaction_date_key BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'"""
TRACE_TRANSACTION_MART = with_ctes(_MART)
TRACE_TRANSACTION_MART_CURRENT = with_ctes(_MART + " AND f.version_is_current")
