"""Reference SQL (DuckDB) for the data-quality reports, for comparison in tests."""

from ledgerwise.plans.sql_parts import ISO_ANY, ISO_MICROS, decimal, instant, json_kind, with_ctes, ymd

DUPLICATE_TRANSACTION_REPORT = """
SELECT transaction_id, count(*) AS row_count,
       count(DISTINCT (account_id, amount, currency, description, mcc, transaction_date)) AS distinct_images,
       count(DISTINCT _ingested_at) AS load_count,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM raw_transactions GROUP BY transaction_id HAVING count(*) > 1"""

ORPHAN_TRANSACTION_REPORT = with_ctes("""
SELECT t.transaction_id, t.account_id, a.customer_id,
       CASE WHEN t.transaction_timestamp IS NULL THEN 'bad_timestamp'
            WHEN a.account_id IS NULL THEN 'unknown_account'
            WHEN a.customer_id IS NULL THEN 'no_owner'
            ELSE 'unknown_customer' END AS reason
FROM latest_transactions t LEFT JOIN stg_accounts a ON t.account_id = a.account_id
WHERE t.transaction_timestamp IS NULL OR a.account_id IS NULL OR a.customer_id IS NULL
   OR a.customer_id NOT IN (SELECT id FROM raw_customers WHERE id IS NOT NULL)""")

UNKNOWN_MCC_REPORT = with_ctes("""
SELECT mcc, count(*) AS transaction_rows, min(transaction_timestamp) AS first_seen,
       max(transaction_timestamp) AS last_seen
FROM stg_transactions
WHERE mcc <> 'UNKNOWN' AND mcc NOT IN (SELECT mcc FROM stg_mcc_directory WHERE mcc IS NOT NULL)
GROUP BY mcc""")

MCC_DESCRIPTION_CHANGES = """
SELECT mcc_code AS mcc, category_description AS description, min(_ingested_at) AS first_loaded,
       max(_ingested_at) AS last_loaded, count(*) AS load_count
FROM raw_mcc_codes
WHERE mcc_code IN (SELECT mcc_code FROM raw_mcc_codes GROUP BY mcc_code
                   HAVING count(DISTINCT category_description) > 1)
GROUP BY mcc_code, category_description"""

MISSING_RATE_REPORT = with_ctes("""
SELECT CAST(transaction_timestamp AS DATE) AS transaction_date, currency_code,
       count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(38,9)) AS amount_sum
FROM latest_transactions t
WHERE transaction_timestamp IS NOT NULL AND currency_code IS NOT NULL AND currency_code <> 'UAH'
  AND NOT EXISTS (SELECT 1 FROM stg_currency_rates r WHERE r.rate_to_uah IS NOT NULL
                  AND r.currency_code = t.currency_code
                  AND r.rate_date = CAST(t.transaction_timestamp AS DATE))
GROUP BY 1, 2""")

LATE_ARRIVAL_REPORT = with_ctes("""
SELECT CAST(_ingested_at AS DATE) AS ingest_date,
       CAST(CAST(_ingested_at AS DATE) - CAST(transaction_timestamp AS DATE) AS INTEGER) AS lag_days,
       count(*) AS row_count
FROM stg_transactions WHERE transaction_timestamp IS NOT NULL GROUP BY 1, 2""")

RATE_DATE_MISMATCH_REPORT = with_ctes("""
SELECT rate_date, exchange_date, currency_code, rate_to_uah, _ingested_at
FROM stg_currency_rates WHERE exchange_date IS NULL OR exchange_date <> rate_date""")

_DETAIL_FIELDS = """
detail_fields AS (
  SELECT e.event_id, e.event_type, e.event_timestamp, j.key AS detail_key, j.type AS t, j.value AS v
  FROM stg_app_events e, json_each(e.details_payload) j
  WHERE e.details_payload IS NOT NULL AND json_type(e.details_payload) = 'OBJECT'
)"""

EVENT_DETAIL_SCHEMA = with_ctes(
    f"SELECT event_type, detail_key, {json_kind('t')} AS json_type, count(*) AS event_count "
    "FROM detail_fields GROUP BY 1, 2, 3",
    _DETAIL_FIELDS,
)

FLATTEN_EVENT_DETAILS = with_ctes(
    f"SELECT event_id, event_type, event_timestamp, detail_key, {json_kind('t')} AS json_type, "
    "CASE WHEN t = 'VARCHAR' THEN json_extract_string(v, '$') WHEN t = 'NULL' THEN NULL "
    "ELSE v::VARCHAR END AS value_text FROM detail_fields",
    _DETAIL_FIELDS,
)

QUARANTINE_RAW_ROWS = f"""
SELECT 'raw_customers' AS source_table, 'bad_registration_date' AS reason, id AS record_id,
       registration_date AS bad_value, _ingested_at
FROM raw_customers WHERE registration_date IS NOT NULL AND ({ymd('registration_date')}) IS NULL
UNION ALL
SELECT 'raw_accounts', 'bad_credit_limit', id, credit_limit, _ingested_at
FROM raw_accounts WHERE credit_limit IS NOT NULL AND ({decimal('credit_limit')}) IS NULL
UNION ALL
SELECT 'raw_accounts', 'bad_balance', id, balance, _ingested_at
FROM raw_accounts WHERE balance IS NOT NULL AND ({decimal('balance')}) IS NULL
UNION ALL
SELECT 'raw_accounts', 'bad_created_at', id, created_at, _ingested_at
FROM raw_accounts WHERE created_at IS NOT NULL AND ({instant('created_at', ISO_ANY)}) IS NULL
UNION ALL
SELECT 'raw_transactions', 'bad_transaction_date', transaction_id, transaction_date, _ingested_at
FROM raw_transactions WHERE transaction_date IS NOT NULL AND ({instant('transaction_date', ISO_MICROS)}) IS NULL
UNION ALL
SELECT 'raw_app_events', 'malformed_payload', event_payload, event_payload, _ingested_at
FROM raw_app_events WHERE event_payload IS NOT NULL
  AND NOT CASE WHEN json_valid(event_payload) THEN json_type(event_payload) = 'OBJECT' ELSE false END
UNION ALL
SELECT 'raw_rates', 'bad_rates_payload', strftime(_request_date, '%Y-%m-%d'), rates_payload, _ingested_at
FROM raw_rates WHERE rates_payload IS NOT NULL
  AND NOT CASE WHEN json_valid(rates_payload) THEN json_type(rates_payload) = 'ARRAY' ELSE false END"""
