"""Reference SQL (DuckDB) for the business reports, for comparison in tests."""

from ledgerwise.plans.sql_parts import CLEAN_CUSTOMER_COLUMNS, TIE_CUSTOMERS, product, with_ctes

_DEBIT = ("CASE WHEN transaction_amount < 0 AND transaction_amount_uah IS NOT NULL "
          "THEN -transaction_amount_uah END")
_CREDIT = ("CASE WHEN transaction_amount > 0 AND transaction_amount_uah IS NOT NULL "
           "THEN transaction_amount_uah END")
_MCC_CATEGORY = """
mcc_category AS (
  SELECT mcc, mcc_category_description AS category FROM (
    SELECT *, row_number() OVER (PARTITION BY mcc ORDER BY _ingested_at DESC,
                                 mcc_category_description DESC) AS rn
    FROM stg_mcc_directory) WHERE rn = 1
)"""

MONTHLY_SPEND_BY_CUSTOMER = with_ctes(f"""
SELECT customer_id, CAST(date_trunc('month', transaction_date_key) AS DATE) AS month_start,
       CAST(coalesce(sum({_DEBIT}), 0) AS DECIMAL(38,9)) AS debit_uah,
       CAST(coalesce(sum({_CREDIT}), 0) AS DECIMAL(38,9)) AS credit_uah,
       count(*) AS transaction_count,
       count(*) FILTER (WHERE transaction_amount_uah IS NULL) AS unconverted_count
FROM fact GROUP BY 1, 2""")

MONTHLY_VOLUME_BY_TYPE = with_ctes("""
SELECT CAST(date_trunc('month', transaction_date_key) AS DATE) AS month_start,
       transaction_type, transaction_category, count(*) AS transaction_count,
       CAST(coalesce(sum(transaction_amount_uah), 0) AS DECIMAL(38,9)) AS amount_uah_sum,
       count(*) FILTER (WHERE transaction_amount_uah IS NULL) AS unconverted_count
FROM fact GROUP BY 1, 2, 3""")

CUSTOMER_CATEGORY_MIX = with_ctes(f"""
SELECT customer_id, category, debit_uah,
       CASE WHEN sum(debit_uah) OVER (PARTITION BY customer_id) <> 0
            THEN CAST(debit_uah AS DOUBLE) / CAST(sum(debit_uah) OVER (PARTITION BY customer_id) AS DOUBLE)
       END AS share
FROM (
  SELECT f.customer_id, coalesce(m.category, 'Uncategorised') AS category,
         CAST(sum(-f.transaction_amount_uah) AS DECIMAL(38,9)) AS debit_uah
  FROM fact f LEFT JOIN mcc_category m ON f.merchant_mcc = m.mcc
  WHERE f.transaction_amount < 0 AND f.transaction_amount_uah IS NOT NULL
  GROUP BY 1, 2)""", _MCC_CATEGORY)

DAILY_FX_VOLUME = with_ctes("""
SELECT transaction_date_key AS transaction_date, currency_code, count(*) AS transaction_count,
       CAST(sum(transaction_amount) AS DECIMAL(38,9)) AS amount_sum,
       CAST(sum(transaction_amount_uah) AS DECIMAL(38,9)) AS amount_uah_sum,
       count(transaction_amount_uah) AS converted_count
FROM fact WHERE currency_code IS NOT NULL AND currency_code <> 'UAH' GROUP BY 1, 2""")

CUSTOMER_360 = with_ctes(f"""
SELECT c.customer_id, c.first_name, c.last_name, c.status,
       coalesce(a.account_count, 0) AS account_count,
       coalesce(s.transaction_count, 0) AS transaction_count,
       CAST(coalesce(s.debit_uah, 0) AS DECIMAL(38,9)) AS debit_uah,
       s.last_transaction_date,
       coalesce(e.event_count, 0) AS event_count, e.last_event_at
FROM stg_customers c
LEFT JOIN (SELECT customer_id, count(*) AS account_count FROM stg_accounts GROUP BY 1) a
       ON a.customer_id = c.customer_id
LEFT JOIN (SELECT owner_id, count(*) AS transaction_count, sum({_DEBIT}) AS debit_uah,
                  max(transaction_date_key) AS last_transaction_date
           FROM fact GROUP BY 1) s ON s.owner_id = c.customer_id
LEFT JOIN (SELECT customer_id, count(DISTINCT event_id) AS event_count,
                  max(event_timestamp) AS last_event_at
           FROM stg_app_events WHERE customer_id IS NOT NULL GROUP BY 1) e
       ON e.customer_id = c.customer_id""")

STATUS_TRANSITION_COUNTS = with_ctes("""
SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month_start, from_status,
       status AS to_status, count(*) AS transition_count
FROM (SELECT *, lag(status) OVER w AS from_status, lag(valid_from) OVER w AS prev_from
      FROM dim_customer WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
WHERE prev_from IS NOT NULL AND from_status IS DISTINCT FROM status
GROUP BY 1, 2, 3""")

ACCOUNT_BALANCES_UAH = with_ctes(f"""
SELECT b.currency_code, b.account_count, b.balance_sum,
       CASE WHEN b.currency_code = 'UAH' THEN NULL ELSE r.rate_date END AS rate_date,
       CASE WHEN b.currency_code = 'UAH' THEN CAST(1 AS DECIMAL(38,9)) ELSE r.rate_to_uah END AS rate_to_uah,
       CASE WHEN b.currency_code = 'UAH' THEN b.balance_sum
            ELSE {product('b.balance_sum', 'r.rate_to_uah')} END AS balance_uah
FROM (SELECT currency_code, count(*) AS account_count, CAST(sum(balance) AS DECIMAL(38,9)) AS balance_sum
      FROM stg_accounts GROUP BY 1) b
LEFT JOIN (SELECT currency_code, rate_date, rate_to_uah FROM (
             SELECT *, row_number() OVER (PARTITION BY currency_code
                       ORDER BY rate_date DESC, _ingested_at DESC, rate_to_uah DESC) AS rn
             FROM stg_currency_rates WHERE rate_to_uah IS NOT NULL AND currency_code IS NOT NULL)
           WHERE rn = 1) r ON r.currency_code = b.currency_code""")

INACTIVE_CUSTOMERS = with_ctes("""
SELECT c.customer_id, l.last_activity_at
FROM stg_customers c
LEFT JOIN (
  SELECT customer_id, max(activity_at) AS last_activity_at FROM (
    SELECT customer_id, event_timestamp AS activity_at FROM stg_app_events
    UNION ALL
    SELECT a.customer_id, t.transaction_timestamp FROM stg_transactions t
    JOIN stg_accounts a ON t.account_id = a.account_id)
  WHERE customer_id IS NOT NULL AND activity_at IS NOT NULL AND activity_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  GROUP BY 1) l ON l.customer_id = c.customer_id
WHERE c.status = 'ACTIVE'
  AND (l.last_activity_at IS NULL
       OR l.last_activity_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY)""")

FAILED_LOGINS_BY_IP = with_ctes("""
SELECT CAST(event_timestamp AS DATE) AS event_date, ip_address, count(*) AS failure_count,
       count(DISTINCT customer_id) AS distinct_customers
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at,
        customer_id NULLS FIRST, event_type NULLS FIRST, event_timestamp NULLS FIRST,
        device NULLS FIRST, ip_address NULLS FIRST, feature_name NULLS FIRST,
        details_payload NULLS FIRST, _source_system NULLS FIRST) AS rn
      FROM stg_app_events
      WHERE event_type = 'login_failed' AND ip_address IS NOT NULL AND event_timestamp IS NOT NULL
        AND event_id IS NOT NULL)
WHERE rn = 1 GROUP BY 1, 2""")

DEVICE_ADOPTION = with_ctes("""
SELECT CAST(date_trunc('month', event_timestamp) AS DATE) AS month_start, device,
       count(DISTINCT customer_id) AS distinct_customers, count(DISTINCT event_id) AS login_count
FROM stg_app_events
WHERE event_type = 'user_login' AND device IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY 1, 2""")

ACCOUNT_RUNNING_FLOW = with_ctes("""
SELECT account_id, transaction_id, transaction_timestamp, transaction_amount_uah,
       CAST(sum(coalesce(transaction_amount_uah, 0)) OVER (
         PARTITION BY account_id ORDER BY transaction_timestamp, transaction_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,9)) AS running_uah
FROM fact""")

ACTIVATION_LAG = with_ctes("""
SELECT c.customer_id, c.registration_date, f.first_transaction_date,
       CAST(f.first_transaction_date - c.registration_date AS INTEGER) AS lag_days
FROM stg_customers c
LEFT JOIN (SELECT owner_id, min(transaction_date_key) AS first_transaction_date FROM fact GROUP BY 1) f
       ON f.owner_id = c.customer_id
WHERE c.registration_date IS NOT NULL""")

REGISTRATION_COHORT_RETENTION = with_ctes("""
SELECT a.cohort_month, a.months_since, count(DISTINCT a.customer_id) AS active_customers,
       s.cohort_size
FROM (
  SELECT c.customer_id, CAST(date_trunc('month', c.registration_date) AS DATE) AS cohort_month,
         CAST(date_diff('month', date_trunc('month', c.registration_date),
                        date_trunc('month', f.transaction_date_key)) AS INTEGER) AS months_since
  FROM stg_customers c JOIN fact f ON f.owner_id = c.customer_id
  WHERE c.registration_date IS NOT NULL) a
JOIN (SELECT CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month,
             count(*) AS cohort_size
      FROM stg_customers WHERE registration_date IS NOT NULL GROUP BY 1) s
  ON s.cohort_month = a.cohort_month
WHERE a.months_since >= 0
GROUP BY 1, 2, 4""")

FX_RATE_CHANGES = with_ctes("""
SELECT currency_code, rate_date, rate_to_uah,
       lag(rate_date) OVER w AS previous_rate_date, lag(rate_to_uah) OVER w AS previous_rate,
       CASE WHEN lag(rate_to_uah) OVER w <> 0 THEN
         CAST(rate_to_uah - lag(rate_to_uah) OVER w AS DOUBLE)
         / CAST(lag(rate_to_uah) OVER w AS DOUBLE) * 100 END AS change_pct
FROM (SELECT *, row_number() OVER (PARTITION BY currency_code, rate_date
                                   ORDER BY _ingested_at DESC, rate_to_uah DESC) AS rn
      FROM stg_currency_rates WHERE currency_code IS NOT NULL AND rate_to_uah IS NOT NULL)
WHERE rn = 1
WINDOW w AS (PARTITION BY currency_code ORDER BY rate_date)""")

CASHBACK_CATEGORY_SELECTIONS = with_ctes("""
SELECT DISTINCT customer_id, month, json_extract_string(c.value, '$') AS category,
       event_timestamp AS selected_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, month
                               ORDER BY event_timestamp DESC, event_id DESC NULLS LAST,
                                        details_payload DESC NULLS LAST) AS rn
  FROM (SELECT customer_id, event_timestamp, event_id, details_payload,
               CASE WHEN json_type(details_payload, '$.month') = 'VARCHAR'
                      THEN json_extract_string(details_payload, '$.month')
                    WHEN json_type(details_payload, '$.month') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
                      THEN json_extract(details_payload, '$.month')::VARCHAR END AS month
        FROM stg_app_events
        WHERE event_type = 'cashback_selection_updated' AND customer_id IS NOT NULL
          AND event_timestamp IS NOT NULL)
  WHERE month IS NOT NULL) s,
  json_each(CASE WHEN json_type(s.details_payload, '$.selectedCategories') = 'ARRAY'
                 THEN json_extract(s.details_payload, '$.selectedCategories') ELSE '[]' END) c
WHERE s.rn = 1 AND c.type = 'VARCHAR'""")

CUSTOMER_SNAPSHOT_AS_OF = f"""
SELECT {CLEAN_CUSTOMER_COLUMNS}
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC, {TIE_CUSTOMERS}) AS rn
      FROM raw_customers WHERE _ingested_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00')
WHERE rn = 1"""
