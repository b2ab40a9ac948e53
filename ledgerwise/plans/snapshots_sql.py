"""Reference SQL (DuckDB) for the facts by month, for comparison in tests."""

from ledgerwise.plans.sql_parts import CLEAN_ACCOUNT_COLUMNS, TIE_ACCOUNTS, product, with_ctes

# Each month's end is looked at by itself, over all images landed before it.
FACT_ACCOUNT_BALANCES = with_ctes(
    f"""
SELECT s.month_start, s.account_id, s.customer_id, s.currency_code, s.credit_limit, s.balance,
       CASE WHEN s.currency_code = 'UAH' THEN CAST(1 AS DECIMAL(38,9)) ELSE r.rate_to_uah END AS rate_to_uah,
       CASE WHEN s.currency_code = 'UAH' THEN s.balance ELSE {product('s.balance', 'r.rate_to_uah')} END AS balance_uah
FROM month_states s LEFT JOIN month_rates r USING (currency_code, month_start)""",
    f"""
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(_ingested_at)), date_trunc('month', max(_ingested_at)),
                                     INTERVAL 1 MONTH)) AS DATE) AS month_start FROM raw_accounts
),
month_states AS (
  SELECT month_start, {CLEAN_ACCOUNT_COLUMNS} FROM (
    SELECT m.month_start, a.*, row_number() OVER (PARTITION BY m.month_start, id
             ORDER BY _ingested_at DESC, {TIE_ACCOUNTS}) AS rn
    FROM months m JOIN raw_accounts a ON a._ingested_at < CAST(m.month_start + INTERVAL 1 MONTH AS TIMESTAMPTZ))
  WHERE rn = 1
),
month_rates AS (
  SELECT month_start, currency_code, rate_to_uah FROM (
    SELECT m.month_start, r.*, row_number() OVER (PARTITION BY m.month_start, currency_code
             ORDER BY rate_date DESC, _ingested_at DESC, rate_to_uah DESC) AS rn
    FROM months m JOIN stg_currency_rates r ON r.rate_date < m.month_start + INTERVAL 1 MONTH
    WHERE rate_to_uah IS NOT NULL)
  WHERE rn = 1
)""",
)
