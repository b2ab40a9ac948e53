"""Reference SQL (DuckDB) for the reconciling reports, for comparison in tests. The legacy fact is
written out in full here, with every repeated row."""

from ledgerwise.plans.sql_parts import (
    CATEGORY_RULE,
    CLEAN_ACCOUNT_COLUMNS,
    CLEAN_TRANSACTION_COLUMNS,
    TIE_ACCOUNTS,
    TIE_TRANSACTIONS,
    TYPE_RULE,
    product,
    trim,
    with_ctes,
)

BALANCE_RECONCILIATION = with_ctes(
    """
SELECT p.account_id, p.period_start, p.period_end,
       CAST(p.balance - p.balance_before AS DECIMAL(38,9)) AS balance_change,
       count(t.transaction_id) AS transaction_count,
       CAST(coalesce(sum(t.amount), 0) AS DECIMAL(38,9)) AS transaction_sum,
       CAST(p.balance - p.balance_before - coalesce(sum(t.amount), 0) AS DECIMAL(38,9)) AS difference
FROM periods p
LEFT JOIN latest_transactions t ON t.account_id = p.account_id AND t.amount IS NOT NULL
     AND t.transaction_timestamp >= p.period_start AND t.transaction_timestamp < p.period_end
GROUP BY p.account_id, p.period_start, p.period_end, p.balance, p.balance_before""",
    f"""
reports AS (
  SELECT {CLEAN_ACCOUNT_COLUMNS}
  FROM (SELECT *, row_number() OVER (PARTITION BY id, _ingested_at ORDER BY {TIE_ACCOUNTS}) AS rn
        FROM raw_accounts) WHERE rn = 1
),
periods AS (
  SELECT * FROM (
    SELECT account_id, _ingested_at AS period_end, balance, lag(_ingested_at) OVER w AS period_start,
           lag(balance) OVER w AS balance_before
    FROM reports WHERE balance IS NOT NULL WINDOW w AS (PARTITION BY account_id ORDER BY _ingested_at))
  WHERE period_start IS NOT NULL
)""",
)

# A month's closed view is taken literally: the latest image of each transaction among all rows
# landed before the closing instant.
MONTH_CLOSE_RESTATEMENT = f"""
WITH images AS (
  SELECT {CLEAN_TRANSACTION_COLUMNS}, row_number() OVER (
    PARTITION BY transaction_id ORDER BY _ingested_at DESC, {TIE_TRANSACTIONS}) AS rn
  FROM raw_transactions
),
months AS (
  SELECT DISTINCT CAST(date_trunc('month', transaction_timestamp) AS DATE) AS month_start
  FROM images WHERE transaction_timestamp IS NOT NULL
),
closed AS (
  SELECT m.month_start, i.transaction_id, arg_min(i, i.rn) AS i
  FROM months m JOIN images i
    ON i._ingested_at < CAST(m.month_start + INTERVAL 1 MONTH + INTERVAL 1 DAY AS TIMESTAMPTZ)
  GROUP BY 1, 2
),
views AS (
  SELECT month_start, i.currency_code AS currency_code, i.amount AS amount, true AS is_closed
  FROM closed WHERE CAST(date_trunc('month', i.transaction_timestamp) AS DATE) = month_start
  UNION ALL
  SELECT CAST(date_trunc('month', transaction_timestamp) AS DATE), currency_code, amount, false
  FROM images WHERE rn = 1 AND transaction_timestamp IS NOT NULL
)
SELECT month_start, currency_code,
       count(*) FILTER (WHERE is_closed) AS closed_count,
       CAST(coalesce(sum(amount) FILTER (WHERE is_closed), 0) AS DECIMAL(38,9)) AS closed_amount,
       count(*) FILTER (WHERE NOT is_closed) AS final_count,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT is_closed), 0) AS DECIMAL(38,9)) AS final_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT is_closed), 0)
            - coalesce(sum(amount) FILTER (WHERE is_closed), 0) AS DECIMAL(38,9)) AS restated_amount
FROM views GROUP BY 1, 2"""

_REST = """CASE WHEN starts_with(description, 'Pokupka: ') THEN substring(description, 10)
  WHEN starts_with(description, 'Oplata: ') THEN substring(description, 9)
  WHEN starts_with(lower(description), 'pokupka: ') OR starts_with(lower(description), 'oplata: ') THEN NULL
  ELSE description END"""
_HEAD = f"""CASE WHEN regexp_matches({_REST}, '^([^\\n]*?)(?:,| #|$)')
  THEN regexp_extract({_REST}, '^([^\\n]*?)(?:,| #|$)', 1) END"""

FACT_DUPLICATION_REPORT = with_ctes(
    """
SELECT transaction_id, coalesce(c.n, 0) AS compat_rows, c.amount AS compat_amount_uah,
       f.transaction_amount_uah AS fact_amount_uah,
       CAST(coalesce(c.amount, 0) - coalesce(f.transaction_amount_uah, 0) AS DECIMAL(38,9)) AS difference_uah
FROM (SELECT transaction_id, count(*) AS n, CAST(sum(amount_uah) AS DECIMAL(38,9)) AS amount
      FROM legacy_fact GROUP BY 1) c
FULL JOIN fact f USING (transaction_id)""",
    f"""
legacy_changes AS (
  SELECT *, coalesce(first_name, '') || coalesce(last_name, '') || coalesce(status, '') AS state,
         lag(coalesce(first_name, '') || coalesce(last_name, '') || coalesce(status, '')) OVER w AS state_before,
         row_number() OVER w AS nth
  FROM raw_customers WINDOW w AS (PARTITION BY id ORDER BY _ingested_at, first_name NULLS FIRST,
    last_name NULLS FIRST, phone_number NULLS FIRST, status NULLS FIRST, registration_date NULLS FIRST,
    _source_system NULLS FIRST)
),
legacy_versions AS (
  SELECT id AS customer_id, _ingested_at AS valid_from,
         lead(_ingested_at) OVER (PARTITION BY id ORDER BY nth) AS valid_to
  FROM legacy_changes WHERE nth = 1 OR state <> state_before
),
staged AS (
  SELECT *, {TYPE_RULE} AS ttype, {CATEGORY_RULE} AS tcategory, {trim(_HEAD)} AS shop FROM stg_transactions
),
legacy_types AS (SELECT DISTINCT ttype, tcategory FROM staged),
legacy_merchants AS (
  SELECT DISTINCT s.mcc, s.shop, d.mcc_category_description
  FROM staged s LEFT JOIN stg_mcc_directory d ON d.mcc = s.mcc WHERE s.mcc NOT IN ('UNKNOWN', '4829')
),
legacy_fact AS (
  SELECT t.transaction_id,
         CASE WHEN t.currency_code = 'UAH' THEN t.amount ELSE {product('t.amount', 'r.rate_to_uah')} END AS amount_uah
  FROM staged t
  JOIN stg_accounts a ON a.account_id = t.account_id
  JOIN legacy_versions v ON v.customer_id = a.customer_id AND v.valid_from <= t.transaction_timestamp
       AND (v.valid_to IS NULL OR t.transaction_timestamp < v.valid_to)
  JOIN legacy_types y ON y.ttype = t.ttype
  LEFT JOIN legacy_merchants m ON m.mcc = t.mcc
  LEFT JOIN stg_currency_rates r ON r.currency_code = t.currency_code
       AND r.rate_date = CAST(t.transaction_timestamp AS DATE)
)""",
)
