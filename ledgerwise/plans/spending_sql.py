"""Reference SQL (DuckDB) for the spending reports, for comparison in tests."""

from ledgerwise.plans.sql_parts import MERCHANT_NAME, with_ctes

# Without the surrogate key, which the merchant's code and name determine.
MERCHANT_HISTORY = with_ctes(
    """
SELECT m.mcc, m.merchant_name, w.category, w.valid_from, w.valid_to, w.valid_to IS NULL AS is_current
FROM merchants m LEFT JOIN wordings w ON w.mcc = m.mcc""",
    f"""
merchants AS (
  SELECT DISTINCT mcc, {MERCHANT_NAME} AS merchant_name FROM stg_transactions WHERE mcc NOT IN ('UNKNOWN', '4829')
),
loads AS (
  SELECT mcc, _ingested_at, max(mcc_category_description) AS category FROM stg_mcc_directory GROUP BY 1, 2
),
changed AS (
  SELECT *, lag(category) OVER (PARTITION BY mcc ORDER BY _ingested_at) AS earlier FROM loads
),
wordings AS (
  SELECT mcc, category, _ingested_at AS valid_from,
         lead(_ingested_at) OVER (PARTITION BY mcc ORDER BY _ingested_at) AS valid_to
  FROM changed WHERE category IS DISTINCT FROM earlier
)""",
)

RECURRING_PAYMENTS = with_ctes(
    """
SELECT customer_id, mcc, merchant_name, min(month) AS first_month, max(month) AS last_month,
       CAST(count(DISTINCT month) AS INT) AS month_count, count(*) AS payment_count,
       coalesce(sum(-transaction_amount_uah), 0) AS debit_uah
FROM runs GROUP BY customer_id, mcc, merchant_name, run HAVING count(DISTINCT month) >= 3""",
    """
paid AS (
  SELECT owner_id AS customer_id, merchant_mcc AS mcc, merchant_name, transaction_amount_uah,
         CAST(date_trunc('month', transaction_date_key) AS DATE) AS month
  FROM fact WHERE transaction_amount < 0 AND merchant_mcc IS NOT NULL
),
runs AS (
  SELECT *, year(month) * 12 + month(month)
            - dense_rank() OVER (PARTITION BY customer_id, mcc, merchant_name ORDER BY month) AS run
  FROM paid
)""",
)

SPENDING_CUBE = with_ctes(
    """
SELECT concat_ws(',', CASE WHEN grouping(month_start) = 0 THEN 'month_start' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(transaction_type) = 0 THEN 'transaction_type' END,
                 CASE WHEN grouping(account_type) = 0 THEN 'account_type' END) AS grouped_by,
       month_start, category, transaction_type, account_type, count(*) AS transaction_count,
       count(DISTINCT customer_id) AS customer_count, coalesce(sum(-transaction_amount_uah), 0) AS debit_uah
FROM spent GROUP BY CUBE (month_start, category, transaction_type, account_type)""",
    """
categories AS (
  SELECT mcc, arg_max(mcc_category_description, (_ingested_at, mcc_category_description)) AS category
  FROM stg_mcc_directory GROUP BY 1
),
spent AS (
  SELECT CAST(date_trunc('month', f.transaction_date_key) AS DATE) AS month_start,
         coalesce(c.category, 'Uncategorised') AS category, f.transaction_type, a.account_type,
         f.owner_id AS customer_id, f.transaction_amount_uah
  FROM fact f JOIN stg_accounts a ON a.account_id = f.account_id LEFT JOIN categories c ON c.mcc = f.merchant_mcc
  WHERE f.transaction_amount < 0
)""",
)

STRUCTURING_ALERTS = with_ctes(
    """
SELECT s.transaction_id, s.customer_id, s.transaction_timestamp, count(*) AS window_count,
       count(DISTINCT o.account_id) AS account_count, sum(o.debit) AS window_uah
FROM small s JOIN small o ON o.customer_id = s.customer_id AND o.transaction_timestamp <= s.transaction_timestamp
     AND o.transaction_timestamp > s.transaction_timestamp - INTERVAL 720 HOUR
GROUP BY 1, 2, 3 HAVING sum(o.debit) >= 5000""",
    """
small AS (
  SELECT transaction_id, owner_id AS customer_id, account_id, transaction_timestamp, -transaction_amount_uah AS debit
  FROM fact
  WHERE transaction_amount < 0 AND transaction_type IN ('ATM Withdrawal', 'P2P Transfer') AND -transaction_amount_uah < 5000
)""",
)
