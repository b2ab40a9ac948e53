"""Reference SQL (DuckDB) for the rebuild report, for comparison in tests."""

from ledgerwise.plans.sql_parts import MERCHANT_NAME, with_ctes

REBUILD_WAREHOUSE = with_ctes(f"""
SELECT 'staging' AS layer, 'stg_customers' AS table_name, (SELECT count(*) FROM stg_customers) AS row_count
UNION ALL SELECT 'staging', 'stg_accounts', (SELECT count(*) FROM stg_accounts)
UNION ALL SELECT 'staging', 'stg_transactions', (SELECT count(*) FROM stg_transactions)
UNION ALL SELECT 'staging', 'stg_currency_rates', (SELECT count(*) FROM stg_currency_rates)
UNION ALL SELECT 'staging', 'stg_app_events', (SELECT count(*) FROM stg_app_events)
UNION ALL SELECT 'staging', 'stg_mcc_directory', (SELECT count(*) FROM stg_mcc_directory)
UNION ALL SELECT 'mart', 'DIM_DATETIME', CAST(DATE '2030-12-31' - DATE '2020-01-01' + 1 AS BIGINT)
UNION ALL SELECT 'mart', 'DIM_CUSTOMER', (SELECT count(*) FROM dim_customer)
UNION ALL SELECT 'mart', 'DIM_ACCOUNT', (SELECT count(*) FROM stg_accounts)
UNION ALL SELECT 'mart', 'DIM_TRANSACTION_TYPE',
  (SELECT count(*) FROM (SELECT DISTINCT transaction_type, transaction_category FROM typed))
UNION ALL SELECT 'mart', 'DIM_MERCHANT',
  (SELECT count(*) FROM (SELECT DISTINCT mcc, {MERCHANT_NAME} FROM stg_transactions
                         WHERE mcc NOT IN ('UNKNOWN', '4829')))
UNION ALL SELECT 'mart', 'FACT_TRANSACTIONS', (SELECT count(*) FROM fact)""", """
typed AS (
  SELECT transaction_id,
    CASE WHEN lower(description) LIKE 'pokupka:%' THEN 'POS Purchase'
         WHEN lower(description) LIKE 'oplata:%' THEN 'Bill Payment'
         WHEN lower(description) LIKE '%apple.com/bill%' OR lower(description) LIKE '%spotify ab%'
           THEN 'Online Subscription'
         WHEN lower(description) LIKE 'znyattya gotivky:%' THEN 'ATM Withdrawal'
         WHEN lower(description) LIKE 'perekaz vid%' OR lower(description) LIKE 'perekaz na kartu%'
           OR lower(description) LIKE 'p2p popovnennya%' THEN 'P2P Transfer'
         WHEN lower(description) LIKE 'popovnennya rahunku fop%' THEN 'Business Account Funding'
         WHEN lower(description) LIKE 'povernennya:%' THEN 'Refund'
         WHEN lower(description) LIKE 'interest_charge%' THEN 'System Charge' ELSE 'Other' END
      AS transaction_type,
    CASE WHEN lower(description) LIKE '%perekaz%' OR lower(description) LIKE '%popovnennya%'
           OR lower(description) LIKE '%povernennya%' THEN 'Credit' ELSE 'Debit' END
      AS transaction_category
  FROM stg_transactions
)""")
