"""Reference SQL (DuckDB) for the staging tables, for comparison in tests."""

from ledgerwise.plans.sql_parts import with_ctes

STG_CUSTOMERS = with_ctes("SELECT * FROM stg_customers")
STG_ACCOUNTS = with_ctes("SELECT * FROM stg_accounts")
STG_TRANSACTIONS = with_ctes("SELECT * FROM stg_transactions")
STG_CURRENCY_RATES = with_ctes("SELECT * FROM stg_currency_rates")
STG_APP_EVENTS = with_ctes("SELECT * FROM stg_app_events")
STG_MCC_DIRECTORY = with_ctes("SELECT * FROM stg_mcc_directory")
