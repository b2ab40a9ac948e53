"""Fixed schemas of the raw layer and the names of every warehouse table.

Raw tables are never inferred: loaders read source files with these schemas so a
malformed extract cannot change a column's type. Values stay text until staging.
"""

from __future__ import annotations

from pyspark.sql import types as T

AUDIT_FIELDS = [
    T.StructField("_ingested_at", T.TimestampType(), True),
    T.StructField("_source_system", T.StringType(), True),
]


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


RAW_CUSTOMERS_BODY = T.StructType(
    _strings("id", "first_name", "last_name", "phone_number", "status", "registration_date")
)
RAW_ACCOUNTS_BODY = T.StructType(
    _strings(
        "id", "customer_id", "account_number", "account_type", "currency",
        "credit_limit", "balance", "created_at",
    )
)
RAW_TRANSACTIONS_BODY = T.StructType(
    _strings("transaction_id", "account_id")
    + [T.StructField("amount", T.DecimalType(38, 9), True)]
    + _strings("currency", "description", "mcc", "transaction_date")
)
RAW_APP_EVENTS_BODY = T.StructType(_strings("event_payload"))
RAW_RATES_BODY = T.StructType(
    _strings("rates_payload") + [T.StructField("_request_date", T.DateType(), True)]
)
RAW_MCC_CODES_BODY = T.StructType(_strings("mcc_code", "category_description"))


def with_audit(body: T.StructType) -> T.StructType:
    return T.StructType(list(body.fields) + AUDIT_FIELDS)


RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": with_audit(RAW_CUSTOMERS_BODY),
    "raw_accounts": with_audit(RAW_ACCOUNTS_BODY),
    "raw_transactions": with_audit(RAW_TRANSACTIONS_BODY),
    "raw_app_events": with_audit(RAW_APP_EVENTS_BODY),
    "raw_rates": with_audit(RAW_RATES_BODY),
    "raw_mcc_codes": with_audit(RAW_MCC_CODES_BODY),
}

RAW_BODIES: dict[str, T.StructType] = {
    "raw_customers": RAW_CUSTOMERS_BODY,
    "raw_accounts": RAW_ACCOUNTS_BODY,
    "raw_transactions": RAW_TRANSACTIONS_BODY,
    "raw_app_events": RAW_APP_EVENTS_BODY,
    "raw_rates": RAW_RATES_BODY,
    "raw_mcc_codes": RAW_MCC_CODES_BODY,
}

STAGING_TABLES = [
    "stg_customers",
    "stg_accounts",
    "stg_transactions",
    "stg_currency_rates",
    "stg_app_events",
    "stg_mcc_directory",
]

MART_TABLES = [
    "DIM_DATETIME",
    "DIM_CUSTOMER",
    "DIM_ACCOUNT",
    "DIM_TRANSACTION_TYPE",
    "DIM_MERCHANT",
    "FACT_TRANSACTIONS",
]

LAYERS = {"raw": "raw", "staging": "staging", "mart": "mart"}
