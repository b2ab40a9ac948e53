"""Staging layer: typed, cleaned versions of the six raw tables.

Customers and accounts are change logs, so their staging tables hold the latest image
per id. Transactions, events, rates and MCC rows are kept row for row (no
deduplication); only their values are cleaned and typed. Values that cannot be typed
become NULL here and are listed by the quarantine report instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions import json as J
from ledgerwise.functions.parsing import (
    ISO_INSTANT_ANY_FRACTION,
    ISO_INSTANT_MICROS,
    ISO_INSTANT_ZONED,
    parse_decimal,
    parse_dmy,
    parse_instant,
    parse_ymd,
)
from ledgerwise.functions.text import digits_only, title_case, trim_unicode
from ledgerwise.operators.latest import latest_per_key
from ledgerwise.warehouse import Warehouse

# Row-wise cleaning ------------------------------------------------------------------


def customer_clean_columns() -> dict[str, Column]:
    """Cleaned customer columns, by name, computed from the raw image's columns."""
    return {
        "customer_id": F.col("id"),
        "first_name": title_case(F.col("first_name")),
        "last_name": title_case(F.col("last_name")),
        "phone_number": digits_only(F.col("phone_number")),
        "status": F.upper("status"),
        "registration_date": parse_ymd(F.col("registration_date")),
    }


def clean_customer_images(raw_customers: DataFrame) -> DataFrame:
    """Clean every customer image: names title-cased, phone digits, status upper-cased,
    registration date typed. One row per raw row."""
    cols = [c.alias(n) for n, c in customer_clean_columns().items()]
    return raw_customers.select(*cols, "_ingested_at", "_source_system")


def account_clean_columns() -> dict[str, Column]:
    """Cleaned account columns, by name, computed from the raw image's columns."""
    return {
        "account_id": F.col("id"),
        "customer_id": F.col("customer_id"),
        "account_number": F.col("account_number"),
        "account_type": F.upper("account_type"),
        "currency_code": F.upper("currency"),
        "credit_limit": parse_decimal(F.col("credit_limit")),
        "balance": parse_decimal(F.col("balance")),
        "created_at": parse_instant(F.col("created_at"), ISO_INSTANT_ANY_FRACTION),
    }


def clean_account_images(raw_accounts: DataFrame) -> DataFrame:
    """Clean every account image: codes upper-cased (not trimmed), amounts and creation
    time typed. One row per raw row."""
    cols = [c.alias(n) for n, c in account_clean_columns().items()]
    return raw_accounts.select(*cols, "_ingested_at", "_source_system")


def clean_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Type and lightly clean each transaction row (no deduplication)."""
    return raw_transactions.select(
        "transaction_id",
        "account_id",
        "amount",
        F.upper("currency").alias("currency_code"),
        trim_unicode(F.col("description")).alias("description"),
        F.coalesce(F.col("mcc"), F.lit("UNKNOWN")).alias("mcc"),
        parse_instant(F.col("transaction_date"), ISO_INSTANT_MICROS).alias("transaction_timestamp"),
        "_ingested_at",
        "_source_system",
    )


# Staging tables ---------------------------------------------------------------------


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Current cleaned state of every customer: the latest image per id."""
    return clean_customer_images(latest_per_key(raw_customers, ["id"]))


def stg_accounts(raw_accounts: DataFrame) -> DataFrame:
    """Current cleaned state of every account: the latest image per id."""
    return clean_account_images(latest_per_key(raw_accounts, ["id"]))


def stg_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Every landed transaction row, typed."""
    return clean_transactions(raw_transactions)


def latest_transactions(raw_transactions: DataFrame) -> DataFrame:
    """The latest landed image of each transaction id, typed.

    Chosen on the raw values (load instant, then the other raw columns in table order),
    then cleaned like every staged row.
    """
    return clean_transactions(latest_per_key(raw_transactions, ["transaction_id"]))


def rate_elements(raw_rates: DataFrame) -> DataFrame:
    """One row per element of each rates response whose root is a JSON array."""
    docs = J.with_document(raw_rates, "rates_payload")
    doc = F.col("_doc")
    return docs.where(J.is_array_doc(F.col("rates_payload"), doc)).select(
        "_request_date",
        "_ingested_at",
        F.explode(F.try_variant_get(doc, "$", "array<variant>")).alias("_rate"),
    )


def stg_currency_rates(raw_rates: DataFrame) -> DataFrame:
    """Flatten each exchange-rate response into one typed row per currency element."""
    elements = rate_elements(raw_rates).select(
        "_request_date",
        "_ingested_at",
        J.field(F.col("_rate"), "$.rate").alias("_rate_value"),
        J.field(F.col("_rate"), "$.exchangedate").alias("_date_value"),
        J.field(F.col("_rate"), "$.cc").alias("_cc_value"),
    )
    rate_value = F.col("_rate_value")
    rate_kind = J.kind(rate_value)
    rate_to_uah = F.when(
        rate_kind == "number", F.try_variant_get(rate_value, "$", "decimal(38,9)")
    ).when(
        rate_kind == "string",
        parse_decimal(trim_unicode(F.try_variant_get(rate_value, "$", "string"))),
    )
    return elements.select(
        F.col("_request_date").alias("rate_date"),
        parse_dmy(J.scalar_text(F.col("_date_value"))).alias("exchange_date"),
        F.upper(J.scalar_text(F.col("_cc_value"))).alias("currency_code"),
        rate_to_uah.alias("rate_to_uah"),
        "_ingested_at",
    )


EVENT_FIELDS = {
    "event_id": "$.eventId",
    "customer_id": "$.customerId",
    "event_type": "$.eventType",
    "_timestamp": "$.timestamp",
    "device": "$.details.device",
    "ip_address": "$.details.ipAddress",
    "feature_name": "$.details.featureName",
}


def parse_events(
    raw_app_events: DataFrame, carry: tuple[str, ...] = (), more: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each event whose payload is a JSON object into envelope and detail fields.

    ``carry`` names input columns to pass through after the staged columns, ``more`` further
    fields to read as text, with their paths. The payload is parsed once; each field is
    extracted once and then typed.
    """
    more = more or {}
    docs = J.with_document(raw_app_events, "event_payload")
    doc = F.col("_doc")
    fields = docs.where(J.is_object_doc(F.col("event_payload"), doc)).select(
        *[J.field(doc, path).alias(name) for name, path in {**EVENT_FIELDS, **more}.items()],
        J.field(doc, "$.details").alias("_details"),
        "_ingested_at",
        "_source_system",
        *carry,
    )
    # Typing a time reads its text several times, so the text is a column of its own first.
    texts = fields.select(
        *[J.scalar_text(F.col(name)).alias(name) for name in [*EVENT_FIELDS, *more]],
        J.json_text(F.col("_details")).alias("details_payload"),
        "_ingested_at",
        "_source_system",
        *carry,
    )
    return texts.select(
        "event_id",
        "customer_id",
        "event_type",
        parse_instant(F.col("_timestamp"), ISO_INSTANT_ZONED).alias("event_timestamp"),
        "device",
        "ip_address",
        "feature_name",
        "details_payload",
        "_ingested_at",
        "_source_system",
        *carry,
        *more,
    )


def stg_app_events(raw_app_events: DataFrame) -> DataFrame:
    """Every well-formed landed event, parsed (no deduplication)."""
    return parse_events(raw_app_events)


def stg_mcc_directory(raw_mcc_codes: DataFrame) -> DataFrame:
    """The landed code file with standard names; every load kept."""
    return raw_mcc_codes.select(
        F.col("mcc_code").alias("mcc"),
        F.col("category_description").alias("mcc_category_description"),
        "_ingested_at",
    )


STAGING_BUILDERS = {
    "stg_customers": ("raw_customers", stg_customers),
    "stg_accounts": ("raw_accounts", stg_accounts),
    "stg_transactions": ("raw_transactions", stg_transactions),
    "stg_currency_rates": ("raw_rates", stg_currency_rates),
    "stg_app_events": ("raw_app_events", stg_app_events),
    "stg_mcc_directory": ("raw_mcc_codes", stg_mcc_directory),
}


def build_staging_table(wh: Warehouse, name: str) -> DataFrame:
    """Compute one staging table from its raw table (not written)."""
    source, builder = STAGING_BUILDERS[name]
    return builder(wh.raw(source))


def rejected(raw: DataFrame, table: str, reason: str, value: Column, record_id: Column, accepted: Column) -> DataFrame:
    """The landed values of a raw table that staging can't read, for review."""
    return raw.where(value.isNotNull() & ~F.coalesce(accepted, F.lit(False))).select(
        F.lit(table).alias("source_table"),
        F.lit(reason).alias("reason"),
        record_id.cast("string").alias("record_id"),
        value.alias("bad_value"),
        "_ingested_at",
    )


def rejected_events(raw_app_events: DataFrame) -> DataFrame:
    """Events whose payload isn't a JSON object."""
    text, doc = F.col("event_payload"), F.col("_doc")
    docs = J.with_document(raw_app_events, "event_payload")
    return rejected(docs, "raw_app_events", "malformed_payload", text, text, J.is_object_doc(text, doc))


def rejected_rates(raw_rates: DataFrame) -> DataFrame:
    """Rate responses that aren't a JSON array."""
    text, doc = F.col("rates_payload"), F.col("_doc")
    docs = J.with_document(raw_rates, "rates_payload")
    day = F.date_format("_request_date", "yyyy-MM-dd")
    return rejected(docs, "raw_rates", "bad_rates_payload", text, day, J.is_array_doc(text, doc))


#: Staging tables that leave rows out, what they leave out, and the table that keeps it.
REJECTS = {
    "stg_app_events": (rejected_events, "quarantine_app_events"),
    "stg_currency_rates": (rejected_rates, "quarantine_currency_rates"),
}


def write_staging_table(wh: Warehouse, name: str) -> DataFrame:
    """Replace one staging table whole, and the quarantine of the payloads it can't read.
    Returns the stored rows."""
    if name in REJECTS:
        find, quarantine = REJECTS[name]
        wh.replace(find(wh.raw(STAGING_BUILDERS[name][0])), "staging", quarantine)
    return wh.replace(build_staging_table(wh, name), "staging", name)


# Jobs: (spark, raw_dir) -> stored table ----------------------------------------------


def run_stg_customers(spark, raw_dir: str) -> DataFrame:
    return write_staging_table(Warehouse(spark, raw_dir), "stg_customers")


def run_stg_accounts(spark, raw_dir: str) -> DataFrame:
    return write_staging_table(Warehouse(spark, raw_dir), "stg_accounts")


def run_stg_transactions(spark, raw_dir: str) -> DataFrame:
    return write_staging_table(Warehouse(spark, raw_dir), "stg_transactions")


def run_stg_currency_rates(spark, raw_dir: str) -> DataFrame:
    return write_staging_table(Warehouse(spark, raw_dir), "stg_currency_rates")


def run_stg_app_events(spark, raw_dir: str) -> DataFrame:
    return write_staging_table(Warehouse(spark, raw_dir), "stg_app_events")


def run_stg_mcc_directory(spark, raw_dir: str) -> DataFrame:
    return write_staging_table(Warehouse(spark, raw_dir), "stg_mcc_directory")
