"""Single warehouse steps as jobs of their own, each over the raw table it works on.

Every step of the staging and mart models -- a projection, a filter, a join, a window,
a cleaning or parsing function -- can be run alone to inspect what it does to the data,
for example when a rule changes and a team wants to see the rows it affects. Each job
reads whole tables and returns the step's input column(s) beside its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions import json as J
from ledgerwise.functions.keys import surrogate_key
from ledgerwise.functions.money import to_base_currency
from ledgerwise.functions.parsing import (
    ISO_INSTANT_MICROS,
    parse_decimal,
    parse_dmy,
    parse_instant,
    parse_ymd,
    utc_date,
)
from ledgerwise.functions.rules import (
    MERCHANT_PREFIXES,
    TRANSACTION_TYPE_RULES,
    is_merchant_mcc,
    merchant_name,
    transaction_category,
    transaction_type,
)
from ledgerwise.functions.text import digits_only, title_case, trim_unicode
from ledgerwise.operators.history import change_points
from ledgerwise.operators.joins import stored_lookup
from ledgerwise.operators.latest import latest_per_key
from ledgerwise.operators.scan import neighbours
from ledgerwise.plans import mart, staging
from ledgerwise.schemas import RAW_SCHEMAS
from ledgerwise.warehouse import Warehouse

# Layers and tables ---------------------------------------------------------------------


def register_raw_layer(wh: Warehouse, namespace: str = "raw") -> None:
    """Create the layer namespaces and expose the raw tables as ``raw.<table>``."""
    for layer in (namespace, "staging", "mart"):
        wh.create_layer(layer, force=True)
    for table in RAW_SCHEMAS:
        wh.spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{table}`")
        wh.spark.catalog.createTable(
            f"{namespace}.{table}", path=wh.raw_path(table), source="parquet", schema=RAW_SCHEMAS[table]
        )


def run_create_layers(spark, raw_dir: str) -> DataFrame:
    """Namespaces created and raw tables registered; one row per raw table with its size."""
    wh = Warehouse(spark, raw_dir)
    register_raw_layer(wh)
    parts = [
        spark.table(f"raw.{t}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("raw").alias("namespace"), F.lit(t).alias("table_name"), "row_count"
        )
        for t in RAW_SCHEMAS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_scan_table(spark, raw_dir: str) -> DataFrame:
    """A whole raw table read by its catalog name."""
    wh = Warehouse(spark, raw_dir)
    register_raw_layer(wh)
    return spark.table("raw.raw_transactions")


# Projections and filters -------------------------------------------------------------


def _stg_tx(spark, raw_dir) -> DataFrame:
    return staging.stg_transactions(Warehouse(spark, raw_dir).raw("raw_transactions"))


def run_project_extend(spark, raw_dir: str) -> DataFrame:
    """Every staged transaction with its inferred type added as a column."""
    return _stg_tx(spark, raw_dir).withColumn("transaction_type", transaction_type(F.col("description")))


def run_filter_equals(spark, raw_dir: str) -> DataFrame:
    """Current customers whose status is exactly ACTIVE."""
    wh = Warehouse(spark, raw_dir)
    return staging.stg_customers(wh.raw("raw_customers")).where(F.col("status") == "ACTIVE")


def run_filter_excludes(spark, raw_dir: str) -> DataFrame:
    """Staged transactions with a merchant code (unknown codes and transfers dropped)."""
    return _stg_tx(spark, raw_dir).where(is_merchant_mcc(F.col("mcc")))


def run_filter_changed(spark, raw_dir: str) -> DataFrame:
    """Customer images that change name or status against the image before them."""
    wh = Warehouse(spark, raw_dir)
    winners = latest_per_key(wh.raw("raw_customers"), ["id", "_ingested_at"], order=())
    images = staging.clean_customer_images(winners)
    kept = change_points(
        images, "customer_id", ["_ingested_at"], [F.col("first_name"), F.col("last_name"), F.col("status")]
    )
    return kept.select("customer_id", "_ingested_at", "first_name", "last_name", "status")


def run_match_like(spark, raw_dir: str) -> DataFrame:
    """Whether each description matches any transaction-type pattern."""
    lowered = F.lower(F.col("description"))
    patterns = [p for _, ps in TRANSACTION_TYPE_RULES for p in ps]
    match = lowered.like(patterns[0])
    for p in patterns[1:]:
        match = match | lowered.like(p)
    return _stg_tx(spark, raw_dir).select(
        "transaction_id", "description", F.coalesce(match, F.lit(False)).alias("matches_a_rule")
    )


def run_classify_rules(spark, raw_dir: str) -> DataFrame:
    """Type and category of every staged transaction."""
    return _stg_tx(spark, raw_dir).select(
        "transaction_id",
        "description",
        transaction_type(F.col("description")).alias("transaction_type"),
        transaction_category(F.col("description")).alias("transaction_category"),
    )


# Joins -------------------------------------------------------------------------------------


def _latest_and_accounts(wh: Warehouse):
    latest = staging.latest_transactions(wh.raw("raw_transactions"))
    accounts = staging.stg_accounts(wh.raw("raw_accounts")).select(
        "account_id", F.col("customer_id").alias("owner_id")
    )
    return latest, accounts


def run_join_inner(spark, raw_dir: str) -> DataFrame:
    """Latest transaction images joined to their current account; orphans drop."""
    latest, accounts = _latest_and_accounts(Warehouse(spark, raw_dir))
    return latest.join(accounts, "account_id").select("transaction_id", "account_id", "owner_id")


def run_join_point_in_time(spark, raw_dir: str) -> DataFrame:
    """Each transaction with the owner's history version valid at its time."""
    wh = Warehouse(spark, raw_dir)
    latest, accounts = _latest_and_accounts(wh)
    facts = latest.where(F.col("transaction_timestamp").isNotNull()).join(accounts, "account_id")
    versions = mart.customer_versions(wh.raw("raw_customers")).select(
        "customer_id", "customer_key", "valid_from", "valid_to", "is_first"
    )
    matched = mart.point_in_time_join(facts, versions, "owner_id", "customer_id", "transaction_timestamp")
    return matched.select(
        "f.transaction_id", "f.transaction_timestamp", "v.customer_id", "v.valid_from", "v.customer_key"
    )


def run_join_computed_key(spark, raw_dir: str) -> DataFrame:
    """Staged transactions joined to the type dimension on their computed type."""
    stg = _stg_tx(spark, raw_dir)
    types = mart.dim_transaction_type(stg)
    return (
        mart.classify(stg)
        .join(F.broadcast(types), ["transaction_type", "transaction_category"])
        .select("transaction_id", "transaction_type", "transaction_category", "transaction_type_key")
    )


def run_join_daily_rate(spark, raw_dir: str) -> DataFrame:
    """Each latest transaction with its day's rate (NULL without one) and UAH amount."""
    wh = Warehouse(spark, raw_dir)
    latest = staging.latest_transactions(wh.raw("raw_transactions")).withColumn(
        "rate_date", utc_date(F.col("transaction_timestamp"))
    )
    rates = mart.daily_rates(staging.stg_currency_rates(wh.raw("raw_rates")))
    joined = latest.join(stored_lookup(rates), ["currency_code", "rate_date"], "left")
    return joined.select(
        "transaction_id", "amount", "currency_code", "rate_date", "rate_to_uah",
        to_base_currency(F.col("amount"), F.col("currency_code"), F.col("rate_to_uah")).alias("amount_uah"),
    )


# Windows ------------------------------------------------------------------------------


def run_latest_per_key(spark, raw_dir: str) -> DataFrame:
    """The latest landed image of every customer, uncleaned."""
    return latest_per_key(Warehouse(spark, raw_dir).raw("raw_customers"), ["id"])


def run_previous_value(spark, raw_dir: str) -> DataFrame:
    """Every customer image with the status of the image before it."""
    raw = Warehouse(spark, raw_dir).raw("raw_customers")
    winners = latest_per_key(raw, ["id", "_ingested_at"], order=())
    return neighbours(winners, "id", ["_ingested_at"], ["status"]).select(
        "id", "_ingested_at", "status", F.col("_prev_status").alias("previous_status")
    )


# Column functions -------------------------------------------------------------------------


def run_clean_name_case(spark, raw_dir: str) -> DataFrame:
    """Customer names as landed beside their title-cased form."""
    raw = Warehouse(spark, raw_dir).raw("raw_customers")
    return raw.select(
        "id", "first_name", title_case(F.col("first_name")).alias("first_name_clean"),
        "last_name", title_case(F.col("last_name")).alias("last_name_clean"),
    )


def run_trim_text(spark, raw_dir: str) -> DataFrame:
    """Transaction descriptions beside their Unicode-trimmed form."""
    raw = Warehouse(spark, raw_dir).raw("raw_transactions")
    return raw.select("transaction_id", "description", trim_unicode(F.col("description")).alias("trimmed"))


def run_upper_codes(spark, raw_dir: str) -> DataFrame:
    """Account type and currency codes beside their upper-cased form."""
    raw = Warehouse(spark, raw_dir).raw("raw_accounts")
    return raw.select(
        "id", "account_type", F.upper("account_type").alias("account_type_code"),
        "currency", F.upper("currency").alias("currency_code"),
    )


def run_lower_text(spark, raw_dir: str) -> DataFrame:
    """Staged descriptions beside the lower-cased text the rules match."""
    return _stg_tx(spark, raw_dir).select(
        "transaction_id", "description", F.lower("description").alias("lowered")
    )


def run_concat_text(spark, raw_dir: str) -> DataFrame:
    """The separator-free change string of each raw customer image (NULL read as '')."""
    raw = Warehouse(spark, raw_dir).raw("raw_customers")
    change = F.concat(*[F.coalesce(F.col(c), F.lit("")) for c in ("first_name", "last_name", "status")])
    return raw.select("id", "_ingested_at", "first_name", "last_name", "status", change.alias("change_text"))


def run_digits_only(spark, raw_dir: str) -> DataFrame:
    """Phone numbers as landed beside their digits."""
    raw = Warehouse(spark, raw_dir).raw("raw_customers")
    return raw.select("id", "phone_number", digits_only(F.col("phone_number")).alias("phone_digits"))


def run_regex_test(spark, raw_dir: str) -> DataFrame:
    """Whether each description starts with a purchase or payment prefix (any case)."""
    lowered = F.lower(F.col("description"))
    test = lowered.startswith(MERCHANT_PREFIXES[0])
    for p in MERCHANT_PREFIXES[1:]:
        test = test | lowered.startswith(p)
    return _stg_tx(spark, raw_dir).select("transaction_id", "description", test.alias("has_prefix"))


def run_regex_capture(spark, raw_dir: str) -> DataFrame:
    """Merchant names captured from staged descriptions."""
    return _stg_tx(spark, raw_dir).select(
        "transaction_id", "description", merchant_name(F.col("description")).alias("merchant_name")
    )


def run_fill_nulls(spark, raw_dir: str) -> DataFrame:
    """Merchant codes with a missing code read as UNKNOWN."""
    raw = Warehouse(spark, raw_dir).raw("raw_transactions")
    return raw.select("transaction_id", "mcc", F.coalesce(F.col("mcc"), F.lit("UNKNOWN")).alias("mcc_filled"))


def run_cast_decimal(spark, raw_dir: str) -> DataFrame:
    """Account limits and balances as landed beside their exact decimal (NULL when not a number)."""
    raw = Warehouse(spark, raw_dir).raw("raw_accounts")
    return raw.select(
        "id", "credit_limit", parse_decimal(F.col("credit_limit")).alias("credit_limit_value"),
        "balance", parse_decimal(F.col("balance")).alias("balance_value"),
    )


def run_cast_timestamp(spark, raw_dir: str) -> DataFrame:
    """Transaction times as landed beside their UTC instant (NULL when unreadable)."""
    raw = Warehouse(spark, raw_dir).raw("raw_transactions")
    return raw.select(
        "transaction_id", "transaction_date",
        parse_instant(F.col("transaction_date"), ISO_INSTANT_MICROS).alias("transaction_timestamp"),
    )


def run_cast_date(spark, raw_dir: str) -> DataFrame:
    """Registration dates as landed beside their date (NULL when unreadable)."""
    raw = Warehouse(spark, raw_dir).raw("raw_customers")
    return raw.select("id", "registration_date", parse_ymd(F.col("registration_date")).alias("registered_on"))


def run_cast_string(spark, raw_dir: str) -> DataFrame:
    """Each history version's start as time-zone-independent text (epoch microseconds)."""
    versions = mart.dim_customer(Warehouse(spark, raw_dir).raw("raw_customers"))
    return versions.select(
        "customer_id", "valid_from", F.unix_micros("valid_from").cast("string").alias("valid_from_text")
    )


def run_convert_currency(spark, raw_dir: str) -> DataFrame:
    """Latest transactions converted exactly to UAH at their day's rate."""
    return run_join_daily_rate(spark, raw_dir)


def run_parse_date(spark, raw_dir: str) -> DataFrame:
    """Rate payload dates (dd.MM.yyyy) beside their parsed date."""
    elements = staging.rate_elements(Warehouse(spark, raw_dir).raw("raw_rates"))
    text = J.scalar_text(J.field(F.col("_rate"), "$.exchangedate"))
    return elements.select(
        "_request_date", "_ingested_at", text.alias("exchangedate"), parse_dmy(text).alias("exchange_date")
    )


def _tx_dates(spark, raw_dir) -> DataFrame:
    return _stg_tx(spark, raw_dir).where(F.col("transaction_timestamp").isNotNull()).select(
        "transaction_id", utc_date(F.col("transaction_timestamp")).alias("transaction_date")
    )


def run_date_names(spark, raw_dir: str) -> DataFrame:
    """Month and weekday names of every transaction date."""
    d = F.col("transaction_date")
    return _tx_dates(spark, raw_dir).select(
        "transaction_id", d, F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_of_week"),
    )


def run_date_parts(spark, raw_dir: str) -> DataFrame:
    """Year, quarter, month and day of every transaction date."""
    d = F.col("transaction_date")
    return _tx_dates(spark, raw_dir).select(
        "transaction_id", d, F.year(d).cast("bigint").alias("year"), F.quarter(d).cast("bigint").alias("quarter"),
        F.month(d).cast("bigint").alias("month"), F.dayofmonth(d).cast("bigint").alias("day"),
    )


def run_date_series(spark, raw_dir: str) -> DataFrame:
    """The calendar spanning the transactions' dates, both ends included."""
    span = _tx_dates(spark, raw_dir).agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi"))
    return span.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))


def run_json_parse(spark, raw_dir: str) -> DataFrame:
    """Each landed event payload: whether it parses, and its normalised JSON text."""
    raw = Warehouse(spark, raw_dir).raw("raw_app_events")
    docs = J.with_document(raw, "event_payload")
    return docs.select(
        "event_payload", "_ingested_at", F.col("_doc").isNotNull().alias("is_json"),
        F.to_json("_doc").alias("normalised"),
    )


def run_json_scalar(spark, raw_dir: str) -> DataFrame:
    """Envelope and common detail fields read from each event payload."""
    events = staging.stg_app_events(Warehouse(spark, raw_dir).raw("raw_app_events"))
    return events.select("event_id", "customer_id", "event_type", "device", "ip_address", "feature_name")


def run_json_subtree(spark, raw_dir: str) -> DataFrame:
    """The details object of each event kept whole as JSON text."""
    events = staging.stg_app_events(Warehouse(spark, raw_dir).raw("raw_app_events"))
    return events.select("event_id", "details_payload")


def run_json_array(spark, raw_dir: str) -> DataFrame:
    """Elements per rates response whose root is an array."""
    raw = Warehouse(spark, raw_dir).raw("raw_rates")
    docs = J.with_document(raw, "rates_payload")
    arrays = docs.where(J.is_array_doc(F.col("rates_payload"), F.col("_doc")))
    return arrays.select(
        "_request_date", "_ingested_at",
        F.size(F.try_variant_get("_doc", "$", "array<variant>")).alias("element_count"),
    )


def run_surrogate_key(spark, raw_dir: str) -> DataFrame:
    """The 64-bit key of every distinct transaction id."""
    ids = Warehouse(spark, raw_dir).raw("raw_transactions").select("transaction_id").distinct()
    return ids.select("transaction_id", surrogate_key(F.col("transaction_id")).alias("transaction_key"))
