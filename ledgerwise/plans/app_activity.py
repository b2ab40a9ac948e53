"""App events in the star schema: the event fact, and support chats about disputed transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.keys import surrogate_key
from ledgerwise.functions.parsing import utc_date
from ledgerwise.functions.rules import merchant_name
from ledgerwise.operators.history import point_in_time_join
from ledgerwise.operators.joins import stored_lookup
from ledgerwise.operators.latest import earliest_per_key
from ledgerwise.plans import mart, staging
from ledgerwise.warehouse import Warehouse

EVENT_COLUMNS = [
    "event_key", "customer_key", "event_date_key", "event_id", "customer_id", "customer_status", "event_type",
    "event_timestamp", "device", "ip_address", "feature_name",
]
SUPPORT_CHAT = "support_chat_initiated"
DISPUTE = "Dispute Transaction"


def first_landed(events: DataFrame) -> DataFrame:
    """One row for each event id: the copy that landed first (ties: the least payload text)."""
    return earliest_per_key(events, ["event_id"], ["_ingested_at", "event_payload"])


def fact_app_events(raw_app_events: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """One row for each event, with the customer version valid at its time.

    An event before a customer's first version takes the first. Events without a customer, or of
    one that never landed, stay without a version."""
    events = first_landed(
        staging.parse_events(raw_app_events, carry=("event_payload",))
        .where(F.col("event_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .drop("details_payload", "_source_system")
    )
    versions = mart.customer_versions(raw_customers).select(
        F.struct("customer_id", F.lit(None).cast("string").alias("event_id")).alias("_who"),
        "customer_key", F.col("status").alias("customer_status"), "valid_from", "valid_to", "is_first",
    )
    # Events without a customer match nothing. Their own id in the join key keeps them from all
    # meeting in one task.
    alone = F.when(F.col("customer_id").isNull(), F.col("event_id"))
    events = events.withColumn("_who", F.struct("customer_id", alone.alias("event_id")))
    matched = point_in_time_join(events, versions, "_who", "_who", "event_timestamp", how="left")
    return matched.select("f.*", "v.customer_key", "v.customer_status").withColumns(
        {"event_key": surrogate_key(F.col("event_id")), "event_date_key": utc_date(F.col("event_timestamp"))}
    ).select(*EVENT_COLUMNS)


def disputes(raw_app_events: DataFrame) -> DataFrame:
    """Support chats about a disputed transaction, with the id that the customer gave."""
    chats = staging.parse_events(
        raw_app_events, carry=("event_payload",),
        more={"topic": "$.details.topic", "transaction_id": "$.details.transactionId"},
    ).where(
        (F.col("event_type") == SUPPORT_CHAT) & (F.col("topic") == DISPUTE)
        & F.col("event_id").isNotNull() & F.col("transaction_id").isNotNull()
    )
    return first_landed(
        chats.select("event_id", "_ingested_at", "event_payload", "event_timestamp", "customer_id", "transaction_id")
    )


def disputed_transactions(wh: Warehouse) -> DataFrame:
    """Each disputed transaction as booked, and whether its owner opened the chat.

    Only transactions that somebody disputes are looked up in the log and enriched."""
    chats = stored_lookup(disputes(wh.raw("raw_app_events")).select(
        "event_id", F.col("event_timestamp").alias("opened_at"), "customer_id", "transaction_id"
    ))
    log = wh.raw("raw_transactions").join(chats.select("transaction_id"), "transaction_id", "left_semi")
    booked = mart.enrich_transactions(
        staging.latest_transactions(log),
        staging.stg_accounts(wh.raw("raw_accounts")),
        mart.customer_versions(wh.raw("raw_customers")),
        mart.daily_rates(staging.stg_currency_rates(wh.raw("raw_rates"))),
        carry=["owner_id"],
    )

    def if_merchant(value: Column) -> Column:
        return F.when(F.col("merchant_key").isNotNull(), value)

    facts = booked.select(
        "transaction_id", F.lit(True).alias("_booked"), F.col("transaction_date_key").alias("transaction_date"),
        "transaction_amount", "currency_code", "transaction_amount_uah",
        if_merchant(merchant_name(F.col("description"))).alias("merchant_name"), "owner_id",
    )
    return chats.join(facts, "transaction_id", "left").select(
        "event_id", "opened_at", "customer_id", "transaction_id", F.col("_booked").isNotNull().alias("in_fact"),
        "transaction_date", "transaction_amount", "currency_code", "transaction_amount_uah", "merchant_name",
        (F.col("customer_id") == F.col("owner_id")).alias("opened_by_owner"),
    )


# Jobs -----------------------------------------------------------------------------------


def run_fact_app_events(spark, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    fact = fact_app_events(wh.raw("raw_app_events"), wh.raw("raw_customers"))
    return wh.replace(fact, "mart", "FACT_APP_EVENTS")


def run_disputed_transactions(spark, raw_dir: str) -> DataFrame:
    return disputed_transactions(Warehouse(spark, raw_dir))
