"""What customers do: transfers after failed logins, and categories bought by the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.rules import transaction_type
from ledgerwise.operators.joins import stored_lookup
from ledgerwise.operators.latest import earliest_per_key
from ledgerwise.plans import mart, staging
from ledgerwise.warehouse import Warehouse

LOGIN_FAILED = "login_failed"
TRANSFER = "P2P Transfer"


def failed_logins(raw_app_events: DataFrame) -> DataFrame:
    """Failed logins with a customer and a time; of re-delivered copies the first landed counts."""
    events = staging.parse_events(raw_app_events, carry=("event_payload",)).where(
        (F.col("event_type") == LOGIN_FAILED)
        & F.col("event_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    copies = events.select("event_id", "_ingested_at", "event_payload", "customer_id", "event_timestamp", "ip_address")
    return earliest_per_key(copies, ["event_id"], ["_ingested_at", "event_payload"])


def followed_by(first: DataFrame, then: DataFrame, key: str, hours: int) -> DataFrame:
    """Pairs of rows of one key where ``first.at`` lies before ``then.at``, by ``hours`` at most.

    Time is cut into buckets of that length. What may precede a row lies in its own bucket or the
    one before, so this is a join on equal keys and buckets, and a key's rows are dealt by bucket."""
    length = hours * 3_600_000_000
    at = F.unix_micros("at")
    first = first.withColumn("_bucket", F.floor(at / length)).withColumnRenamed("at", "first_at")
    own = F.floor(at / length)
    then = then.withColumn("_bucket", F.explode(F.array(own - 1, own)))
    ago = F.unix_micros("at") - F.unix_micros("first_at")
    return then.join(first, [key, "_bucket"]).where((ago > 0) & (ago <= length)).drop("_bucket")


def transfers_after_failed_logins(wh: Warehouse, hours: int = 24) -> DataFrame:
    """Outgoing transfers with failed logins of the same customer in the ``hours`` before, a sign
    that someone else has taken over the account."""
    transfers = mart.fact_with_context(wh, carry=["owner_id"]).where(
        (F.col("transaction_amount") < 0) & (transaction_type(F.col("description")) == TRANSFER)
    ).select("transaction_id", F.col("owner_id").alias("customer_id"), F.col("transaction_timestamp").alias("at"), "transaction_amount_uah")
    logins = failed_logins(wh.raw("raw_app_events")).select("customer_id", F.col("event_timestamp").alias("at"), "ip_address")
    pairs = followed_by(logins, transfers, "customer_id", hours)
    return pairs.groupBy(
        "transaction_id", "customer_id", F.col("at").alias("transaction_timestamp"), "transaction_amount_uah"
    ).agg(
        F.count("*").alias("failed_logins"),
        F.max("first_at").alias("last_failed_at"),
        F.count_distinct("ip_address").alias("ip_count"),
    )


def common_members(memberships: DataFrame, member: str, item: str) -> DataFrame:
    """How many members each two items share: item_a, item_b, members_a, members_b, both, members.

    Members with the same items are counted together first. Their pairs of items are then counted
    once, with the number of members as weight, so that common combinations cost as much as rare
    ones. A member has as many items as there are, at most."""
    baskets = memberships.groupBy(member).agg(F.sort_array(F.collect_set(item)).alias("_items"))
    weighted = stored_lookup(baskets.groupBy("_items").agg(F.count("*").alias("_n")))
    members = weighted.agg(F.sum("_n")).first()[0]
    # An item paired with itself gives the number of its members.
    pairs = weighted.select("_n", "_items", F.posexplode("_items").alias("_at", "item_a")).select(
        "_n", "item_a", F.explode(F.expr("slice(_items, _at + 1, size(_items))")).alias("item_b")
    )
    counts = pairs.groupBy("item_a", "item_b").agg(F.sum("_n").alias("both"))
    single = counts.where("item_a = item_b")
    return (
        counts.where("item_a <> item_b")
        .join(single.select("item_a", F.col("both").alias("members_a")), "item_a")
        .join(single.select("item_b", F.col("both").alias("members_b")), "item_b")
        .withColumn("members", F.lit(members).cast("bigint"))
    )


def mcc_affinity(wh: Warehouse) -> DataFrame:
    """Merchant codes that share buyers, and how much oftener than by chance (``lift``)."""
    bought = mart.fact_with_context(wh, carry=["owner_id"]).where(
        (F.col("transaction_amount") < 0) & F.col("merchant_key").isNotNull()
    ).select("owner_id", "mcc").distinct()
    shared = common_members(bought, "owner_id", "mcc")
    lift = F.col("both").cast("double") * F.col("members") / (F.col("members_a").cast("double") * F.col("members_b"))
    return shared.select(
        F.col("item_a").alias("mcc_a"), F.col("item_b").alias("mcc_b"),
        F.col("members_a").alias("buyers_a"), F.col("members_b").alias("buyers_b"),
        F.col("both").alias("buyers_both"), lift.alias("lift"),
    )


# Jobs -----------------------------------------------------------------------------------


def run_transfers_after_failed_logins(spark, raw_dir: str) -> DataFrame:
    return transfers_after_failed_logins(Warehouse(spark, raw_dir))


def run_mcc_affinity(spark, raw_dir: str) -> DataFrame:
    return mcc_affinity(Warehouse(spark, raw_dir))
