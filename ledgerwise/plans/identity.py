"""Customers linked by shared identifiers, for fraud and duplicate-identity review.

Identifiers are the last nine digits of any phone number a customer ever had (numbers
with at least nine digits) and any IP address a customer logged in from, successfully
or not. Customers sharing an identifier, directly or through a chain of others, form
one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.text import digits_only
from ledgerwise.operators.components import min_label_components
from ledgerwise.plans import staging
from ledgerwise.warehouse import Warehouse

LOGIN_EVENTS = ("user_login", "login_failed")
PHONE_DIGITS = 9


def identifier_edges(raw_customers: DataFrame, stg_app_events: DataFrame) -> DataFrame:
    """(member, node): a customer id and one identifier it used."""
    digits = digits_only(F.col("phone_number"))
    phones = raw_customers.where(F.length(digits) >= PHONE_DIGITS).select(
        F.col("id").alias("member"),
        F.concat(F.lit("phone:"), F.substring(digits, -PHONE_DIGITS, PHONE_DIGITS)).alias("node"),
    )
    ips = stg_app_events.where(
        F.col("event_type").isin(*LOGIN_EVENTS)
        & F.col("ip_address").isNotNull()
        & F.col("customer_id").isNotNull()
    ).select(F.col("customer_id").alias("member"), F.concat(F.lit("ip:"), "ip_address").alias("node"))
    return phones.unionByName(ips)


def shared_identifier_groups(wh: Warehouse) -> DataFrame:
    """One row per customer in a group of two or more linked customers."""
    edges = identifier_edges(wh.raw("raw_customers"), staging.stg_app_events(wh.raw("raw_app_events")))
    components = min_label_components(edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")).where(
        F.col("group_size") >= 2
    )
    return (
        components.join(sizes, "component")
        .select(
            F.col("member").alias("customer_id"),
            F.col("component").alias("group_id"),
            F.col("group_size").cast("bigint").alias("group_size"),
        )
    )


def run_shared_identifier_groups(spark, raw_dir: str) -> DataFrame:
    return shared_identifier_groups(Warehouse(spark, raw_dir))
