"""Score customers' risk of going silent, learned from how earlier customers went on.

A model sees only what happened before a day, the cut, and is taught with what happened after it.
It is trained on a cut that lies one observation period back, whose outcome is known, and then
scores customers as of today.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.parsing import utc_date
from ledgerwise.operators.joins import stored_lookup
from ledgerwise.plans import mart, staging
from ledgerwise.warehouse import Warehouse

#: A customer without any activity for so many days has gone silent.
SILENT_DAYS = 60
#: How far back the features look; customers without activity in that time aren't active.
LOOK_BACK_DAYS = 180
FEATURES = ["days_since_last", "active_days", "recent_active_days", "transactions", "recent_transactions", "events", "spent"]


def daily_activity(wh: Warehouse) -> DataFrame:
    """One row for each customer and day with a transaction or an app event: the numbers of both,
    and the UAH spent. A busy customer has one row a day, however many transactions."""
    booked = mart.fact_with_context(wh, carry=["owner_id"]).groupBy(
        F.col("owner_id").alias("customer_id"), F.col("transaction_date_key").alias("day")
    ).agg(
        F.count("*").alias("transactions"),
        F.lit(0).cast("bigint").alias("events"),
        F.sum(F.when(F.col("transaction_amount_uah") < 0, -F.col("transaction_amount_uah"))).cast("double").alias("spent"),
    )
    used = staging.stg_app_events(wh.raw("raw_app_events")).where(
        F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull()
    ).groupBy("customer_id", utc_date(F.col("event_timestamp")).alias("day")).agg(
        F.lit(0).cast("bigint").alias("transactions"),
        F.count_distinct("event_id").alias("events"),
        F.lit(None).cast("double").alias("spent"),
    )
    return booked.unionByName(used).groupBy("customer_id", "day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("transactions", "events", "spent")]
    )


def features_before(days: DataFrame, cut: dt.date) -> DataFrame:
    """Each active customer's FEATURES on the eve of ``cut``. Counts are logarithms, as the step from
    one transaction to two tells more than that from 100 to 101."""
    age = F.date_diff(F.lit(cut), "day")
    seen = days.where((age > 0) & (age <= LOOK_BACK_DAYS))
    recent = age <= 30
    return seen.groupBy("customer_id").agg(
        F.min(age).cast("double").alias("days_since_last"),
        F.log1p(F.count("*")).alias("active_days"),
        F.log1p(F.count_if(recent)).alias("recent_active_days"),
        F.log1p(F.sum("transactions")).alias("transactions"),
        F.log1p(F.sum(F.when(recent, F.col("transactions")).otherwise(0))).alias("recent_transactions"),
        F.log1p(F.sum("events")).alias("events"),
        F.log1p(F.sum("spent")).alias("spent"),
    )


def with_outcome(features: DataFrame, days: DataFrame, cut: dt.date) -> DataFrame:
    """Adds ``silent``: 1 for a customer without activity in the SILENT_DAYS from ``cut`` on."""
    after = F.date_diff("day", F.lit(cut))
    back = days.where((after >= 0) & (after < SILENT_DAYS)).select("customer_id", F.lit(0.0).alias("silent")).distinct()
    return features.join(back, "customer_id", "left").fillna(1.0, ["silent"])


def train(labelled: DataFrame) -> PipelineModel:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True),
        LogisticRegression(featuresCol="_scaled", labelCol="silent", regParam=0.001, maxIter=30),
    ]).fit(labelled)


def risk(features: DataFrame, model: PipelineModel) -> DataFrame:
    """customer_id and ``churn_risk``, the probability of going silent."""
    scored = model.transform(features)
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_risk"), "days_since_last")


def predict_customer_churn(wh: Warehouse) -> DataFrame:
    """Each active customer's risk of having no transaction and no app event in the coming SILENT_DAYS.

    "Today" is the day after the last activity of all. Empty if there is no activity, or none to
    learn from before the last SILENT_DAYS."""
    days = stored_lookup(daily_activity(wh))
    last = days.agg(F.max("day")).first()[0]
    today = (last or dt.date(1970, 1, 1)) + dt.timedelta(days=1)
    cut = today - dt.timedelta(days=SILENT_DAYS)
    known = stored_lookup(with_outcome(features_before(days, cut), days, cut))
    current = features_before(days, today)
    if known.isEmpty():
        return current.select("customer_id", F.lit(None).cast("double").alias("churn_risk"), F.col("days_since_last").cast("int")).limit(0)
    return risk(current, train(known)).withColumn("days_since_last", F.col("days_since_last").cast("int"))


def run_predict_customer_churn(spark, raw_dir: str) -> DataFrame:
    return predict_customer_churn(Warehouse(spark, raw_dir))
