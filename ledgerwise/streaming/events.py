"""Streaming jobs over the landed app-event log.

The event log is read as a stream of Parquet files (the raw table as the landing job
writes it). Loads arrive in load-instant order. Every job here gives the same result
however the loads are grouped into micro-batches -- one load per batch, or a day of
loads per batch after a restart -- because any rule that depends on arrival order is
evaluated per load instant inside the batch, with the state carried across batches.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.functions import json as J
from ledgerwise.operators.latest import earliest_per_key
from ledgerwise.operators.scan import neighbours, running_sums
from ledgerwise.plans.staging import parse_events
from ledgerwise.schemas import RAW_SCHEMAS
from ledgerwise.session import configure
from ledgerwise.streaming.batches import read_batches, write_batch

STAGED_COLUMNS = [
    "event_id", "customer_id", "event_type", "event_timestamp", "device", "ip_address",
    "feature_name", "details_payload", "_ingested_at", "_source_system",
]
STAGED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("device", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("feature_name", T.StringType()),
        T.StructField("details_payload", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_source_system", T.StringType()),
    ]
)


def read_event_log_stream(spark: SparkSession, raw_dir: str, max_files: int | None = None) -> DataFrame:
    """The landed raw_app_events table as a stream of rows."""
    reader = spark.readStream.schema(RAW_SCHEMAS["raw_app_events"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(raw_dir)


def _run(query) -> None:
    query.awaitTermination()


# Staging as a stream ------------------------------------------------------------------


def stage_events_stream(
    spark: SparkSession, raw_dir: str, out_root: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Stage each landed event as it arrives; malformed payloads go to quarantine.

    Appends to ``<out_root>/staged`` and ``<out_root>/quarantine`` once per batch.
    """
    configure(spark)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(parse_events(batch), f"{out_root}/staged", batch_id)
        docs = J.with_document(batch, "event_payload")
        bad = docs.where(~F.coalesce(J.is_object_doc(F.col("event_payload"), F.col("_doc")), F.lit(False)))
        write_batch(
            bad.select(
                F.lit("raw_app_events").alias("source_table"),
                F.lit("malformed_payload").alias("reason"),
                F.col("event_payload").alias("record_id"),
                F.col("event_payload").alias("bad_value"),
                "_ingested_at",
            ),
            f"{out_root}/quarantine",
            batch_id,
        )

    stream = read_event_log_stream(spark, raw_dir, max_files)
    _run(
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_staged(spark: SparkSession, out_root: str) -> DataFrame:
    df = read_batches(spark, f"{out_root}/staged")
    if df is None:
        return spark.createDataFrame([], STAGED_SCHEMA)
    return df.select(*STAGED_COLUMNS)


# Re-delivery deduplication with a bounded horizon --------------------------------------

DEDUPE_HORIZON = timedelta(hours=3)


def kept_instants(copies: DataFrame, last_kept: DataFrame, horizon: timedelta = DEDUPE_HORIZON) -> DataFrame:
    """Per event id of ``copies``, the instants whose copy is kept, in epoch microseconds.

    A copy is kept unless a kept copy of the same event landed at most the horizon before.
    ``last_kept`` (event_id, last) holds the last kept instants of earlier batches. Returns
    event_id and ``kept``, an array that starts with that earlier instant or NULL."""
    landed = copies.groupBy("event_id").agg(
        F.sort_array(F.collect_set(F.unix_micros("_ingested_at"))).alias("_landed")
    )
    micros = int(horizon.total_seconds() * 1_000_000)

    def add(kept, at):
        return F.when(at - F.element_at(kept, -1) <= micros, kept).otherwise(F.concat(kept, F.array(at)))

    return landed.join(last_kept, "event_id", "left").select(
        "event_id", F.aggregate("_landed", F.array("last"), add).alias("kept")
    )


def dedupe_events_stream(
    spark: SparkSession, raw_dir: str, out_dir: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Drop re-delivered events within a three-hour horizon of the kept copy.

    Copies at one instant compete: only the least payload text can be kept. Each batch stores
    the last kept instants that later loads can still be near to, beside the checkpoint.
    """
    configure(spark)
    state = f"{checkpoint.rstrip('/')}-kept"
    no_state = "event_id string, last long"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        staged = parse_events(batch, carry=("event_payload",)).where(F.col("event_id").isNotNull())
        copies = earliest_per_key(staged, ["event_id", "_ingested_at"], ["event_payload"]).persist()
        try:
            earlier = read_batches(session, state, before=batch_id)
            if earlier is None:
                before = session.createDataFrame([], no_state)
            else:
                before = earlier.where(F.col("batch_id") == batch_id - 1).select("event_id", "last")
            decided = kept_instants(copies, before)
            kept = copies.join(decided, "event_id").where(
                F.array_contains(F.slice("kept", 2, F.size("kept")), F.unix_micros("_ingested_at"))
            )
            write_batch(kept.select(*STAGED_COLUMNS), out_dir, batch_id)
            newest = copies.agg(F.unix_micros(F.max("_ingested_at"))).first()[0]
            last = decided.select("event_id", F.element_at("kept", -1).alias("last")).unionByName(before)
            last = last.groupBy("event_id").agg(F.max("last").alias("last"))
            if newest is not None:
                last = last.where(F.col("last") >= newest - int(DEDUPE_HORIZON.total_seconds() * 1_000_000))
            write_batch(last, state, batch_id)
        finally:
            copies.unpersist()

    stream = read_event_log_stream(spark, raw_dir, max_files)
    _run(
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# Hourly counts with a watermark -------------------------------------------------------

WATERMARK_DELAY = timedelta(hours=2)


def hourly_counts_of_batch(
    staged: DataFrame, prior_max: int | None, delay: timedelta = WATERMARK_DELAY
) -> tuple[DataFrame, DataFrame]:
    """Counts per (hour, type) of one micro-batch, late rows dropped.

    The watermark of a load is the greatest event time of all earlier loads minus the
    delay. Earlier loads of the same micro-batch count too, so the result does not
    depend on how loads were grouped into batches. ``prior_max`` is the greatest event
    time of earlier batches in epoch microseconds. Returns (counts, new running max).
    """
    rows = staged.where(F.col("event_timestamp").isNotNull() & F.col("event_type").isNotNull())
    per_load = rows.groupBy("_ingested_at").agg(F.max("event_timestamp").alias("_load_max"))
    # One row per load instant of the batch: ordering them needs no key.
    before = Window.orderBy("_ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        F.timestamp_micros(F.lit(prior_max).cast("long"))
        if prior_max is not None
        else F.lit(None).cast("timestamp")
    )
    marks = per_load.select(
        "_ingested_at",
        "_load_max",
        F.greatest(F.max("_load_max").over(before), prior).alias("_earlier_max"),
    )
    delay_expr = F.make_dt_interval(F.lit(0), F.lit(int(delay.total_seconds() // 3600)))
    on_time = rows.join(F.broadcast(marks.select("_ingested_at", "_earlier_max")), "_ingested_at").where(
        F.col("_earlier_max").isNull()
        | (F.col("event_timestamp") >= F.col("_earlier_max") - delay_expr)
    )
    counts = on_time.groupBy(
        F.window("event_timestamp", "1 hour").start.alias("window_start"), "event_type"
    ).agg(F.count(F.lit(1)).alias("event_count"))
    running = marks.agg(F.unix_micros(F.greatest(F.max("_load_max"), prior)).alias("max_event_micros"))
    return counts, running


def hourly_counts_stream(
    spark: SparkSession, raw_dir: str, out_root: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Hourly event counts per type with a two-hour watermark; late events dropped."""
    configure(spark)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        progress = read_batches(spark, f"{out_root}/progress", before=batch_id)
        prior = None
        if progress is not None:
            prior = progress.agg(F.max("max_event_micros")).first()[0]
        # Kept, as the payloads would otherwise be parsed anew for each of the steps below.
        staged = parse_events(batch).select("_ingested_at", "event_timestamp", "event_type").persist()
        try:
            counts, running = hourly_counts_of_batch(staged, prior)
            write_batch(counts, f"{out_root}/counts", batch_id)
            write_batch(running, f"{out_root}/progress", batch_id)
        finally:
            staged.unpersist()

    stream = read_event_log_stream(spark, raw_dir, max_files)
    _run(
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_hourly_counts(spark: SparkSession, out_root: str) -> DataFrame:
    counts = read_batches(spark, f"{out_root}/counts")
    if counts is None:
        return spark.createDataFrame([], "window_start timestamp, event_type string, event_count bigint")
    return counts.groupBy("window_start", "event_type").agg(
        F.sum("event_count").cast("bigint").alias("event_count")
    )


# Sessions ------------------------------------------------------------------------------

SESSION_GAP_MINUTES = 30


def app_sessions(staged: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions per customer: events less than ``gap`` apart belong together.

    Each event id counts once (its earliest-landed copy). Recomputed from the staged
    log, so late events merge into the right session whatever their arrival order. A
    session starts where the gap to the previous event is at least ``gap``; session
    numbers are running counts of starts. Both steps handle a customer's events day by
    day (see ``operators.scan``).
    """
    events = staged.where(
        F.col("event_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("event_timestamp").isNotNull()
    ).select("event_id", "customer_id", "event_timestamp", "_ingested_at")
    first = earliest_per_key(events, ["event_id"], ["_ingested_at"])
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    order = ["event_timestamp", "event_id"]
    prev = neighbours(first, "customer_id", order, ["event_timestamp"])
    flagged = prev.withColumn(
        "_new",
        F.when(
            F.col("_prev_event_timestamp").isNull()
            | (F.col("event_timestamp") >= F.col("_prev_event_timestamp") + gap),
            1,
        ).otherwise(0),
    )
    numbered = running_sums(flagged, "customer_id", order, {"_session": "_new"})
    return numbered.groupBy("customer_id", "_session").agg(
        F.min("event_timestamp").alias("session_start"),
        (F.max("event_timestamp") + gap).alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
    ).drop("_session")
