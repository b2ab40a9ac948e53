"""Streaming jobs: results equal the whole-log statement however loads are batched.

Event payloads below are made up for the tests.
"""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from ledgerwise.schemas import RAW_SCHEMAS
from ledgerwise.streaming import events, streams_sql
from tests.conftest import assert_matches_sql, duckdb_rows, spark_rows

T0 = dt.datetime(2025, 3, 1, 0, 0)


def payload(event_id, minutes, kind="user_login", customer="cust_1", extra=""):
    ts = (T0 + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%S.000Z")
    return json.dumps({"eventId": event_id, "customerId": customer, "eventType": kind, "timestamp": ts,
                       "details": {"device": "X1" + extra}})


def write_loads(spark, rows, folder, files):
    """rows: (payload, landed minutes after T0); written as ``files`` files in load order."""
    df = spark.createDataFrame(
        [(p, T0 + dt.timedelta(minutes=m), "APP_STREAM") for p, m in rows], RAW_SCHEMAS["raw_app_events"]
    )
    instants = sorted({m for _, m in rows})
    step = max(1, len(instants) // files)
    for i in range(0, len(instants), step):
        part = instants[i:i + step]
        lo, hi = T0 + dt.timedelta(minutes=part[0]), T0 + dt.timedelta(minutes=part[-1])
        df.where((F.col("_ingested_at") >= lo) & (F.col("_ingested_at") <= hi)).coalesce(1).write.mode(
            "append"
        ).parquet(folder)


def brute_force_dedupe(rows, horizon=dt.timedelta(hours=3)):
    kept, last = [], {}
    for landed in sorted({m for _, m in rows}):
        at = T0 + dt.timedelta(minutes=landed)
        copies = sorted(p for p, m in rows if m == landed)
        seen = set()
        for p in copies:
            eid = json.loads(p)["eventId"]
            if eid in seen:
                continue
            seen.add(eid)
            if eid not in last or at - last[eid] > horizon:
                kept.append((eid, at))
                last[eid] = at
    return sorted(kept)


def dedupe_rows():
    return [
        (payload("e1", 0), 1), (payload("e1", 0), 60), (payload("e1", 0), 181),
        (payload("e1", 0), 242), (payload("e1", 0), 300),
        (payload("e2", 5, extra="b"), 400), (payload("e2", 5, extra="a"), 400),
        (payload("e3", 7), 401), (payload("e3", 7), 401),
    ]


def test_dedupe_matches_brute_force_for_any_batching(spark):
    rows = dedupe_rows()
    expected = brute_force_dedupe(rows)
    for files in (1, 3, 6):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        write_loads(spark, rows, f"{root}/raw", files)
        events.dedupe_events_stream(spark, f"{root}/raw", f"{root}/out", f"{root}/ck", max_files=1)
        got = sorted(
            (r["event_id"], r["_ingested_at"]) for r in spark.read.parquet(f"{root}/out").collect()
        )
        assert got == expected, files


def test_a_load_split_over_batches_loses_no_event(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rows in ([(payload("e1", 0), 1)], [(payload("e2", 0), 1), (payload("e1", 0), 1)]):
        write_loads(spark, rows, f"{root}/raw", 1)
        events.dedupe_events_stream(spark, f"{root}/raw", f"{root}/out", f"{root}/ck")
    assert sorted(r["event_id"] for r in spark.read.parquet(f"{root}/out").collect()) == ["e1", "e2"]


def test_hourly_counts_do_not_depend_on_batching(spark):
    rows = [(payload(f"e{i}", m, kind="screen_view"), land)
            for i, (m, land) in enumerate([(0, 1), (30, 31), (200, 201), (10, 202), (50, 203),
                                           (190, 300), (60, 301), (400, 402), (70, 403)])]
    results = []
    for files in (1, 4, 9):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        write_loads(spark, rows, f"{root}/raw", files)
        events.hourly_counts_stream(spark, f"{root}/raw", f"{root}/out", f"{root}/ck", max_files=1)
        results.append(spark_rows(events.read_hourly_counts(spark, f"{root}/out")))
    assert results[0] == results[1] == results[2]
    raw_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_loads(spark, rows, f"{raw_dir}/raw_app_events.parquet", 1)
    for t in ("raw_customers", "raw_accounts", "raw_transactions", "raw_rates", "raw_mcc_codes"):
        spark.createDataFrame([], RAW_SCHEMAS[t]).write.parquet(f"{raw_dir}/{t}.parquet")
    _, ref = duckdb_rows(raw_dir, streams_sql.EVENT_COUNTS_HOURLY)
    assert results[0] == ref


def test_sessions_split_at_exactly_the_gap(spark):
    rows = [(payload("a", 0), 1), (payload("b", 29), 30), (payload("c", 59), 60), (payload("d", 200), 201)]
    df = spark.createDataFrame(
        [(p, T0 + dt.timedelta(minutes=m), "APP_STREAM") for p, m in rows], RAW_SCHEMAS["raw_app_events"]
    )
    from ledgerwise.plans.staging import stg_app_events

    got = sorted((r["event_count"]) for r in events.app_sessions(stg_app_events(df)).collect())
    # 0 -> 29 (29 min) same session; 29 -> 59 is exactly 30 minutes: a new session.
    assert got == [1, 1, 2]


def test_staged_stream_equals_batch_staging(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.schema(RAW_SCHEMAS["raw_app_events"]).parquet(f"{odd}/raw_app_events.parquet")
    cut = raw.agg(F.percentile_approx("_ingested_at", 0.5)).first()[0]
    raw.where(F.col("_ingested_at") < cut).coalesce(1).write.parquet(f"{root}/raw")
    events.stage_events_stream(spark, f"{root}/raw", f"{root}/out", f"{root}/ck")
    raw.where(F.col("_ingested_at") >= cut).coalesce(1).write.mode("append").parquet(f"{root}/raw")
    events.stage_events_stream(spark, f"{root}/raw", f"{root}/out", f"{root}/ck")
    assert_matches_sql(events.read_staged(spark, f"{root}/out"), odd, streams_sql.STAGED_EVENTS)


def test_staged_stream_parses_a_payload_once_for_each_table(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # The second payload is malformed on purpose.
    write_loads(spark, [(payload("e1", 0), 1), ("{broken", 6)], f"{root}/raw", 1)
    parses, write = {}, events.write_batch

    def watched(df, folder, batch_id):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        parses[folder.rsplit("/", 1)[1]] = plan.count("parseJson")
        write(df, folder, batch_id)

    monkeypatch.setattr(events, "write_batch", watched)
    events.stage_events_stream(spark, f"{root}/raw", f"{root}/out", f"{root}/ck")
    assert parses == {"staged": 1, "quarantine": 1}
    assert [r["bad_value"] for r in spark.read.parquet(f"{root}/out/quarantine").collect()] == ["{broken"]


def test_hourly_counts_parse_a_batch_once(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_loads(spark, [(payload("e1", 0), 1), (payload("e2", 5), 6)], f"{root}/raw", 1)
    kept, count = [], events.hourly_counts_of_batch

    def watched(staged, *args):
        kept.append(staged.storageLevel.useMemory)
        return count(staged, *args)

    monkeypatch.setattr(events, "hourly_counts_of_batch", watched)
    events.hourly_counts_stream(spark, f"{root}/raw", f"{root}/out", f"{root}/ck")
    assert kept == [True]
    assert [r["event_count"] for r in events.read_hourly_counts(spark, f"{root}/out").collect()] == [2]
