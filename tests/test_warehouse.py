"""Stored tables: replaced as a whole, found by other sessions, and safe from writes that stop."""

import pytest

from ledgerwise.plans import staging
from ledgerwise.warehouse import Warehouse
from tests.conftest import raw_rows


def test_a_table_is_what_was_written_last(spark, tmp_path):
    first = Warehouse(spark, str(tmp_path / "raw"))
    with pytest.raises(LookupError):
        first.table("mart", "numbers")
    open_reader = first.replace(spark.range(3), "mart", "numbers")
    first.replace(spark.range(5), "mart", "numbers")
    other = Warehouse(spark.newSession(), str(tmp_path / "raw/"))
    assert other.table("mart", "numbers").count() == 5
    assert open_reader.count() == 3
    with pytest.raises(Exception, match="stop"):
        first.replace(spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id) as id"), "mart", "numbers")
    assert other.table("mart", "numbers").count() == 5
    first.replace(spark.range(1), "mart", "numbers")
    assert other.table("mart", "numbers").count() == 1
    with pytest.raises(LookupError):
        Warehouse(spark, str(tmp_path / "other")).table("mart", "numbers")


def test_unreadable_payloads_go_to_quarantine(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    landed = {"_ingested_at": "2025-01-01 00:00:00"}
    payloads = ['{"eventId": "e1"}', '{"eventId": "e2"', "[1]", '{"eventId": "e3"} and more', "", None]
    raw_rows(spark, "raw_app_events", *[{"event_payload": p, **landed} for p in payloads]).write.parquet(wh.raw_path("raw_app_events"))
    answers = ['[{"cc": "USD", "rate": 1}]', "[]", '{"error": 1}', "[", None]
    raw_rows(spark, "raw_rates", *[{"rates_payload": a, "_request_date": "2025-01-02", **landed} for a in answers]).write.parquet(wh.raw_path("raw_rates"))
    assert [r.event_id for r in staging.write_staging_table(wh, "stg_app_events").collect()] == ["e1"]
    assert {r.bad_value for r in wh.table("staging", "quarantine_app_events").collect()} == set(payloads[1:5])
    assert staging.write_staging_table(wh, "stg_currency_rates").count() == 1
    found = wh.table("staging", "quarantine_currency_rates").collect()
    assert {(r.record_id, r.bad_value) for r in found} == {("2025-01-02", a) for a in answers[2:4]}


def test_event_documents_are_parsed_and_taken_out_once(spark, small):
    session = spark.newSession()
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    events = staging.stg_app_events(Warehouse(session, small).raw("raw_app_events"))
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(") == 1 and plan.count("$[0]") == 1
