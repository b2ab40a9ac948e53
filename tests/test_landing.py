"""Landing source files: fixed schemas, exact text, reruns and restarts add nothing."""

import csv
import io
import os
import tempfile

from ledgerwise.sources import landing
from ledgerwise.sources.landing import land, read_landed, read_source_batch, start_landing


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_quotes_commas_and_leading_spaces_survive(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = io.StringIO()
    w = csv.writer(out, lineterminator="\n")
    w.writerow(["mcc_code", "category_description"])
    rows = [(" 5411", 'Grocery, "fresh" food'), ("0742", "Vets"), ("5411", "Grocery\nstores")]
    w.writerows(rows)
    write(f"{root}/src/MCC_FILE/1704067200000000.csv", out.getvalue())
    landed = land(spark, "raw_mcc_codes", f"{root}/src", f"{root}/table", f"{root}/ck")
    got = sorted((r["mcc_code"], r["category_description"], r["_source_system"]) for r in landed.collect())
    assert got == sorted((a, b, "MCC_FILE") for a, b in rows)
    assert str(landed.first()["_ingested_at"]) == "2024-01-01 00:00:00"


def test_json_lines_rerun_and_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, table, ck = f"{root}/src", f"{root}/table", f"{root}/ck"
    # Made-up event payloads; the second line is deliberately truncated.
    write(f"{src}/APP_STREAM/1704067200000000.txt", '{"eventId": "e1"}\n{"eventId": \n')
    land(spark, "raw_app_events", src, table, ck)
    land(spark, "raw_app_events", src, table, ck)
    assert read_landed(spark, "raw_app_events", table).count() == 2
    query = start_landing(spark, "raw_app_events", src, table, ck, available_now=False,
                          processing_time="1 second")
    write(f"{src}/APP_STREAM/1704067260000000.txt", '{"eventId": "e2"}\n')
    query.processAllAvailable()
    query.stop()
    rows = sorted(r["event_payload"] for r in read_landed(spark, "raw_app_events", table).collect())
    assert rows == sorted(['{"eventId": "e1"}', '{"eventId": "e2"}', '{"eventId": '])


def test_rate_responses_keep_whole_documents(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    body = '[{"cc": "USD", "rate": 41.5,\n "exchangedate": "01.01.2024"}]'
    write(f"{root}/src/FX_API/2024-01-01/1704103200000000.json", body)
    write(f"{root}/src/FX_API/2024-01-01/1704103200000000-1.json", body)
    landed = land(spark, "raw_rates", f"{root}/src", f"{root}/table", f"{root}/ck").collect()
    assert [r["rates_payload"] for r in landed] == [body, body]
    assert {(str(r["_request_date"]), r["_source_system"]) for r in landed} == {("2024-01-01", "FX_API")}
    assert len({r["_ingested_at"] for r in landed}) == 1


def test_many_small_files_land_in_few(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(300):  # made-up events
        write(f"{root}/src/APP_STREAM/{1704067200000000 + i}.txt", f'{{"eventId": "e{i}"}}\n')
    landed = land(spark, "raw_app_events", f"{root}/src", f"{root}/table", f"{root}/ck")
    assert landed.select("event_payload", "_ingested_at").distinct().count() == 300
    assert len(landed.inputFiles()) <= spark.sparkContext.defaultParallelism + 1


def test_small_and_large_event_loads_give_the_same_lines(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up events, with blank lines, a carriage return and a last line that isn't ended.
    texts = ["", "\n", ' {"a": 1}\n\n{"b": "ї"}\r\n', '{"c": 1}\n' * 20 + "last"]
    for i, text in enumerate(texts):
        write(f"{root}/src/APP_STREAM/{1704067200000000 + i}.txt", text)
    expected = sorted((i, line) for i, text in enumerate(texts) for line in text.removesuffix("\n").split("\n") if text)
    for limit in (landing.WHOLE_LOAD_BYTES, 50, 0):
        monkeypatch.setattr(landing, "WHOLE_LOAD_BYTES", limit)
        rows = read_source_batch(spark, "raw_app_events", f"{root}/src").collect()
        assert sorted((r["_ingested_at"].microsecond, r["event_payload"]) for r in rows) == expected


def test_small_event_loads_are_read_whole(spark, capsys):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(f"{root}/src/APP_STREAM/1704067200000000.txt", "{}\n")
    read_source_batch(spark, "raw_app_events", f"{root}/src").explain()
    assert "binaryfile" in capsys.readouterr().out.lower()
